"""Jobs on the shares that customers bought and sold through the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import cleaning, performance, prices, profit, risk
from stockpulse.plans.activity import POSITION_VALUATION_SQL, position_valuation
from stockpulse.plans.advice import CLEAN_TRADES_SQL
from stockpulse.plans.prices import DAILY_RETURNS_SQL, HISTORY_CTE
from stockpulse.sources import tables


def monthly_trade_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit realised per stock and month, shares matched first in, first out."""
    return profit.monthly_trade_profit(tables.trade_log(spark, data_dir))


MONTHLY_TRADE_PROFIT_SQL = """
WITH t AS (
  SELECT stock_name, CASE WHEN starts_with(event_type, 'buy_') THEN 'buy' ELSE 'sell' END AS side,
         transaction_timestamp AS ms, price, quantity
  FROM trade_log
  WHERE stock_name IS NOT NULL AND transaction_timestamp IS NOT NULL AND quantity > 0
    AND (starts_with(event_type, 'buy_') OR starts_with(event_type, 'sell_'))),
r AS (SELECT *, SUM(quantity) OVER (PARTITION BY stock_name, side ORDER BY ms, price ROWS UNBOUNDED PRECEDING) AS upto FROM t),
m AS (
  SELECT b.stock_name, greatest(b.ms, s.ms) AS ms, b.price AS bought, s.price AS sold,
         least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity) AS shares
  FROM r b JOIN r s ON b.stock_name = s.stock_name AND b.side = 'buy' AND s.side = 'sell'
                   AND b.upto > s.upto - s.quantity AND s.upto > b.upto - b.quantity)
SELECT stock_name, strftime(make_timestamp(CAST(floor(ms / 86400000) AS BIGINT) * 86400000000), '%Y-%m') AS month,
       CAST(SUM(shares) AS BIGINT) AS shares, round(SUM(shares * bought), 2) AS cost, round(SUM(shares * sold), 2) AS proceeds,
       round(SUM(shares * sold) - SUM(shares * bought), 2) AS profit
FROM m GROUP BY ALL
"""


def holdings_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What present holdings would have lost on the worst twentieth of past days, by stock."""
    returns = prices.daily_returns(prices.parse_price_history(tables.quote_payloads(spark, data_dir)))
    return risk.tail_risk(position_valuation(spark, data_dir), returns)


HOLDINGS_TAIL_RISK_SQL = f"""
WITH held AS (SELECT stock_name, market_value FROM ({POSITION_VALUATION_SQL}) WHERE market_value IS NOT NULL),
res AS (
  SELECT stock_name, date // 86400 AS day, sum(market_value * daily_return) AS result
  FROM ({DAILY_RETURNS_SQL}) JOIN held USING (stock_name) WHERE daily_return IS NOT NULL GROUP BY ALL),
days AS (
  SELECT day, row_number() OVER (ORDER BY sum(result), day) AS place, ceil(count(*) OVER () / 20) AS bad_days
  FROM res GROUP BY day),
bad AS (SELECT * FROM days WHERE place <= bad_days)
SELECT stock_name, market_value,
       CASE WHEN (SELECT count(*) FROM bad) > 0 THEN coalesce(sum(result) / any_value(bad_days), 0) END AS bad_day_result
FROM held LEFT JOIN (SELECT * FROM res JOIN bad USING (day)) USING (stock_name) GROUP BY ALL
"""


def daily_holdings_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers paid for their shares, and what those were worth, day by day."""
    payloads = tables.quote_payloads(spark, data_dir)
    return performance.daily_performance(cleaning.clean_trades(tables.trade_log(spark, data_dir), payloads), prices.parse_price_history(payloads))


DAILY_HOLDINGS_PERFORMANCE_SQL = f"""
WITH {HISTORY_CTE},
e AS (
  SELECT stock_name, 'buy' AS side, date * 1000 AS ms, pos, open AS needed FROM history WHERE open IS NOT NULL
  UNION ALL SELECT stock_name, 'sell', date * 1000, pos, close FROM history WHERE close IS NOT NULL),
t AS (
  SELECT * FROM (
    SELECT stock_name, side, quantity, CAST(floor(transaction_timestamp / 86400000) AS BIGINT) AS d,
           (SELECT arg_min(needed, pos) FROM e WHERE e.stock_name = c.stock_name AND e.side = c.side AND e.ms <= c.transaction_timestamp) AS expected
    FROM ({CLEAN_TRADES_SQL}) c WHERE reason IS NULL AND transaction_timestamp IS NOT NULL)
  WHERE expected IS NOT NULL),
flows AS (
  SELECT stock_name, d, sum(CASE side WHEN 'buy' THEN quantity ELSE -quantity END) AS shares,
         sum(CASE side WHEN 'buy' THEN quantity ELSE -quantity END * expected) AS paid
  FROM t GROUP BY ALL),
days AS (SELECT unnest(generate_series((SELECT min(d) FROM t), (SELECT max(d) FROM t))) AS d),
held AS (
  SELECT days.d, stock_name, sum(shares) AS shares, sum(paid) AS paid
  FROM days JOIN flows ON flows.d <= days.d GROUP BY ALL),
valued AS (
  SELECT *, (SELECT arg_min(close, pos) FROM history h WHERE h.stock_name = held.stock_name AND h.close IS NOT NULL AND h.date // 86400 <= held.d) AS close
  FROM held)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, sum(paid) AS net_paid,
       sum(shares * coalesce(close, 0)) AS market_value, sum(shares * coalesce(close, 0)) - sum(paid) AS profit
FROM valued GROUP BY d
"""
