"""Jobs that test investment advice, and the cleaned trades behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import advice, cleaning, prices
from stockpulse.plans.prices import HISTORY_CTE, MONTHLY_RETURNS_SQL
from stockpulse.session import new_work_dir
from stockpulse.sources import tables


def backtest_top_stocks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Would holding last month's best stocks have beaten holding all?"""
    return advice.backtest_top_stocks(prices.parse_price_history(tables.quote_payloads(spark, data_dir)), k)


def activity_before_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do a day's trades and lookups of a stock foretell its next price move?"""
    history = prices.parse_price_history(tables.quote_payloads(spark, data_dir))
    return advice.activity_before_returns(tables.trade_log(spark, data_dir), tables.call_log(spark, data_dir), history)


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes clean and quarantined trades to tables of their own and returns both."""
    cleaned = cleaning.clean_trades(tables.trade_log(spark, data_dir), tables.quote_payloads(spark, data_dir))
    folder = new_work_dir(spark, "clean-trades")
    cleaning.write_clean_trades(cleaned, folder)
    return spark.read.schema(cleaned.schema).parquet(folder).select(*cleaned.columns)


BACKTEST_TOP_STOCKS_SQL = f"""
WITH r AS (SELECT * FROM ({MONTHLY_RETURNS_SQL}) WHERE monthly_return IS NOT NULL),
part AS (
  SELECT r.stock_name, r.month, r.monthly_return,
         row_number() OVER (PARTITION BY r.month ORDER BY b.monthly_return DESC, r.stock_name) AS place
  FROM r JOIN r b ON b.stock_name = r.stock_name
                 AND b.month = strftime(CAST(r.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')),
m AS (
  SELECT month, count(*) AS stocks, avg(monthly_return) FILTER (place <= 5) AS picked_return, avg(monthly_return) AS market_return
  FROM part GROUP BY month)
SELECT month, stocks, picked_return, market_return,
       product(1 + picked_return) OVER w AS picked_growth, product(1 + market_return) OVER w AS market_growth
FROM m WINDOW w AS (ORDER BY month)
"""

ACTIVITY_BEFORE_RETURNS_SQL = f"""
WITH {HISTORY_CTE},
r AS (
  SELECT stock_name, adjclose, lead(adjclose) OVER w AS older,
         DATE '1970-01-01' + CAST(floor(lead(date) OVER w / 86400) AS INTEGER) AS day
  FROM history WHERE adjclose IS NOT NULL WINDOW w AS (PARTITION BY stock_name ORDER BY pos)),
t AS (SELECT stock_name, quantity, event_type, DATE '1970-01-01' + CAST(floor(transaction_timestamp / 86400000) AS INTEGER) AS day FROM trade_log),
net AS (
  SELECT stock_name, day, coalesce(sum(quantity) FILTER (contains(event_type, 'buy')), 0)
                        - coalesce(sum(quantity) FILTER (contains(event_type, 'sell')), 0) AS net_bought
  FROM t GROUP BY ALL),
looks AS (
  SELECT stock_name, DATE '1970-01-01' + CAST(floor(query_timestamp / 86400000) AS INTEGER) AS day, count(*) AS lookups
  FROM call_log GROUP BY ALL),
d AS (
  SELECT r.stock_name, adjclose / older - 1 AS ret, coalesce(net_bought, 0) AS net_bought, coalesce(lookups, 0) AS lookups
  FROM r LEFT JOIN net USING (stock_name, day) LEFT JOIN looks USING (stock_name, day)
  WHERE older <> 0 AND day BETWEEN (SELECT min(day) FROM t) AND (SELECT max(day) FROM t))
SELECT stock_name, count(*) AS days,
       CASE WHEN min(ret) <> max(ret) AND min(net_bought) <> max(net_bought) THEN corr(ret, net_bought) END AS net_bought_correlation,
       CASE WHEN min(ret) <> max(ret) AND min(lookups) <> max(lookups) THEN corr(ret, lookups) END AS lookups_correlation
FROM d GROUP BY stock_name HAVING count(*) >= 20
"""

CLEAN_TRADES_SQL = """
WITH t AS (
  SELECT DISTINCT *, CASE WHEN starts_with(event_type, 'buy_') THEN 'buy' WHEN starts_with(event_type, 'sell_') THEN 'sell' END AS side
  FROM trade_log),
named AS (
  SELECT t.*, q.stock_name AS listed
  FROM t LEFT JOIN quote_payloads q
    ON q.stock_name = upper(trim(coalesce(t.stock_name, CASE side WHEN 'buy' THEN event_type[5:] WHEN 'sell' THEN event_type[6:] END), ' ')))
SELECT listed AS stock_name, side, quantity, price, price * quantity AS transaction_amount, transaction_timestamp,
       CASE WHEN side IS NULL THEN 'no_side' WHEN listed IS NULL THEN 'unknown_stock' WHEN quantity IS NULL THEN 'no_quantity' END AS reason
FROM named
"""
