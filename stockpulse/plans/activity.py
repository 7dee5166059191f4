"""Trading and lookup activity jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import activity, forecast, prices
from stockpulse.plans.prices import HISTORY_CTE
from stockpulse.sources import tables


def daily_trade_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying and selling trend per stock and UTC day."""
    return activity.daily_trade_activity(tables.trade_log(spark, data_dir))


def net_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net shares bought minus sold per stock."""
    return activity.net_trade_flow(tables.trade_log(spark, data_dir))


def lookup_trade_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often lookups of a stock turn into trades."""
    return activity.lookup_trade_conversion(tables.call_log(spark, data_dir), tables.trade_log(spark, data_dir))


def daily_lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups per stock and UTC day."""
    return activity.daily_lookup_counts(tables.call_log(spark, data_dir))


def top_traded_stocks_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three stocks with the most shares traded on each day."""
    return activity.top_traded_stocks_per_day(tables.trade_log(spark, data_dir), k=k)


def trade_value_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks ranked by total traded money amount."""
    return activity.trade_value_leaders(tables.trade_log(spark, data_dir))


def trade_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of trade sizes by side."""
    return activity.trade_size_buckets(tables.trade_log(spark, data_dir))


def side_totals_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and side totals with the mean recorded unit price."""
    return activity.side_totals_unit_price(tables.trade_log(spark, data_dir))


def buy_sell_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gap between mean sale and mean purchase price per stock."""
    return activity.buy_sell_price_spread(tables.trade_log(spark, data_dir))


def position_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net shares bought through the service per stock, valued at the newest
    known close.  The per-stock close table has one row per quoted stock and
    is joined to the per-stock positions (both sides already aggregated)."""
    net = activity.net_position(tables.trade_log(spark, data_dir))
    close = prices.latest_close(prices.parse_price_history(tables.quote_payloads(spark, data_dir)))
    return net.join(close, "stock_name", "left").select(
        "stock_name", "net_quantity", "latest_close",
        (F.col("net_quantity") * F.col("latest_close")).alias("market_value"),
    )


def lookup_to_trade_latency(spark: SparkSession, data_dir: str, within_ms: float = 3_600_000.0) -> DataFrame:
    """How soon lookups of a stock are followed by a trade from the same client."""
    return activity.lookup_to_trade_latency(
        tables.call_log(spark, data_dir), tables.trade_log(spark, data_dir), within_ms=within_ms
    )


def trade_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = 7, window_days: int = 28) -> DataFrame:
    """Forecast of each stock's daily traded quantity for the coming days."""
    return forecast.trade_volume_forecast(tables.trade_log(spark, data_dir), horizon=horizon, window_days=window_days)


def weekly_trade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of shares bought and sold per stock."""
    return activity.weekly_trade_trend(tables.trade_log(spark, data_dir))


_SIDES_SQL = """
sided AS (
  SELECT t.*, s.side FROM trade_log t
  JOIN (VALUES ('buy'), ('sell')) s(side)
    ON (s.side = 'buy' AND t.event_type LIKE '%buy%') OR (s.side = 'sell' AND t.event_type LIKE '%sell%')
)"""

DAILY_TRADE_ACTIVITY_SQL = f"""
WITH {_SIDES_SQL}
SELECT stock_name,
       (DATE '1970-01-01' + CAST(floor(transaction_timestamp / 86400000) AS INTEGER)) AS day,
       side,
       COUNT(*) AS trades,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       SUM(transaction_amount) AS amount
FROM sided
WHERE transaction_timestamp IS NOT NULL
GROUP BY ALL
"""

NET_TRADE_FLOW_SQL = """
SELECT stock_name,
       CAST(COALESCE(SUM(CASE WHEN event_type LIKE '%buy%' THEN quantity END), 0) AS BIGINT) AS bought,
       CAST(COALESCE(SUM(CASE WHEN event_type LIKE '%sell%' THEN quantity END), 0) AS BIGINT) AS sold,
       bought - sold AS net
FROM trade_log
WHERE event_type LIKE '%buy%' OR event_type LIKE '%sell%'
GROUP BY stock_name
"""

LOOKUP_TRADE_CONVERSION_SQL = """
WITH l AS (SELECT stock_name, COUNT(*) AS lookups FROM call_log WHERE stock_name IS NOT NULL GROUP BY 1),
     t AS (SELECT stock_name,
                  COUNT(*) FILTER (WHERE event_type LIKE '%buy%') AS buys,
                  COUNT(*) FILTER (WHERE event_type LIKE '%sell%') AS sells
           FROM trade_log WHERE stock_name IS NOT NULL GROUP BY 1)
SELECT COALESCE(l.stock_name, t.stock_name) AS stock_name,
       COALESCE(lookups, 0) AS lookups, COALESCE(buys, 0) AS buys, COALESCE(sells, 0) AS sells,
       CASE WHEN COALESCE(lookups, 0) > 0 THEN (COALESCE(buys, 0) + COALESCE(sells, 0)) / lookups END AS trades_per_lookup
FROM l FULL OUTER JOIN t ON l.stock_name = t.stock_name
"""

DAILY_LOOKUP_COUNTS_SQL = """
SELECT stock_name,
       (DATE '1970-01-01' + CAST(floor(query_timestamp / 86400000) AS INTEGER)) AS day,
       COUNT(*) AS lookups
FROM call_log
WHERE query_timestamp IS NOT NULL AND stock_name IS NOT NULL
GROUP BY ALL
"""

TOP_TRADED_STOCKS_PER_DAY_SQL = """
WITH d AS (
  SELECT (DATE '1970-01-01' + CAST(floor(transaction_timestamp / 86400000) AS INTEGER)) AS day, stock_name,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity
  FROM trade_log
  WHERE (event_type LIKE '%buy%' OR event_type LIKE '%sell%')
    AND stock_name IS NOT NULL AND transaction_timestamp IS NOT NULL
  GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, stock_name, quantity FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY quantity DESC, stock_name ASC) AS rank FROM d)
WHERE rank <= 3
"""

TRADE_VALUE_LEADERS_SQL = """
WITH s AS (SELECT stock_name, COUNT(*) AS trades, COALESCE(SUM(transaction_amount), 0.0) AS total_amount
           FROM trade_log GROUP BY stock_name)
SELECT stock_name, trades, total_amount,
       CAST(DENSE_RANK() OVER (ORDER BY total_amount DESC) AS INTEGER) AS value_rank
FROM s
"""

TRADE_SIZE_BUCKETS_SQL = f"""
WITH {_SIDES_SQL}
SELECT side,
       CASE WHEN quantity IS NULL THEN 'null' WHEN quantity <= 0 THEN '<=0' WHEN quantity <= 10 THEN '1-10'
            WHEN quantity <= 50 THEN '11-50' WHEN quantity <= 1000 THEN '51-1000' ELSE '>1000' END AS bucket,
       COUNT(*) AS trades
FROM sided GROUP BY ALL
"""

SIDE_TOTALS_UNIT_PRICE_SQL = f"""
WITH {_SIDES_SQL}
SELECT stock_name, side, COUNT(*) AS trades, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       AVG(price) AS avg_unit_price
FROM sided GROUP BY ALL
"""

BUY_SELL_PRICE_SPREAD_SQL = """
SELECT stock_name,
       (DATE '1970-01-01' + CAST(floor(transaction_timestamp / 86400000) AS INTEGER)) AS day,
       AVG(price) FILTER (WHERE event_type LIKE '%buy%') AS avg_buy_price,
       AVG(price) FILTER (WHERE event_type LIKE '%sell%') AS avg_sell_price,
       avg_sell_price - avg_buy_price AS spread
FROM trade_log
WHERE (event_type LIKE '%buy%' OR event_type LIKE '%sell%')
  AND stock_name IS NOT NULL AND transaction_timestamp IS NOT NULL
GROUP BY stock_name, day
"""

POSITION_VALUATION_SQL = f"""
WITH {HISTORY_CTE},
net AS (
  SELECT stock_name,
         CAST(COALESCE(SUM(quantity) FILTER (WHERE event_type LIKE '%buy%'), 0)
              - COALESCE(SUM(quantity) FILTER (WHERE event_type LIKE '%sell%'), 0) AS BIGINT) AS net_quantity
  FROM trade_log
  WHERE stock_name IS NOT NULL AND (event_type LIKE '%buy%' OR event_type LIKE '%sell%')
  GROUP BY stock_name),
lc AS (SELECT stock_name, arg_min(close, pos) AS latest_close FROM history WHERE close IS NOT NULL GROUP BY 1)
SELECT net.stock_name, net_quantity, latest_close, net_quantity * latest_close AS market_value
FROM net LEFT JOIN lc ON net.stock_name = lc.stock_name
"""

WEEKLY_TRADE_TREND_SQL = """
WITH w AS (
  SELECT stock_name,
         CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(transaction_timestamp / 86400000) AS INTEGER)) AS DATE) AS week,
         CAST(COALESCE(SUM(quantity) FILTER (WHERE event_type LIKE '%buy%'), 0) AS BIGINT) AS bought,
         CAST(COALESCE(SUM(quantity) FILTER (WHERE event_type LIKE '%sell%'), 0) AS BIGINT) AS sold
  FROM trade_log
  WHERE (event_type LIKE '%buy%' OR event_type LIKE '%sell%')
    AND stock_name IS NOT NULL AND transaction_timestamp IS NOT NULL
  GROUP BY ALL)
SELECT stock_name, week, bought, sold,
       bought - lag(bought) OVER (PARTITION BY stock_name ORDER BY week) AS bought_change,
       sold - lag(sold) OVER (PARTITION BY stock_name ORDER BY week) AS sold_change
FROM w
"""

LOOKUP_TO_TRADE_LATENCY_SQL = """
WITH l AS (SELECT stock_name, COALESCE(user_agent, chr(0)) AS ua, query_timestamp AS ts FROM call_log
           WHERE stock_name IS NOT NULL AND query_timestamp IS NOT NULL),
t AS (SELECT stock_name, COALESCE(user_agent, chr(0)) AS ua, transaction_timestamp AS ts FROM trade_log
      WHERE (event_type LIKE '%buy%' OR event_type LIKE '%sell%')
        AND stock_name IS NOT NULL AND transaction_timestamp IS NOT NULL),
m AS (SELECT l.stock_name, t.ts - l.ts AS latency_ms
      FROM l ASOF LEFT JOIN t ON l.stock_name = t.stock_name AND l.ua = t.ua AND t.ts >= l.ts)
SELECT stock_name, COUNT(*) AS lookups,
       COUNT(*) FILTER (WHERE latency_ms <= 3600000) AS followed_within,
       COUNT(*) FILTER (WHERE latency_ms <= 3600000) / COUNT(*) AS share_within,
       AVG(latency_ms) FILTER (WHERE latency_ms <= 3600000) AS avg_latency_ms
FROM m GROUP BY stock_name
"""
