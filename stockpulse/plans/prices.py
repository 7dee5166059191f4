"""Jobs over the saved quote-service responses: the long price history and
the statistics and time series built from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import clusters, correlation, direction, portfolio, prices
from stockpulse.sources import tables


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.parse_price_history(tables.quote_payloads(spark, data_dir))


def parse_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entry of each saved response, keeping list order."""
    return _history(spark, data_dir)


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's newest quote entry, the one that prices trades."""
    return prices.latest_quotes(_history(spark, data_dir))


def stock_summary(spark: SparkSession, data_dir: str,
                  query_time: dt.datetime = prices.DEFAULT_QUERY_TIME) -> DataFrame:
    """Per stock return, mean, min, max and population standard deviation."""
    return prices.stock_summary(_history(spark, data_dir), query_time)


def stock_metric_lookup(spark: SparkSession, data_dir: str, stock: str | None = None,
                        metric: str | None = None) -> DataFrame:
    """The price summary as one row per stock and metric."""
    return prices.summary_metrics(_history(spark, data_dir), stock=stock, metric=metric)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day returns of each stock's adjusted close."""
    return prices.daily_returns(_history(spark, data_dir))


def moving_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-point moving average of each stock's adjusted close."""
    return prices.moving_average_prices(_history(spark, data_dir), points=20)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-day rolling volatility of each stock's daily returns."""
    return prices.rolling_volatility(_history(spark, data_dir), days=20)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each stock's adjusted close."""
    return prices.max_drawdown(_history(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month returns from month-end adjusted closes."""
    return prices.monthly_returns(_history(spark, data_dir))


def ewma_prices(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of the adjusted close."""
    return prices.ewma_prices(tables.quote_payloads(spark, data_dir), alpha=alpha)


def return_correlations(spark: SparkSession, data_dir: str, min_days: int = 20) -> DataFrame:
    """Correlation of daily returns between every pair of stocks."""
    return correlation.return_correlations(prices.daily_returns(_history(spark, data_dir)), min_days=min_days)


def stock_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Stocks grouped into ``k`` clusters by return and relative volatility."""
    summary = prices.summary_statistics(_history(spark, data_dir))
    return clusters.stock_clusters(summary, k=k, seed=seed)


def next_day_direction_model(spark: SparkSession, data_dir: str, lags: int = 5) -> DataFrame:
    """Probability that each stock's next close is up, with its advice and the
    model's held-out accuracy."""
    return direction.next_day_direction(_history(spark, data_dir), lags=lags)


def min_variance_portfolio(spark: SparkSession, data_dir: str, delta: float = 0.1) -> DataFrame:
    """Weights over stocks that minimise the variance of daily portfolio returns."""
    return portfolio.min_variance_weights(prices.daily_returns(_history(spark, data_dir)), delta=delta)


def quote_payload_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock health of the saved quote response."""
    return prices.quote_payload_health(tables.quote_payloads(spark, data_dir))


def _json_number(entry: str, key: str, sql_type: str, kinds: str) -> str:
    return (f"CASE WHEN json_type({entry}, '$.{key}') IN ({kinds}) "
            f"THEN CAST(json_extract({entry}, '$.{key}') AS {sql_type}) END AS {key}")


# Price history in DuckDB: one row per element of a complete ``prices`` array.
HISTORY_CTE = f"""
bodies AS (
  SELECT stock_name, json_extract(body, '$.prices[*]') AS arr FROM quote_payloads
  WHERE (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.prices') = 'ARRAY' ELSE false END) IS TRUE),
elements AS (
  SELECT stock_name, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS e FROM bodies),
history AS (
  SELECT stock_name, pos,
    {_json_number('e', 'date', 'BIGINT', "'BIGINT', 'UBIGINT'")},
    {_json_number('e', 'open', 'DOUBLE', "'BIGINT', 'UBIGINT', 'DOUBLE'")},
    {_json_number('e', 'close', 'DOUBLE', "'BIGINT', 'UBIGINT', 'DOUBLE'")},
    {_json_number('e', 'adjclose', 'DOUBLE', "'BIGINT', 'UBIGINT', 'DOUBLE'")}
  FROM elements)"""

SUMMARY_CTE = """
summary AS (
  SELECT stock_name,
         CASE WHEN arg_max(adjclose, pos) <> 0
              THEN (arg_min(adjclose, pos) - arg_max(adjclose, pos)) / arg_max(adjclose, pos) END AS yearly_return,
         avg(adjclose) AS mean_price, min(adjclose) AS min_price, max(adjclose) AS max_price,
         stddev_pop(adjclose) AS price_stddev
  FROM history WHERE adjclose IS NOT NULL GROUP BY stock_name)"""

USABLE_RETURNS_CTE = """
usable AS (SELECT * FROM history WHERE adjclose IS NOT NULL),
returns AS (
  SELECT stock_name, pos, date, adjclose,
         CASE WHEN lead(adjclose) OVER w <> 0 THEN adjclose / lead(adjclose) OVER w - 1 END AS daily_return
  FROM usable WINDOW w AS (PARTITION BY stock_name ORDER BY pos))"""

PARSE_PRICE_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

LATEST_QUOTES_SQL = f"WITH {HISTORY_CTE} SELECT stock_name, date, open, close FROM history WHERE pos = 0"

STOCK_SUMMARY_SQL = f"""
WITH {HISTORY_CTE}, {SUMMARY_CTE}
SELECT stock_name, '28/06/2025 00:00:00' AS date_of_query, yearly_return, mean_price, min_price, max_price, price_stddev
FROM summary
"""

STOCK_METRIC_LOOKUP_SQL = f"""
WITH {HISTORY_CTE}, {SUMMARY_CTE}
SELECT stock_name, metric, value FROM summary
UNPIVOT INCLUDE NULLS (value FOR metric IN (yearly_return, mean_price, min_price, max_price, price_stddev))
"""

DAILY_RETURNS_SQL = f"WITH {HISTORY_CTE}, {USABLE_RETURNS_CTE} SELECT * FROM returns"

MOVING_AVERAGE_PRICES_SQL = f"""
WITH {HISTORY_CTE}, usable AS (SELECT * FROM history WHERE adjclose IS NOT NULL)
SELECT stock_name, pos, date, adjclose, avg(adjclose) OVER w AS ma20, CAST(count(*) OVER w AS INTEGER) AS points
FROM usable WINDOW w AS (PARTITION BY stock_name ORDER BY pos ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {HISTORY_CTE}, {USABLE_RETURNS_CTE}
SELECT stock_name, pos, date,
       CASE WHEN count(*) OVER w = 20 AND count(daily_return) OVER w = 20 THEN stddev_pop(daily_return) OVER w END AS volatility
FROM returns WINDOW w AS (PARTITION BY stock_name ORDER BY pos ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
"""

MONTHLY_RETURNS_SQL = f"""
WITH {HISTORY_CTE},
m AS (
  SELECT stock_name, strftime(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER), '%Y-%m') AS month,
         arg_max(adjclose, (date, -pos)) AS month_end_adjclose
  FROM history WHERE adjclose IS NOT NULL GROUP BY ALL)
SELECT stock_name, month, month_end_adjclose,
       CASE WHEN lag(month_end_adjclose) OVER w <> 0 THEN month_end_adjclose / lag(month_end_adjclose) OVER w - 1 END AS monthly_return
FROM m WINDOW w AS (PARTITION BY stock_name ORDER BY month)
"""

MAX_DRAWDOWN_SQL = f"""
WITH {HISTORY_CTE},
dd AS (
  SELECT stock_name, pos, date, adjclose, peak,
         CASE WHEN peak <> 0 THEN adjclose / peak - 1 END AS drawdown
  FROM (SELECT *, max(adjclose) OVER (PARTITION BY stock_name ORDER BY pos DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
        FROM history WHERE adjclose IS NOT NULL)),
worst AS (SELECT stock_name, min(drawdown) AS max_drawdown FROM dd WHERE drawdown IS NOT NULL GROUP BY 1),
trough AS (
  SELECT w.stock_name, w.max_drawdown, arg_min(dd.date, (dd.date, dd.pos)) AS trough_date,
         arg_min(dd.peak, (dd.date, dd.pos)) AS peak_price
  FROM worst w JOIN dd ON dd.stock_name = w.stock_name AND dd.drawdown = w.max_drawdown GROUP BY 1, 2)
SELECT t.stock_name, t.max_drawdown,
       (SELECT max(date) FROM dd WHERE dd.stock_name = t.stock_name AND dd.adjclose = t.peak_price
                                   AND dd.date <= t.trough_date) AS peak_date,
       t.trough_date
FROM trough t
"""

QUOTE_PAYLOAD_HEALTH_SQL = f"""
WITH {HISTORY_CTE},
agg AS (SELECT stock_name, CAST(count(*) AS INTEGER) AS entries, CAST(count(adjclose) AS INTEGER) AS usable,
               max(date) AS newest_date, min(date) AS oldest_date FROM history GROUP BY 1)
SELECT q.stock_name,
       CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.prices') = 'ARRAY'
            ELSE false END IS TRUE AS parsed,
       CASE WHEN parsed THEN COALESCE(entries, 0) END AS entries,
       CASE WHEN parsed THEN COALESCE(usable, 0) END AS usable,
       CASE WHEN parsed THEN COALESCE(entries, 0) - COALESCE(usable, 0) END AS no_adjclose,
       CASE WHEN parsed THEN newest_date END AS newest_date,
       CASE WHEN parsed THEN oldest_date END AS oldest_date,
       COALESCE(parsed AND usable > 0, false) AS has_summary
FROM quote_payloads q LEFT JOIN agg ON q.stock_name = agg.stock_name
"""

RETURN_CORRELATIONS_SQL = f"""
WITH {HISTORY_CTE}, {USABLE_RETURNS_CTE},
r AS (SELECT stock_name, date, daily_return FROM returns WHERE daily_return IS NOT NULL)
SELECT a.stock_name AS stock_a, b.stock_name AS stock_b, COUNT(*) AS n_days,
       CASE WHEN var_pop(a.daily_return) > 1e-12 * avg(a.daily_return * a.daily_return)
             AND var_pop(b.daily_return) > 1e-12 * avg(b.daily_return * b.daily_return)
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.stock_name < b.stock_name
GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""

EWMA_PRICES_SQL = f"""
WITH RECURSIVE {HISTORY_CTE},
u AS (SELECT stock_name, pos, date, adjclose,
             ROW_NUMBER() OVER (PARTITION BY stock_name ORDER BY pos DESC) AS t
      FROM history WHERE adjclose IS NOT NULL),
e AS (SELECT stock_name, pos, date, t, adjclose AS ewma FROM u WHERE t = 1
      UNION ALL
      SELECT u.stock_name, u.pos, u.date, u.t, 0.1 * u.adjclose + 0.9 * e.ewma
      FROM e JOIN u ON u.stock_name = e.stock_name AND u.t = e.t + 1)
SELECT stock_name, pos, date, ewma FROM e
"""
