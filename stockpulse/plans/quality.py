"""Data-quality jobs over the landed event tables and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import anomalies, prices, quality
from stockpulse.schemas import CALL_COLUMN_NAMES, TRADE_COLUMN_NAMES
from stockpulse.plans.prices import HISTORY_CTE
from stockpulse.sources import tables


def trade_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose recorded amount is not price times quantity."""
    return quality.trade_amount_mismatches(tables.trade_log(spark, data_dir))


def event_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events whose event_type does not name their own stock."""
    return quality.event_type_mismatches(tables.trade_log(spark, data_dir), tables.call_log(spark, data_dir))


def duplicate_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade events stored more than once, with their number of copies."""
    return quality.duplicate_rows(tables.trade_log(spark, data_dir).select(*TRADE_COLUMN_NAMES))


def stock_name_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock names spelled several ways across both event tables."""
    return quality.stock_name_case_variants(tables.trade_log(spark, data_dir), tables.call_log(spark, data_dir))


def event_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null and distinct counts per column of both event tables."""
    return quality.event_log_profile(tables.trade_log(spark, data_dir), tables.call_log(spark, data_dir))


def trade_price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose recorded price disagrees with the quote of their time."""
    history = prices.parse_price_history(tables.quote_payloads(spark, data_dir))
    return quality.trade_price_reconciliation(tables.trade_log(spark, data_dir), history)


def trade_anomaly_scores(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Each trade scored by how unusual its price, size and hour are for its stock."""
    return anomalies.trade_anomaly_scores(tables.trade_log(spark, data_dir), threshold=threshold)


TRADE_AMOUNT_MISMATCHES_SQL = """
SELECT *, price * quantity AS expected_amount FROM trade_log
WHERE quantity IS NOT NULL
  AND (transaction_amount IS NULL
       OR abs(transaction_amount - price * quantity) > 1e-6 * greatest(1.0, abs(price * quantity)))
"""

EVENT_TYPE_MISMATCHES_SQL = """
SELECT 'trade_log' AS table_name, stock_name, event_type, COUNT(*) AS rows FROM trade_log
WHERE NOT COALESCE(event_type = 'buy_' || stock_name OR event_type = 'sell_' || stock_name, false)
GROUP BY ALL
UNION ALL
SELECT 'call_log', stock_name, event_type, COUNT(*) FROM call_log
WHERE NOT COALESCE(event_type = 'check_stock_' || stock_name, false)
GROUP BY ALL
"""

DUPLICATE_TRADE_ROWS_SQL = f"""
SELECT {', '.join(TRADE_COLUMN_NAMES)}, COUNT(*) AS copies FROM trade_log GROUP BY ALL HAVING COUNT(*) > 1
"""

STOCK_NAME_CASE_VARIANTS_SQL = """
WITH n AS (SELECT stock_name FROM trade_log UNION ALL SELECT stock_name FROM call_log),
s AS (SELECT stock_name AS spelling, COUNT(*) AS rows FROM n WHERE stock_name IS NOT NULL GROUP BY 1),
f AS (SELECT lower(regexp_replace(spelling, '^\\s+|\\s+$', '', 'g')) AS folded, spelling, rows FROM s)
SELECT folded, spelling, rows FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING COUNT(*) >= 2)
"""


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
        f"COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


EVENT_LOG_PROFILE_SQL = _profile_sql("trade_log", TRADE_COLUMN_NAMES) + "\nUNION ALL\n" + _profile_sql(
    "call_log", CALL_COLUMN_NAMES
)

TRADE_PRICE_RECONCILIATION_SQL = f"""
WITH {HISTORY_CTE},
t AS (
  SELECT stock_name, CASE WHEN starts_with(event_type, 'buy_') THEN 'buy' ELSE 'sell' END AS side,
         transaction_timestamp, price
  FROM trade_log
  WHERE stock_name IS NOT NULL AND transaction_timestamp IS NOT NULL
    AND (starts_with(event_type, 'buy_') OR starts_with(event_type, 'sell_'))),
e AS (
  SELECT stock_name, 'buy' AS side, date * 1000 AS date_ms, pos, open AS needed FROM history WHERE open IS NOT NULL
  UNION ALL
  SELECT stock_name, 'sell', date * 1000, pos, close FROM history WHERE close IS NOT NULL),
m AS (
  SELECT t.*, (SELECT arg_min(needed, pos) FROM e
               WHERE e.stock_name = t.stock_name AND e.side = t.side AND e.date_ms <= t.transaction_timestamp)
              AS expected_price
  FROM t)
SELECT stock_name, side, transaction_timestamp, price, expected_price,
       CASE WHEN expected_price IS NULL THEN 'no_quote' ELSE 'mismatch' END AS status
FROM m WHERE expected_price IS NULL OR abs(price - expected_price) > 0.005
"""
