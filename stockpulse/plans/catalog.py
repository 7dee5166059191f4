"""Catalog jobs: register, compact, complete and query the landed event tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import ingest
from stockpulse.plans.streams import KEPT_EVENTS_CTE
from stockpulse.schemas import CALL_COLUMN_NAMES, TRADE_COLUMN_NAMES
from stockpulse.session import new_work_dir
from stockpulse.sources import backfill, catalog, compaction, tables

# Interest against action: lookups and trades of each stock per week.
DEFAULT_ADHOC_SQL = """
WITH activity AS (
  SELECT stock_name, query_timestamp AS at, 1 AS lookup, 0 AS trade FROM stock_call
  UNION ALL
  SELECT stock_name, transaction_timestamp, 0, 1 FROM stock_operation
)
SELECT date(date_trunc('week', timestamp_millis(CAST(at AS BIGINT)))) AS week, stock_name,
       sum(lookup) AS lookups, sum(trade) AS trades
FROM activity
WHERE stock_name IS NOT NULL AND at IS NOT NULL
GROUP BY ALL
ORDER BY week, lookups DESC, stock_name
"""


def register_landed_tables(spark: SparkSession, data_dir: str) -> None:
    """Registers ``stock_call`` over the landed lookup events and
    ``stock_operation`` over the landed trade events of ``data_dir``."""
    catalog.register_event_table(spark, catalog.CALL_TABLE, tables.table_path(data_dir, tables.CALL_LOG), "call")
    catalog.register_event_table(spark, catalog.TRADE_TABLE, tables.table_path(data_dir, tables.TRADE_LOG), "trade")


def register_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers both event tables and describes them: one row per table and
    column with its position, type and the table's row count."""
    register_landed_tables(spark, data_dir)
    listed = {row["tableName"] for row in catalog.list_event_tables(spark).collect()}
    described = [catalog.table_columns(spark, t) for t in (catalog.CALL_TABLE, catalog.TRADE_TABLE) if t in listed]
    return reduce(DataFrame.unionByName, described)


def adhoc_event_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Runs SQL text against the registered lookup and trade tables."""
    register_landed_tables(spark, data_dir)
    return catalog.run_sql(spark, sql)


REGISTER_EVENT_TABLES_SQL = """
WITH cols AS (
  SELECT * FROM (VALUES
    ('stock_call', 1, 'accept', 'string'), ('stock_call', 2, 'content_length', 'string'),
    ('stock_call', 3, 'content_type', 'string'), ('stock_call', 4, 'host', 'string'),
    ('stock_call', 5, 'user_agent', 'string'), ('stock_call', 6, 'stock_name', 'string'),
    ('stock_call', 7, 'event_type', 'string'), ('stock_call', 8, 'query_timestamp', 'double'),
    ('stock_operation', 1, 'accept', 'string'), ('stock_operation', 2, 'content_length', 'string'),
    ('stock_operation', 3, 'content_type', 'string'), ('stock_operation', 4, 'host', 'string'),
    ('stock_operation', 5, 'user_agent', 'string'), ('stock_operation', 6, 'stock_name', 'string'),
    ('stock_operation', 7, 'quantity', 'int'), ('stock_operation', 8, 'price', 'double'),
    ('stock_operation', 9, 'event_type', 'string'), ('stock_operation', 10, 'transaction_amount', 'double'),
    ('stock_operation', 11, 'transaction_timestamp', 'double')) t(table_name, position, column_name, data_type)),
counts AS (SELECT 'stock_call' AS table_name, COUNT(*) AS row_count FROM call_log
           UNION ALL SELECT 'stock_operation', COUNT(*) FROM trade_log)
SELECT cols.table_name, CAST(position AS INTEGER) AS position, column_name, data_type, row_count
FROM cols JOIN counts USING (table_name)
"""


def compact_event_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrites both landed event tables by day into few files: one row per table
    and day.  ``target`` keeps the compacted tables; a new folder by default."""
    target = target or new_work_dir(spark, "event-tables")
    compacted = []
    for name, table, kind in ((catalog.CALL_TABLE, tables.CALL_LOG, "call"), (catalog.TRADE_TABLE, tables.TRADE_LOG, "trade")):
        days = compaction.compact_event_table(spark, tables.table_path(data_dir, table), kind, f"{target}/{name}")
        compacted.append(days.select(F.lit(name).alias("table_name"), "event_day", "rows", "files"))
    return reduce(DataFrame.unionByName, compacted)


COMPACT_EVENT_TABLES_SQL = """
WITH e AS (SELECT 'stock_call' AS table_name, query_timestamp AS ms FROM call_log
           UNION ALL SELECT 'stock_operation', transaction_timestamp FROM trade_log)
SELECT table_name, CAST(make_timestamp(CAST(floor(ms / 86400000) AS BIGINT) * 86400000000) AS DATE) AS event_day,
       count(*) AS rows, 1 AS files
FROM e GROUP BY ALL
"""


def backfill_missing_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Events of both topics that their tables lack, with the number of missing
    copies, after storing those.  ``target`` keeps what is added to the tables, so
    that a further run finds nothing missing; a new folder by default."""
    target, report = target or new_work_dir(spark, "backfill"), new_work_dir(spark, "backfill-report")
    calls = ingest.call_events(tables.read_table(spark, data_dir, tables.CALL_RECORDS))
    trades = ingest.trade_events(tables.read_table(spark, data_dir, tables.TRADE_RECORDS))
    gaps = [
        backfill.backfill_event_table(events, kind, tables.table_path(data_dir, table), f"{target}/{name}", f"{report}/{name}").withColumn("table_name", F.lit(name))
        for name, table, kind, events in ((catalog.CALL_TABLE, tables.CALL_LOG, "call", calls), (catalog.TRADE_TABLE, tables.TRADE_LOG, "trade", trades))
    ]
    both = gaps[0].unionByName(gaps[1], allowMissingColumns=True)
    return both.select("table_name", *_EVENT_COLUMNS, "missing")


_EVENT_COLUMNS = [c for c in TRADE_COLUMN_NAMES if not c.startswith("transaction")] + ["query_timestamp", "transaction_amount", "transaction_timestamp"]


def _missing_sql(name: str, events: str, table: str, columns: list[str]) -> str:
    held = ", ".join(columns)
    shown = ", ".join(c if c in columns else f"NULL AS {c}" for c in _EVENT_COLUMNS)
    return f"""SELECT '{name}' AS table_name, {shown}, CAST(sum(n) AS BIGINT) AS missing
FROM (SELECT {held}, 1 AS n FROM {events} UNION ALL SELECT {held}, -1 FROM {table}) GROUP BY {held} HAVING sum(n) > 0"""


BACKFILL_MISSING_EVENTS_SQL = f"""
WITH {KEPT_EVENTS_CTE}
{_missing_sql("stock_call", "calls", "call_log", CALL_COLUMN_NAMES)}
UNION ALL
{_missing_sql("stock_operation", "trades", "trade_log", TRADE_COLUMN_NAMES)}
"""
