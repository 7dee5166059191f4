"""Reading the service's stored tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory).  Readers select only the columns a job needs so that
Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_LOG = "trade_log"
CALL_LOG = "call_log"
WEB_REQUESTS = "web_requests"
QUOTE_PAYLOADS = "quote_payloads"
CALL_RECORDS = "call_records"
TRADE_RECORDS = "trade_records"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trade events (stored table of the trade ingest)."""
    return read_table(spark, data_dir, TRADE_LOG)


def call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lookup events (stored table of the lookup ingest)."""
    return read_table(spark, data_dir, CALL_LOG)


def web_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request log of the service."""
    return read_table(spark, data_dir, WEB_REQUESTS)


def quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved quote-service responses, one per stock."""
    return read_table(spark, data_dir, QUOTE_PAYLOADS)
