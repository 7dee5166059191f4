"""Approximate and sampled statistics of trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import approx
from stockpulse.schemas import TRADE_COLUMN_NAMES
from stockpulse.sources import tables


def approx_trade_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the traded price per stock and side."""
    return approx.trade_price_quantiles(tables.trade_log(spark, data_dir))


def approx_daily_distinct_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct stocks looked up or traded each day."""
    return approx.daily_distinct_stocks(tables.trade_log(spark, data_dir), tables.call_log(spark, data_dir))


def heavy_hitter_stocks(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Stocks that each carry at least one percent of all trades."""
    return approx.heavy_hitters(tables.trade_log(spark, data_dir), share=share)


def sampled_trade_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20250628) -> DataFrame:
    """A reproducible one-percent random sample of trade events."""
    return approx.sample_rows(tables.trade_log(spark, data_dir), fraction, seed).select(*TRADE_COLUMN_NAMES)
