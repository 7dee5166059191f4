"""Approximate and sampled statistics of trading activity.

These use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``) or per-row sampling, so a hot stock is folded into
small partial states before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.time import utc_day
from stockpulse.functions.trades import is_buy, is_sell


def with_sides(trades: DataFrame) -> DataFrame:
    """One row per trade and side it belongs to (a row that is both a
    purchase and a sale yields two rows)."""
    sides = F.filter(
        F.array(F.when(is_buy(), F.lit("buy")), F.when(is_sell(), F.lit("sell"))), lambda s: s.isNotNull()
    )
    return trades.withColumn("side", F.explode(sides))


def trade_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate median and 90th percentile of the price per
    stock and side.  The rank error is at most ``n / accuracy``."""
    t = with_sides(trades.where(F.col("stock_name").isNotNull()))
    return t.groupBy("stock_name", "side").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    ).select("stock_name", "side", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def daily_distinct_stocks(trades: DataFrame, calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct stock names looked up or traded per UTC day."""
    names = trades.select("stock_name", utc_day("transaction_timestamp").alias("day")).unionByName(
        calls.select("stock_name", utc_day("query_timestamp").alias("day"))
    ).where(F.col("stock_name").isNotNull() & F.col("day").isNotNull())
    return names.groupBy("day").agg(F.approx_count_distinct("stock_name", rsd).alias("approx_stocks"))


def heavy_hitters(trades: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Stocks carrying about ``share`` of all named trades or more.

    A frequent-items sketch counts in one pass with at most ``tracked``
    counters per task, however many names there are.  Its counts are off by
    less than ``4 / tracked`` of all rows, so the limit is set 5% lower.
    """
    named = trades.where(F.col("stock_name").isNotNull())
    top = F.expr(f"approx_top_k(stock_name, {int(2 / share)}, {tracked})")
    return named.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.inline("top")).where(
        F.col("count") >= 0.95 * share * F.col("n")
    ).select(F.col("item").alias("stock_name"), F.col("count").alias("est_rows"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Random sample of a table read from Parquet: each row, each copy
    separately, is kept with probability ``fraction``.  The choice depends on
    the seed and the row's place in its file, not on how the read is split."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40)))).select(*df.columns)
