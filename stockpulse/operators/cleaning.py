"""Landed trades made fit for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.schemas import TRADE_COLUMN_NAMES


def clean_trades(trades: DataFrame, stocks: DataFrame) -> DataFrame:
    """Each trade once, with its side, listed stock name and restated amount.

    Identical rows are retries of one trade.  Spellings that differ from a name
    in ``stocks.stock_name`` only by case or outer spaces become that name; a
    trade without a name takes it from its ``event_type``.  ``reason`` tells why
    a trade is unusable (``no_side``, ``unknown_stock``, ``no_quantity``) and is
    null for clean ones.
    """
    kind = F.col("event_type")
    side = F.when(kind.startswith("buy_"), "buy").when(kind.startswith("sell_"), "sell")
    typed = F.coalesce("stock_name", F.when(F.col("side").isNotNull(), F.regexp_replace("event_type", "^(buy|sell)_", "")))
    listed = stocks.select(F.col("stock_name").alias("_listed")).distinct()
    named = trades.select(*TRADE_COLUMN_NAMES).distinct().withColumn("side", side).withColumn("_name", F.upper(F.trim(typed)))
    reason = (
        F.when(F.col("side").isNull(), "no_side").when(F.col("_listed").isNull(), "unknown_stock")
        .when(F.col("quantity").isNull(), "no_quantity")
    )
    return named.join(listed, F.col("_name") == F.col("_listed"), "left").select(
        F.col("_listed").alias("stock_name"), "side", "quantity", "price",
        (F.col("price") * F.col("quantity")).alias("transaction_amount"), "transaction_timestamp", reason.alias("reason"),
    )


def write_clean_trades(cleaned: DataFrame, folder: str) -> None:
    """Writes clean trades to the table ``destination=clean`` below ``folder``
    and the others to ``destination=quarantine``, in one pass."""
    destination = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    cleaned.withColumn("destination", destination).write.partitionBy("destination").parquet(folder)
