"""Data-quality checks of the landed event tables and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.operators.joins import asof_join, step_ranges
from stockpulse.schemas import CALL_COLUMN_NAMES, TRADE_COLUMN_NAMES


def trade_amount_mismatches(trades: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Trades with a quantity whose recorded amount is null or differs from
    ``price * quantity`` by more than ``rel_tol * max(1, |expected|)``."""
    expected = F.col("price") * F.col("quantity")
    t = trades.where(F.col("quantity").isNotNull()).withColumn("expected_amount", expected)
    off = F.abs(F.col("transaction_amount") - F.col("expected_amount")) > F.lit(rel_tol) * F.greatest(
        F.lit(1.0), F.abs(F.col("expected_amount"))
    )
    return t.where(F.col("transaction_amount").isNull() | off)


def event_type_mismatches(trades: DataFrame, calls: DataFrame) -> DataFrame:
    """Events whose ``event_type`` does not name their own stock in the
    expected form, counted per table, stock and event type."""
    name = F.col("stock_name")
    trade_ok = (F.col("event_type") == F.concat(F.lit("buy_"), name)) | (
        F.col("event_type") == F.concat(F.lit("sell_"), name)
    )
    call_ok = F.col("event_type") == F.concat(F.lit("check_stock_"), name)
    t = trades.where(~F.coalesce(trade_ok, F.lit(False))).groupBy("stock_name", "event_type").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("trade_log").alias("table_name"), "*")
    c = calls.where(~F.coalesce(call_ok, F.lit(False))).groupBy("stock_name", "event_type").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("call_log").alias("table_name"), "*")
    return t.unionByName(c)


def duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows stored more than once, with their number of copies
    (nulls compare equal)."""
    cols = columns or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def fold_name(name="stock_name"):
    """Name with surrounding white space removed and lower-cased."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def stock_name_case_variants(trades: DataFrame, calls: DataFrame) -> DataFrame:
    """Stock names spelled several ways, with the row count of each spelling.

    Spellings are counted first (one row per distinct name), so the window
    that finds folded forms with several spellings sees only that small set."""
    names = trades.select("stock_name").unionByName(calls.select("stock_name")).where(F.col("stock_name").isNotNull())
    spellings = names.groupBy(F.col("stock_name").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    with_fold = spellings.withColumn("folded", fold_name("spelling"))
    w = Window.partitionBy("folded")
    return (
        with_fold.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") >= 2)
        .select("folded", "spelling", "rows")
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row, null and distinct-value counts of every column, in one scan.

    Spark plans the distinct counts together (one ``Expand`` feeding a
    map-side de-duplication per column and value), so the table is read and
    shuffled once; distinct values compare exactly, with each column's own
    type."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
    per_col = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("distinct_values"))
        for i, c in enumerate(df.columns)
    ])
    return df.agg(*aggs).select(
        F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(per_col)
    ).select("table_name", "column_name", "rows", "nulls", "distinct_values")


def event_log_profile(trades: DataFrame, calls: DataFrame) -> DataFrame:
    return column_profile(trades.select(*TRADE_COLUMN_NAMES), "trade_log").unionByName(
        column_profile(calls.select(*CALL_COLUMN_NAMES), "call_log")
    )


def with_expected_price(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Adds ``expected_price``, the market quote of the time, to trades with a
    ``side``: buys need the ``open`` and sales the ``close`` of the smallest-pos
    entry of the same stock dated at or before the trade whose needed price is
    non-null.  Null without such an entry."""
    date_ms = (F.col("date") * F.lit(1000)).alias("date_ms")
    entries = history.select("stock_name", F.lit("buy").alias("side"), date_ms, "pos", F.col("open").alias("needed")).where(
        F.col("needed").isNotNull()
    ).unionByName(
        history.select("stock_name", F.lit("sell").alias("side"), date_ms, "pos", F.col("close").alias("needed")).where(
            F.col("needed").isNotNull()
        )
    )
    ranges = step_ranges(entries, ["stock_name", "side"], "date_ms", "pos", ["needed"])
    m = asof_join(trades, ranges, ["stock_name", "side"], "transaction_timestamp", keep_unmatched=True)
    return m.select(*trades.columns, F.col("_entry.needed").alias("expected_price"))


def trade_price_reconciliation(trades: DataFrame, history: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Trades whose recorded price disagrees with the market quote of their
    time, or that have no quote (see :func:`with_expected_price`)."""
    et = F.col("event_type")
    side = F.when(et.startswith("buy_"), "buy").when(et.startswith("sell_"), "sell")
    t = trades.where(F.col("stock_name").isNotNull() & F.col("transaction_timestamp").isNotNull()).withColumn(
        "side", side
    ).where(F.col("side").isNotNull()).select("stock_name", "side", "transaction_timestamp", "price")
    expected = F.col("expected_price")
    status = F.when(expected.isNull(), "no_quote").when(F.abs(F.col("price") - expected) > F.lit(tolerance), "mismatch")
    return with_expected_price(t, history).withColumn("status", status).where(F.col("status").isNotNull())
