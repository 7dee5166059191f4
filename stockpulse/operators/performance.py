"""Paid and present value of the shares that customers hold, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.time import utc_day
from stockpulse.operators.joins import DAY_MS, asof_join, step_ranges
from stockpulse.operators.quality import with_expected_price


def daily_performance(cleaned: DataFrame, history: DataFrame) -> DataFrame:
    """``day``, ``net_paid``, ``market_value`` and ``profit`` for every UTC day from the
    first trade to the last.

    ``cleaned`` has the columns of :func:`~stockpulse.operators.cleaning.clean_trades`.
    A trade counts at the market quote of its time; without one it is left out.
    Shares are valued at the newest close of the day or before, at 0 without one.

    Trades are first summed by stock and day, so a much-traded stock is no larger
    than others from there on: each has one row a day.
    """
    dated = cleaned.where(F.col("reason").isNull() & F.col("transaction_timestamp").isNotNull())
    priced = with_expected_price(dated.select("stock_name", "side", "quantity", "transaction_timestamp"), history).where(F.col("expected_price").isNotNull())
    shares = F.when(F.col("side") == "buy", F.col("quantity").cast("long")).otherwise(-F.col("quantity").cast("long"))
    flows = priced.groupBy("stock_name", utc_day("transaction_timestamp").alias("day")).agg(
        F.sum(shares).alias("shares"), F.sum(shares * F.col("expected_price")).alias("paid"))
    last_day = flows.agg(F.max("day")).scalar()
    # a stock has a row for each day from its first trade on
    following = F.coalesce(F.lead("day").over(Window.partitionBy("stock_name").orderBy("day")), F.date_add(last_day, 1))
    so_far = Window.partitionBy("stock_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    changes = flows.select("stock_name", "day", following.alias("until"), F.sum("shares").over(so_far).alias("shares"), F.sum("paid").over(so_far).alias("paid"))
    held = changes.select("stock_name", "shares", "paid", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"))
    day_end = (F.unix_date("day") + 1) * F.lit(float(DAY_MS)) - 1
    closes = history.where(F.col("close").isNotNull()).select("stock_name", (F.col("date") * 1000).alias("date_ms"), "pos", "close")
    valued = asof_join(held.withColumn("day_end", day_end), step_ranges(closes, ["stock_name"], "date_ms", "pos", ["close"]), ["stock_name"], "day_end", keep_unmatched=True)
    value = F.sum(F.col("shares") * F.coalesce("_entry.close", F.lit(0.0)))
    return valued.groupBy("day").agg(F.sum("paid").alias("net_paid"), value.alias("market_value"), (value - F.sum("paid")).alias("profit"))
