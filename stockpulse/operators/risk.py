"""Losses that present holdings would have made on past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.time import utc_day


def tail_risk(holdings: DataFrame, returns: DataFrame, one_in: int = 20) -> DataFrame:
    """Mean result of every held stock over the worst days of all holdings together.

    ``holdings`` has ``stock_name`` and ``market_value`` (stocks without a value are
    left out), ``returns`` has ``stock_name``, ``date`` (epoch seconds) and
    ``daily_return``.  Every day with a return of a held stock is replayed on the
    present values; the worst one in ``one_in`` days counts, rounded up, and of
    equal days the earlier.  A stock without a return on a day has made nothing then.
    ``bad_day_result`` is null if there are no days; over all stocks it sums to the
    mean result of the bad days.
    """
    held = holdings.where(F.col("market_value").isNotNull()).select("stock_name", "market_value")
    moves = returns.where(F.col("daily_return").isNotNull()).groupBy("stock_name", utc_day(F.col("date") * 1000).alias("day")).agg(F.sum("daily_return").alias("move"))
    results = moves.join(held, "stock_name").select("stock_name", "day", (F.col("market_value") * F.col("move")).alias("result"))
    # one row per trading day, so one task can order them
    worst = Window.orderBy("total", "day")
    days = results.groupBy("day").agg(F.sum("result").alias("total")).select(
        "day", F.row_number().over(worst).alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).alias("days"))
    bad_days = F.ceil(F.col("days") / one_in)
    bad = days.where(F.col("place") <= bad_days).select("day", bad_days.alias("bad_days"))
    losses = results.join(bad, "day").groupBy("stock_name").agg((F.sum("result") / F.first("bad_days")).alias("loss"))
    any_day = bad.agg(F.when(F.count(F.lit(1)) > 0, 0.0).alias("nothing")).scalar()
    return held.join(losses, "stock_name", "left").select("stock_name", "market_value", F.coalesce("loss", any_day).alias("bad_day_result"))
