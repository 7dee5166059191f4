"""Tests of investment advice against past prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.time import utc_day, utc_day_of_seconds
from stockpulse.functions.trades import is_buy, is_sell
from stockpulse.operators.prices import daily_returns, monthly_returns


def backtest_top_stocks(history: DataFrame, k: int = 5) -> DataFrame:
    """Returns of holding last month's ``k`` best stocks, and of holding all.

    A stock takes part in a month when it has a return then and in the calendar
    month before; only the earlier return decides whether it is picked (ties:
    by name).  The growth columns compound the returns over all months so far.
    """
    returns = monthly_returns(history).where(F.col("monthly_return").isNotNull())
    by_month = Window.partitionBy("stock_name").orderBy("month")
    before = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    taking_part = (
        returns.withColumn("_earlier", F.lag(F.struct("month", "monthly_return")).over(by_month))
        .where(F.col("_earlier.month") == before)
        .select("stock_name", "month", "monthly_return", F.col("_earlier.monthly_return").alias("_earlier_return"))
    )
    best = Window.partitionBy("month").orderBy(F.desc("_earlier_return"), "stock_name")
    picks = taking_part.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)
    picked = picks.groupBy("month").agg(F.avg("monthly_return").alias("picked_return"))
    market = taking_part.groupBy("month").agg(F.count(F.lit(1)).alias("stocks"), F.avg("monthly_return").alias("market_return"))
    so_far = Window.orderBy("month")  # one row per month

    def growth(returned: str) -> Column:
        return F.aggregate(F.collect_list(F.lit(1.0) + F.col(returned)).over(so_far), F.lit(1.0), lambda product, x: product * x)

    return market.join(picked, "month").select(
        "month", "stocks", "picked_return", "market_return",
        growth("picked_return").alias("picked_growth"), growth("market_return").alias("market_growth"),
    )


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation; null when either series is constant."""
    varies = (F.min(x) != F.max(x)) & (F.min(y) != F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def activity_before_returns(trades: DataFrame, calls: DataFrame, history: DataFrame, min_days: int = 20) -> DataFrame:
    """How a day's net purchases and lookups of a stock go with its next return.

    A return belongs to the day of its older price; only days within the span
    of the trade log count.  Days without activity count as zero.  Stocks with
    fewer than ``min_days`` such returns are left out.
    """
    older = F.lead("date").over(Window.partitionBy("stock_name").orderBy("pos"))
    returns = daily_returns(history).withColumn("day", utc_day_of_seconds(older)).where(F.col("daily_return").isNotNull())
    span = trades.agg(F.struct(
        utc_day(F.min("transaction_timestamp")).alias("first"), utc_day(F.max("transaction_timestamp")).alias("last")
    )).scalar()
    returns = returns.where(F.col("day").between(span["first"], span["last"])).select("stock_name", "day", "daily_return")
    signed = F.when(is_buy(), F.col("quantity").cast("long")).otherwise(0) - F.when(is_sell(), F.col("quantity").cast("long")).otherwise(0)
    bought = trades.groupBy("stock_name", utc_day("transaction_timestamp").alias("day")).agg(F.sum(signed).alias("_net"))
    looked_up = calls.groupBy("stock_name", utc_day("query_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("_lookups"))
    days = returns.join(bought, ["stock_name", "day"], "left").join(looked_up, ["stock_name", "day"], "left").select(
        "stock_name", "daily_return",
        F.coalesce("_net", F.lit(0)).cast("double").alias("net_bought"),
        F.coalesce("_lookups", F.lit(0)).cast("double").alias("lookups"),
    )
    return days.groupBy("stock_name").agg(
        F.count(F.lit(1)).alias("days"),
        _correlation("daily_return", "net_bought").alias("net_bought_correlation"),
        _correlation("daily_return", "lookups").alias("lookups_correlation"),
    ).where(F.col("days") >= min_days)
