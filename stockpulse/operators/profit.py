"""Realised profit: shares bought matched with shares sold, first in, first out.

A trade of ``quantity`` shares covers a range of share numbers, counted
separately for the purchases and the sales of a stock.  The n-th share bought
belongs to the n-th share sold, so matching shares is intersecting ranges: there
is never a row per share.

Days are matched first.  That leaves one cell for each pair of a purchase day
and a sale day that share numbers, and the trades are then matched cell by cell.
So even a stock with most of all trades is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.time import utc_day


def intersect_ranges(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The ranges that ``left`` and ``right`` have in common, per ``keys``.

    Both hold ``start``, ``end`` (exclusive) and further columns; ranges of one
    side don't overlap.  Gives ``start``, ``end`` and both rows as structs
    ``left`` and ``right``.  Sorting by start is enough: each range holds until
    the next one of its side, so there are at most as many results as inputs.
    """
    row = lambda df: F.struct("end", *[c for c in df.columns if c not in (*keys, "end")])
    sides = left.select(*keys, "start", row(left).alias("left")).unionByName(
        right.select(*keys, "start", row(right).alias("right")), allowMissingColumns=True)
    points = sides.groupBy(*keys, "start").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    order = Window.partitionBy(*keys).orderBy("start")
    current = points.select(*keys, "start", F.lead("start").over(order).alias("next"),
                            *[F.last(side, ignorenulls=True).over(order).alias(side) for side in ("left", "right")])
    return current.where(F.col("left").isNotNull() & F.col("right").isNotNull()).select(
        *keys, "start", F.least("next", "left.end", "right.end").alias("end"), "left", "right").where("start < end")


def _numbered(trades: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """The trades of a side with their share numbers within the day, and the days
    with their share numbers within the stock."""
    day, ms = f"{side}_day", F.col("transaction_timestamp")
    own = trades.where(F.col("stock_name").isNotNull() & ms.isNotNull() & (F.col("quantity") > 0) & F.col("event_type").startswith(f"{side}_")).select(
        "stock_name", utc_day(ms).alias(day), ms.alias("ms"), "price", F.col("quantity").cast("long").alias("shares"))
    upto = F.sum("shares").over(Window.partitionBy("stock_name", day).orderBy("ms", "price").rowsBetween(Window.unboundedPreceding, 0))
    rows = own.withColumn("upto", upto)
    until = F.sum("shares").over(Window.partitionBy("stock_name").orderBy(day))
    days = own.groupBy("stock_name", day).agg(F.sum("shares").alias("shares")).select(
        "stock_name", day, (until - F.col("shares")).alias("start"), until.alias("end"))
    return rows, days


def match_shares(trades: DataFrame) -> DataFrame:
    """Shares bought matched with shares sold: ``stock_name``, ``shares``, and the
    trades ``bought`` and ``sold`` (each ``ms`` and ``price``).

    Shares are numbered by trade time, the lower price first among equals.  The
    n-th share bought is matched with the n-th share sold, whichever came first;
    shares without a match are left out.
    """
    purchases, purchase_days = _numbered(trades, "buy")
    sales, sale_days = _numbered(trades, "sell")
    cells = intersect_ranges(purchase_days, sale_days, ["stock_name"]).select(
        "stock_name", F.col("left.buy_day").alias("buy_day"), F.col("right.sell_day").alias("sell_day"),
        F.col("start").alias("from"), F.col("end").alias("to"), F.col("left.start").alias("buy_start"), F.col("right.start").alias("sell_start"))

    def in_cells(rows: DataFrame, side: str) -> DataFrame:
        last = F.col(f"{side}_start") + F.col("upto")
        return rows.join(cells, ["stock_name", f"{side}_day"]).select(
            "stock_name", "buy_day", "sell_day", F.greatest("from", last - F.col("shares")).alias("start"), F.least("to", last).alias("end"), "ms", "price",
        ).where("start < end")

    matched = intersect_ranges(in_cells(purchases, "buy"), in_cells(sales, "sell"), ["stock_name", "buy_day", "sell_day"])
    return matched.select("stock_name", (F.col("end") - F.col("start")).alias("shares"), F.col("left").alias("bought"), F.col("right").alias("sold"))


def monthly_trade_profit(trades: DataFrame) -> DataFrame:
    """Profit realised per stock and UTC month (``yyyy-MM``): matched ``shares``,
    their ``cost``, ``proceeds`` and ``profit``, rounded to cents.  A match counts in
    the month of the later of its two trades."""
    month = F.date_format(utc_day(F.greatest("bought.ms", "sold.ms")), "yyyy-MM")
    cost, proceeds = F.sum(F.col("shares") * F.col("bought.price")), F.sum(F.col("shares") * F.col("sold.price"))
    return match_shares(trades).groupBy("stock_name", month.alias("month")).agg(
        F.sum("shares").alias("shares"), F.round(cost, 2).alias("cost"), F.round(proceeds, 2).alias("proceeds"), F.round(proceeds - cost, 2).alias("profit"))
