"""Price history of each stock, parsed from saved quote-service responses.

A response body is ``{"prices": [...], ...}`` with entries newest first.  The
long ``history`` table has one row per list entry:
``stock_name, pos, date, open, close, adjclose`` where ``pos`` 0 is the newest
entry.  Entries without a numeric ``adjclose`` (dividends, partial entries)
stay in the table; the statistics use only *usable* entries, those with a
non-null ``adjclose``.

Each stock's history comes from one response, so a stock's rows are bounded
by the length of one list; windows partitioned by stock never see a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions.json import as_double, as_long, parse_document, variant_fields
from stockpulse.functions.time import utc_month
from stockpulse.schemas import QUOTE_BODY_SCHEMA

DEFAULT_QUERY_TIME = dt.datetime(2025, 6, 28, 0, 0, 0)
SUMMARY_METRICS = ["yearly_return", "mean_price", "min_price", "max_price", "price_stddev"]


def parsed_bodies(payloads: DataFrame) -> DataFrame:
    """Adds ``prices``: the parsed list, null when the body is not a complete
    JSON object with a ``prices`` array."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # In brackets, text after the object makes the array invalid or longer than one.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(QUOTE_BODY_SCHEMA), strict)
    whole = F.get(F.filter(F.array(bodies), lambda b: F.size(b) == 1), 0)
    # One element that isn't an object makes the typed read give up on the
    # list; only such bodies are read again, element by element.
    elements = F.try_variant_get(parse_document(F.col("body")), "$.prices", "array<variant>")
    return payloads.withColumn("prices", F.coalesce(F.get(whole, 0).getField("prices"), F.transform(elements, _entry)))


def _entry(element: Column) -> Column:
    """A list element as a price entry; all fields are null unless it is an object."""
    fields = variant_fields(element, ["date", "open", "close", "adjclose"])
    return F.struct(as_long(fields["date"]).alias("date"), *[as_double(fields[k]).alias(k) for k in ("open", "close", "adjclose")])


def parse_price_history(payloads: DataFrame) -> DataFrame:
    """One row per entry of each stock's ``prices`` list, keeping list order.

    ``posexplode_outer`` with the empty rows dropped afterwards: the plain
    generator makes the optimizer push an inferred ``size(prices) > 0`` filter
    below the parse, which would parse every body twice."""
    return parsed_bodies(payloads).select(
        "stock_name", F.posexplode_outer("prices").alias("pos", "entry")
    ).where(F.col("pos").isNotNull()).select(
        "stock_name",
        F.col("pos").cast("int").alias("pos"),
        F.col("entry.date").alias("date"),
        F.col("entry.open").alias("open"),
        F.col("entry.close").alias("close"),
        F.col("entry.adjclose").alias("adjclose"),
    )


def usable_history(history: DataFrame) -> DataFrame:
    """Entries with a non-null adjusted close."""
    return history.where(F.col("adjclose").isNotNull())


clean_price_history = usable_history


def price_endpoints(history: DataFrame) -> DataFrame:
    """Newest and oldest usable adjusted close per stock (``recent``,
    ``oldest``): the ends of the list after null entries are dropped."""
    return usable_history(history).groupBy("stock_name").agg(
        F.min_by("adjclose", "pos").alias("recent"), F.max_by("adjclose", "pos").alias("oldest")
    )


def latest_quotes(history: DataFrame) -> DataFrame:
    """The newest entry (pos 0) of each stock, taken as it is even when its
    prices are null: that entry prices trades (open for buys, close for sells)."""
    return history.where(F.col("pos") == 0).select("stock_name", "date", "open", "close")


def latest_close(history: DataFrame) -> DataFrame:
    """Close of the newest entry that has a close, per stock."""
    return (
        history.where(F.col("close").isNotNull())
        .groupBy("stock_name")
        .agg(F.min_by("close", "pos").alias("latest_close"))
    )


def summary_statistics(history: DataFrame) -> DataFrame:
    """Return, mean, min, max and population standard deviation of the
    usable adjusted closes, one row per stock with a usable entry.

    ``yearly_return`` is ``(recent - oldest) / oldest`` as a fraction, with
    recent and oldest the usable entries at the smallest and largest pos; it
    is null when the oldest price is 0.
    """
    usable = usable_history(history)
    return (
        usable.groupBy("stock_name")
        .agg(
            F.min_by("adjclose", "pos").alias("_recent"),
            F.max_by("adjclose", "pos").alias("_oldest"),
            F.avg("adjclose").alias("mean_price"),
            F.min("adjclose").alias("min_price"),
            F.max("adjclose").alias("max_price"),
            F.stddev_pop("adjclose").alias("price_stddev"),
        )
        .withColumn("yearly_return", F.try_divide(F.col("_recent") - F.col("_oldest"), F.col("_oldest")))
        .select("stock_name", *SUMMARY_METRICS)
    )


def stock_summary(history: DataFrame, query_time: dt.datetime = DEFAULT_QUERY_TIME) -> DataFrame:
    """Per stock price summary as the lookup answer gives it, with the query
    time (UTC) formatted as ``dd/MM/yyyy HH:mm:ss``."""
    stamp = query_time.strftime("%d/%m/%Y %H:%M:%S")
    return summary_statistics(history).select(
        "stock_name", F.lit(stamp).alias("date_of_query"), *SUMMARY_METRICS
    )


def summary_metrics(history: DataFrame, stock: str | None = None, metric: str | None = None) -> DataFrame:
    """The summary as ``stock_name, metric, value`` rows, optionally for one
    stock and/or one metric."""
    if stock is not None:
        history = history.where(F.col("stock_name") == stock)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in SUMMARY_METRICS])
    rows = summary_statistics(history).select("stock_name", F.inline(pairs))
    if metric is not None:
        rows = rows.where(F.col("metric") == metric)
    return rows


def daily_returns(history: DataFrame) -> DataFrame:
    """Return of each usable entry over the next older usable entry."""
    u = usable_history(history)
    older = F.lead("adjclose").over(Window.partitionBy("stock_name").orderBy("pos"))
    return u.select(
        "stock_name", "pos", "date", "adjclose",
        (F.try_divide(F.col("adjclose"), older) - F.lit(1.0)).alias("daily_return"),
    )


def moving_average_prices(history: DataFrame, points: int = 20) -> DataFrame:
    """Mean adjusted close over each usable entry and up to ``points - 1``
    next older usable entries."""
    w = Window.partitionBy("stock_name").orderBy("pos").rowsBetween(0, points - 1)
    return usable_history(history).select(
        "stock_name", "pos", "date", "adjclose",
        F.avg("adjclose").over(w).alias(f"ma{points}"),
        F.count(F.lit(1)).over(w).cast("int").alias("points"),
    )


def rolling_volatility(history: DataFrame, days: int = 20) -> DataFrame:
    """Population standard deviation of each usable entry's daily return and
    those of the ``days - 1`` next older entries; null for a short window or
    one holding a null return."""
    r = daily_returns(history)
    w = Window.partitionBy("stock_name").orderBy("pos").rowsBetween(0, days - 1)
    full = (F.count(F.lit(1)).over(w) == days) & (F.count("daily_return").over(w) == days)
    return r.select(
        "stock_name", "pos", "date",
        F.when(full, F.stddev_pop("daily_return").over(w)).alias("volatility"),
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the adjusted close per stock.

    ``drawdown = adjclose / running peak - 1`` (undefined for a zero peak);
    the trough is the earliest date reaching the smallest drawdown and the
    peak date the latest date at or before it whose price equals that peak.
    """
    running = Window.partitionBy("stock_name").orderBy(F.col("pos").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dd = (
        usable_history(history)
        .withColumn("peak", F.max("adjclose").over(running))
        .withColumn("drawdown", F.try_divide(F.col("adjclose"), F.col("peak")) - F.lit(1.0))
    )
    defined = dd.where(F.col("drawdown").isNotNull())
    worst = defined.withColumn("max_drawdown", F.min("drawdown").over(Window.partitionBy("stock_name")))
    trough = (
        worst.where(F.col("drawdown") == F.col("max_drawdown"))
        .groupBy("stock_name")
        .agg(
            F.first("max_drawdown").alias("max_drawdown"),
            F.min_by(F.struct("date", "peak"), F.struct("date", "pos")).alias("t"),
        )
        .select("stock_name", "max_drawdown", F.col("t.date").alias("trough_date"), F.col("t.peak").alias("peak_price"))
    )
    peaks = dd.select("stock_name", F.col("date").alias("p_date"), F.col("adjclose").alias("p_adj"))
    peak_date = (
        trough.join(peaks, "stock_name")
        .where((F.col("p_adj") == F.col("peak_price")) & (F.col("p_date") <= F.col("trough_date")))
        .groupBy("stock_name")
        .agg(F.max("p_date").alias("peak_date"))
    )
    return trough.join(peak_date, "stock_name", "left").select("stock_name", "max_drawdown", "peak_date", "trough_date")


def monthly_returns(history: DataFrame) -> DataFrame:
    """Month-end adjusted close per stock and UTC month, and its return over
    the previous month with data."""
    u = usable_history(history).withColumn("month", utc_month("date"))
    month_end = u.groupBy("stock_name", "month").agg(
        F.max_by("adjclose", F.struct("date", (-F.col("pos")).alias("neg_pos"))).alias("month_end_adjclose")
    )
    prev = F.lag("month_end_adjclose").over(Window.partitionBy("stock_name").orderBy("month"))
    return month_end.withColumn(
        "monthly_return", F.try_divide(F.col("month_end_adjclose"), prev) - F.lit(1.0)
    )


def ewma_prices(payloads: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of the usable adjusted closes.

    The recursion ``ewma = alpha * adjclose + (1 - alpha) * previous`` runs
    oldest first over each stock's own price list with ``aggregate``: the list
    of one response is the natural unit, so no shuffle and no collection of
    rows into a group is needed.
    """
    a = float(alpha)
    entries = F.transform(
        F.col("prices"),
        lambda e, i: F.struct(i.alias("pos"), e["date"].alias("date"), e["adjclose"].alias("adjclose")),
    )
    oldest_first = F.reverse(F.filter(entries, lambda e: e["adjclose"].isNotNull()))
    out_type = "array<struct<pos:int,date:bigint,ewma:double>>"
    start = F.struct(F.array().cast(out_type).alias("rows"), F.lit(None).cast("double").alias("last"))

    def step(acc, e):
        value = F.when(acc["last"].isNull(), e["adjclose"]).otherwise(
            F.lit(a) * e["adjclose"] + F.lit(1.0 - a) * acc["last"]
        )
        row = F.struct(e["pos"].alias("pos"), e["date"].alias("date"), value.alias("ewma"))
        return F.struct(F.array_append(acc["rows"], row).alias("rows"), value.alias("last"))

    result = F.aggregate(oldest_first, start, step)["rows"]
    return parsed_bodies(payloads).select("stock_name", F.inline(result)).select("stock_name", "pos", "date", "ewma")


def quote_payload_health(payloads: DataFrame) -> DataFrame:
    """Per saved response: readable or not, entry counts, null prices and
    date range.  Computed on each response row; nothing is shuffled."""
    p = parsed_bodies(payloads)
    parsed = F.col("prices").isNotNull()
    usable = F.size(F.filter("prices", lambda e: e["adjclose"].isNotNull()))
    dates = F.filter(F.transform("prices", lambda e: e["date"]), lambda d: d.isNotNull())
    return p.select(
        "stock_name",
        parsed.alias("parsed"),
        F.when(parsed, F.size("prices")).cast("int").alias("entries"),
        F.when(parsed, usable).cast("int").alias("usable"),
        F.when(parsed, F.size("prices") - usable).cast("int").alias("no_adjclose"),
        F.when(parsed, F.array_max(dates)).alias("newest_date"),
        F.when(parsed, F.array_min(dates)).alias("oldest_date"),
        F.coalesce(parsed & (usable > 0), F.lit(False)).alias("has_summary"),
    )
