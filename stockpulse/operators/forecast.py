"""Forecast of each stock's daily traded quantity.

The history is each stock's daily traded quantity (purchases and sales,
UTC days), with days without trades counted as 0.  Trade sizes are heavy
tailed (a few orders are orders of magnitude larger than the rest), so the
forecast is robust: the median daily quantity over the last ``window_days``
days before the forecast origin, held flat over the ``horizon``.  On held-out
days it has a lower absolute error than a zero or a mean forecast.

Medians come from ``percentile_approx`` (exact for windows shorter than its
accuracy); everything is grouped per stock after a per-stock, per-day
aggregation, so a hot stock is one group of ``window_days`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.time import utc_day
from stockpulse.functions.trades import is_buy, is_sell


def daily_quantities(trades: DataFrame) -> DataFrame:
    """``stock_name, day, quantity``: shares bought and sold per stock and UTC day."""
    t = trades.where(
        F.col("stock_name").isNotNull() & F.col("transaction_timestamp").isNotNull() & (is_buy() | is_sell())
    )
    return t.groupBy("stock_name", utc_day("transaction_timestamp").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("quantity")
    )


def median_forecast(daily: DataFrame, origin: dt.date, horizon: int = 7, window_days: int = 28) -> DataFrame:
    """Forecasts for the ``horizon`` days after ``origin`` for every stock
    traded on or before ``origin``.

    Columns: ``stock_name, day, horizon, forecast_quantity, window_days``."""
    start = origin - dt.timedelta(days=window_days - 1)
    stocks = daily.where(F.col("day") <= F.lit(origin)).select("stock_name").distinct()
    recent = daily.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(origin)))
    calendar = stocks.select("stock_name", F.explode(F.sequence(F.lit(start), F.lit(origin))).alias("day"))
    filled = calendar.join(recent, ["stock_name", "day"], "left").withColumn(
        "quantity", F.coalesce("quantity", F.lit(0.0))
    )
    level = filled.groupBy("stock_name").agg(F.percentile_approx("quantity", 0.5, 10_000).alias("level"))
    ahead = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return ahead.select(
        "stock_name",
        F.date_add(F.lit(origin), F.col("horizon")).alias("day"),
        "horizon",
        F.col("level").alias("forecast_quantity"),
        F.lit(window_days).alias("window_days"),
    )


def trade_volume_forecast(trades: DataFrame, horizon: int = 7, window_days: int = 28,
                          origin: dt.date | None = None) -> DataFrame:
    """Forecast of each stock's traded quantity for the ``horizon`` days
    after the last day of the log (or after ``origin``).

    Days on which fewer than a tenth of the usual number of stocks trade are
    not taken for the last day: a few trades with a date in the future would
    otherwise leave every window empty."""
    daily = daily_quantities(trades)
    if origin is None:
        days = daily.groupBy("day").agg(F.count(F.lit(1)).alias("stocks")).agg(
            F.percentile_approx("stocks", 0.5).alias("usual"), F.collect_list(F.struct("day", "stocks")).alias("days")
        )  # one entry per calendar day
        busy = F.filter("days", lambda d: d["stocks"] * 10 >= F.col("usual"))
        origin = days.select(F.array_max(F.transform(busy, lambda d: d["day"]))).first()[0]
        if origin is None:
            return median_forecast(daily, dt.date(1970, 1, 1), horizon, window_days).limit(0)
    return median_forecast(daily, origin, horizon, window_days)
