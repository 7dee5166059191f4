"""Trade anomaly scores against a brute-force computation, and the volume
forecast against held-out days."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.operators import anomalies, forecast
from stockpulse.schemas import TRADE_SCHEMA
from stockpulse.sources import tables


def lower_median(values):
    v = sorted(values)
    return v[math.ceil(0.5 * len(v)) - 1]


def test_anomaly_scores_match_brute_force(spark):
    rng = np.random.default_rng(3)
    # Made-up trades of one stock, with a zero quantity and a price outlier.
    rows = []
    for i in range(40):
        rows.append((None, None, None, None, None, "AAA", int(rng.integers(1, 50)), float(100 + rng.normal(0, 2)),
                     "buy_AAA", None, 1_750_000_000_000.0 + 3_600_000.0 * (i % 5)))
    rows.append((None, None, None, None, None, "AAA", 0, 100.0, "buy_AAA", None, 1_750_000_000_000.0))
    rows.append((None, None, None, None, None, "AAA", 5, 250.0, "sell_AAA", None, 1_750_000_000_000.0 + 3_600_000.0 * 13))
    rows.append((None, None, None, None, None, None, 5, 1.0, "buy_X", None, 1.0))
    df = spark.createDataFrame(rows, TRADE_SCHEMA)
    got = anomalies.trade_anomaly_scores(df).collect()
    assert len(got) == len(rows) - 1
    prices = [r[7] for r in rows if r[5] == "AAA"]
    med = lower_median(prices)
    mad = lower_median([abs(p - med) for p in prices])
    sizes = [math.log1p(r[6]) for r in rows if r[5] == "AAA" and r[6] > 0]
    smed = lower_median(sizes)
    smad = lower_median([abs(s - smed) for s in sizes])
    hours = [int(r[10] // 3_600_000) % 24 for r in rows if r[5] == "AAA"]
    for r in got:
        assert r.price_score == pytest.approx(abs(r.price - med) / (1.4826 * mad))
        if r.quantity > 0:
            assert r.size_score == pytest.approx(abs(math.log1p(r.quantity) - smed) / (1.4826 * smad))
        else:
            assert r.size_score == anomalies.MISSING_SCORE
        h = int(r.transaction_timestamp // 3_600_000) % 24
        assert r.timing_score == pytest.approx(-math.log10(hours.count(h) / len(hours)))
        assert r.anomaly_score == max(r.price_score, r.size_score, r.timing_score)
    outlier = [r for r in got if r.price == 250.0][0]
    assert outlier.flagged


def test_forecast_beats_zero_on_held_out_days(spark, data_root):
    daily = forecast.daily_quantities(tables.trade_log(spark, f"{data_root}/sf0.01")).cache()
    last = daily.agg(F.max("day")).first()[0]
    origin = last - dt.timedelta(days=7)
    fc = forecast.median_forecast(daily, origin, horizon=7)
    held = fc.join(daily, ["stock_name", "day"], "left").fillna(0.0, ["quantity"])
    err = held.agg(F.avg(F.abs(F.col("forecast_quantity") - F.col("quantity"))).alias("model"),
                   F.avg(F.abs(F.col("quantity"))).alias("zero")).first()
    assert err.model < err.zero
    assert fc.count() == 7 * daily.where(F.col("day") <= F.lit(origin)).select("stock_name").distinct().count()


def test_forecast_level_is_window_median(spark):
    rows = [("A", dt.date(2025, 1, d), float(q)) for d, q in [(1, 5), (2, 7), (4, 100)]]
    daily = spark.createDataFrame(rows, "stock_name string, day date, quantity double")
    got = forecast.median_forecast(daily, dt.date(2025, 1, 5), horizon=2, window_days=5).collect()
    # Window Jan 1-5 holds 5, 7, 0, 100, 0: the median is 5.
    assert [(r.day, r.forecast_quantity) for r in got] == [(dt.date(2025, 1, 6), 5.0), (dt.date(2025, 1, 7), 5.0)]
