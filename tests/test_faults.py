"""Cases that once gave wrong results."""

import json

import numpy as np
import pytest

from stockpulse.functions.json import is_stock_call_event
from stockpulse.operators import activity, approx, portfolio, prices
from stockpulse.operators.ingest import classify_call_records
from stockpulse.sources import tables
from tests.test_portfolio import dense_weights


def test_portfolio_does_not_depend_on_batches(spark):
    rng = np.random.default_rng(1)
    series = {f"S{s}": {d: float(rng.normal(0, 0.01)) for d in range(40)} for s in range(12)}
    rows = [(s, d, v) for s, m in series.items() for d, v in m.items()]
    df = spark.createDataFrame(rows, "stock_name string, date bigint, daily_return double")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = {r.stock_name: r.weight for r in portfolio.min_variance_weights(df).collect()}
    finally:
        spark.conf.set(key, before)
    expected, _ = dense_weights(series, 0.1, 20)
    assert got == pytest.approx(expected, abs=1e-9)


def test_latency_windows_are_carried_along(spark):
    calls = spark.createDataFrame([("A", "x", 1.0), ("A", "x", 5.0), ("A", "x", 4e6)], "stock_name string, user_agent string, query_timestamp double")
    trades = spark.createDataFrame([("A", "x", 5.0, "buy_A"), ("A", "x", 4.5e6, "sell_A")], "stock_name string, user_agent string, transaction_timestamp double, event_type string")
    result = activity.lookup_to_trade_latency(calls, trades)
    assert [tuple(r) for r in result.collect()] == [("A", 3, 3, 1.0, pytest.approx((4 + 0 + 5e5) / 3))]
    assert "unboundedfollowing" not in result._jdf.queryExecution().toString().lower()


def test_text_after_a_json_value_is_malformed(spark):
    good = '{"event_type": "check_stock_A"}'
    values = [good, good + " tail", good + good, f"{good}, {good}", f" {good} ", "[]"]
    df = spark.createDataFrame([(v.encode(), v) for v in values], "value binary, text string")
    assert [r.reason for r in classify_call_records(df).collect()] == [None, "malformed", "malformed", "malformed", None, "not_object"]
    assert [r[0] for r in df.select(is_stock_call_event(df.text)).collect()] == [True, False, False, False, True, False]


def test_quote_bodies_are_read_strictly(spark):
    body = '{"prices": [{"date": 1, "open": 2.0, "close": 3.0, "adjclose": 4.0}]}'
    bodies = {"ok": body, "quotes": body.replace('"', "'"), "tail": body + " x", "twice": body + "," + body, "nan": body.replace("4.0", '"NaN"')}
    df = spark.createDataFrame(list(bodies.items()), "stock_name string, body string")
    got = {r.stock_name: r.adjclose for r in prices.parse_price_history(df).collect()}
    assert got == {"ok": 4.0, "nan": None}


def test_sample_does_not_depend_on_splits(spark, data_root):
    def sample():
        rows = approx.sample_rows(tables.trade_log(spark, f"{data_root}/sf0.01"), 0.05, seed=3)
        return sorted(map(str, rows.collect()))

    key = "spark.sql.files.maxPartitionBytes"
    before, first = spark.conf.get(key), sample()
    spark.conf.set(key, "50000")
    try:
        assert first and sample() == first
    finally:
        spark.conf.set(key, before)
