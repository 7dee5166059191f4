"""Smaller named operators: raw-record filters, column normalisation, side
filters, price endpoints, trade pricing and the event predicates."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stockpulse.functions.json import is_stock_call_event, is_stock_transaction_event
from stockpulse.operators import ingest, reports
from stockpulse.schemas import RECORD_SCHEMA

T0 = dt.datetime(2025, 6, 23)


def test_raw_filters_keep_record_columns(spark):
    # Made-up topic values.
    values = ['{"event_type":"check_stock_A"}', '{"event_type":"buy_A","price":2}', "oops", None]
    recs = spark.createDataFrame([(0, i, T0, None if v is None else v.encode()) for i, v in enumerate(values)], RECORD_SCHEMA)
    assert [r.offset for r in ingest.filter_call_events(recs).collect()] == [0]
    assert [r.offset for r in ingest.filter_trade_events(recs).collect()] == [1]
    assert ingest.filter_trade_events(recs).columns == recs.columns


def test_event_predicates(spark):
    df = spark.createDataFrame([('{"event_type":"check_stock_A"}',), ('{"price":"1"}',), ('{"price":-2}',), (None,)], "t string")
    got = [(r[0], r[1]) for r in df.select(is_stock_call_event(F.col("t")), is_stock_transaction_event(F.col("t"))).collect()]
    assert got == [(True, False), (False, False), (False, True), (False, False)]


def test_normalize_columns(spark):
    df = spark.createDataFrame([("*/*", "h", "A")], "`Accept` string, `Host` string, stock_name string")
    assert ingest.normalize_columns(df).columns == ["accept", "host", "stock_name"]


def test_side_filters_and_frequency(spark):
    trades = spark.createDataFrame([("buy_A",), ("sell_buyq",), ("sell_B",), (None,)], "event_type string")
    assert reports.purchases(trades).count() == 2 and reports.sales(trades).count() == 2
    calls = spark.createDataFrame([("A",), (None,)], "stock_name string")
    assert {r.stock_name: r.call_frequency for r in reports.call_frequency(calls).collect()} == {"A": 1, None: 0}


def test_decode_and_parse_aliases(spark):
    from stockpulse.sources.topics import decode_records

    # Made-up lookup event.
    value = b'{"event_type":"check_stock_A","stock_name":"A","query_timestamp":5}'
    recs = spark.createDataFrame([(0, 0, T0, value), (0, 1, T0, None)], RECORD_SCHEMA)
    assert [r.text for r in decode_records(recs).orderBy("offset").collect()] == [value.decode(), None]
    assert [r.query_timestamp for r in ingest.parse_call_events(recs).collect()] == [5.0]
    assert ingest.parse_trade_events(recs).count() == 0
