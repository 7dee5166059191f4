"""Keep / drop / reject rules of both topics on hand-made records."""

import datetime as dt

import pytest

from stockpulse.operators import ingest
from stockpulse.schemas import RECORD_SCHEMA

T0 = dt.datetime(2025, 6, 23, 12, 0, 0)

# Made-up topic values covering every rule, including broken JSON.
CASES = [
    ('{"event_type":"check_stock_A"}', "keep", "drop"),
    ('{"event_type":"checkXstock_A"}', "drop", "drop"),
    ('{"event_type":"Check_Stock_A"}', "drop", "drop"),
    ('{"event_type":"default instructions"}', "drop", "drop"),
    ('{"event_type":"buy_A","price":10}', "drop", "keep"),
    ('{"event_type":"buy_A","price":-1.5}', "drop", "keep"),
    ('{"event_type":"buy_A","price":0}', "drop", "drop"),
    ('{"event_type":"buy_A","price":null}', "drop", "drop"),
    ('{"event_type":"buy_A","price":"12.5"}', "drop", "bad_price"),
    ('{"event_type":"buy_A","price":true}', "drop", "bad_price"),
    ('{"event_type":"buy_A","price":1.5,"quantity":3000000000}', "drop", "keep"),
    ('{"price":2}', "no_event_type", "keep"),
    ('{"event_type":7,"price":2}', "no_event_type", "keep"),
    ('{"event_type":"other","event_type":"check_stock_A","price":0,"price":2}', "keep", "keep"),
    ('{"event_type":"check_stock_A","x":{"a":1,"a":2}}', "keep", "drop"),
    ("not json", "malformed", "malformed"),
    ("{'price':2}", "malformed", "malformed"),
    ('{"price": 2', "malformed", "malformed"),
    ('[{"price":1}]', "not_object", "not_object"),
    ('"text"', "not_object", "not_object"),
    ("12", "not_object", "not_object"),
    ("null", "not_object", "not_object"),
    ('{"Event_Type":"check_stock_A","PRICE":3}', "no_event_type", "drop"),
    ("", "empty", "empty"),
    ("   ", "empty", "empty"),
    (None, "null", "null"),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(0, i, T0, None if v is None else v.encode()) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _outcomes(classified):
    out = {}
    for r in classified.select("offset", "reason", "keep").collect():
        out[r["offset"]] = r["reason"] or ("keep" if r["keep"] else "drop")
    return out


def test_call_rules(records):
    got = _outcomes(ingest.classify_call_records(records))
    assert got == {i: c for i, (_, c, _) in enumerate(CASES)}


def test_trade_rules(records):
    got = _outcomes(ingest.classify_trade_records(records))
    assert got == {i: t for i, (_, _, t) in enumerate(CASES)}


def test_every_record_accounted_once(records):
    for kind in (ingest.CALL_KIND, ingest.TRADE_KIND):
        classify = ingest.classify_call_records if kind == "call" else ingest.classify_trade_records
        c = classify(records)
        kept = c.where("keep").count()
        rejected = ingest.rejected_records(records, kind).count()
        dropped = c.where("reason IS NULL AND NOT keep").count()
        assert kept + rejected + dropped == len(CASES)


def test_trade_fields_are_typed_strictly(spark):
    # Made-up trade event with a mistyped quantity and an extra header.
    value = ('{"event_type":"buy_A","stock_name":"A","price":2.5,"quantity":"7","transaction_amount":17.5,'
             '"transaction_timestamp":1750680000000.5,"Host":"h","User-Agent":"ua","Content-Length":"2","X":"y"}')
    recs = spark.createDataFrame([(0, 0, T0, value.encode())], RECORD_SCHEMA)
    row = ingest.trade_events(recs).collect()[0].asDict()
    assert row == {
        "accept": None, "content_length": "2", "content_type": None, "host": "h", "user_agent": "ua",
        "stock_name": "A", "quantity": None, "price": 2.5, "event_type": "buy_A",
        "transaction_amount": 17.5, "transaction_timestamp": 1750680000000.5,
    }


def test_call_timestamp_as_string_is_null(spark):
    value = '{"event_type":"check_stock_A","stock_name":"A","query_timestamp":"1750680000000"}'
    recs = spark.createDataFrame([(0, 0, T0, value.encode())], RECORD_SCHEMA)
    row = ingest.call_events(recs).collect()[0]
    assert row["stock_name"] == "A" and row["query_timestamp"] is None


def test_keys_match_case_sensitively(spark):
    # Made-up event whose header keys use a client's lower-case spelling.
    value = '{"event_type":"check_stock_A","stock_name":"A","host":"h","Accept":"*/*"}'
    recs = spark.createDataFrame([(0, 0, T0, value.encode())], RECORD_SCHEMA)
    row = ingest.call_events(recs).collect()[0]
    assert row["host"] is None and row["accept"] == "*/*"
