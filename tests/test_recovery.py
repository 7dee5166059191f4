"""Repairs of rejected records; all records are made up, faults included."""

import json

import pytest
from pyspark.sql import functions as F

from stockpulse.operators.recovery import double_quoted, recover_records, store_recovered


def records(spark, values):
    rows = [(0, i, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn("broker_ts", F.current_timestamp())


@pytest.mark.parametrize("text, value", [
    ("{'a': 'b'}", {"a": "b"}),
    (r"""{'a': 'it\'s "so"', "b": "don't"}""", {"a": 'it\'s "so"', "b": "don't"}),
    (r"""{'a\\': '\\"\n', 'b': '\"'}""", {"a\\": '\\"\n', "b": '"'}),
    ("{'': ''}", {"": ""}),
    ('{"a": [1, null]}', {"a": [1, None]}),
])
def test_single_quotes(spark, text, value):
    fixed = spark.createDataFrame([(text,)], "text string").select(double_quoted(F.col("text"))).first()[0]
    assert json.loads(fixed) == value


def test_lookups(spark, tmp_path):
    values = [
        "{'event_type': 'check_stock_A', 'stock_name': 'A', 'query_timestamp': 5.0}", '[{"event_type": "check_stock_B", "stock_name": "B"}]',
        '{"stock_name": "C\\"x"}', '{"event_type": 7, "stock_name": "D"} ', "[{'stock_name': 'E'}]", "{'event_type': 'other'}",
        '[{"event_type": "check_stock_F"}, {}]', '{"event_type": "check_st', "", None, '{"event_type": null}', '{"event_type": "check_stock_kept"}', "{}",
    ]
    found = recover_records(records(spark, values), "call")
    expected = [
        (0, "malformed", "landed", "check_stock_A", "A"), (1, "not_object", "landed", "check_stock_B", "B"), (2, "no_event_type", "landed", 'check_stock_C"x', 'C"x'),
        (3, "no_event_type", "landed", "check_stock_D", "D"), (4, "malformed", "landed", "check_stock_E", "E"), (5, "malformed", "dropped", None, None),
        (6, "not_object", "lost", None, None), (7, "malformed", "lost", None, None), (8, "empty", "lost", None, None), (9, "null", "lost", None, None),
        (10, "no_event_type", "lost", None, None), (12, "no_event_type", "lost", None, None),
    ]
    columns = ["offset", "reason", "outcome", "event_type", "stock_name"]
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == expected
    for _ in range(2):  # the second run adds nothing
        assert sorted(tuple(r) for r in store_recovered(found, str(tmp_path / "calls")).select(*columns).collect()) == expected
    assert spark.read.parquet(str(tmp_path / "calls" / "outcome=landed")).count() == 5


def test_trades(spark):
    values = ['{"price": "12.5", "quantity": 3, "stock_name": "A"}', '{"price": "12.5 "}', '{"price": "0"}', '{"price": true}', "[{'price': '-1e2'}]", '{"price": "1.0\\n"}', '{"price": 4}']
    found = recover_records(records(spark, values), "trade").select("offset", "reason", "outcome", "price", "quantity")
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, "bad_price", "landed", 12.5, 3), (1, "bad_price", "lost", None, None), (2, "bad_price", "dropped", None, None), (3, "bad_price", "lost", None, None),
        (4, "malformed", "landed", -100.0, None), (5, "bad_price", "lost", None, None)]
