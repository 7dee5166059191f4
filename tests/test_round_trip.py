"""Events built from requests survive serialisation, publishing and the
ingest rules unchanged; results do not depend on partitioning."""

import datetime as dt
import json
import tempfile

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from stockpulse.operators import ingest, prices, reports
from stockpulse.schemas import RECORD_SCHEMA
from stockpulse.sources import tables
from tests.conftest import rows_of


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    trades = tables.trade_log(spark, f"{data_root}/sf0.01")
    base = rows_of(reports.most_sold_stocks(trades).collect())
    for n in (1, 3, 17):
        # Sums of doubles may differ in the last bits with the order of addition.
        assert rows_of(reports.most_sold_stocks(trades.repartition(n)).collect()) == base


names = st.sampled_from(["A", "B", "é", " A", None])
prices_st = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.tuples(names, st.integers(min_value=-2**31, max_value=2**31 - 1), prices_st), min_size=1, max_size=20))
def test_trade_values_round_trip_through_json(spark, rows):
    # Made-up trade events serialised the way the service publishes them.
    values = [json.dumps({"event_type": f"buy_{n}", "stock_name": n, "price": p, "quantity": q}).encode()
              for n, q, p in rows]
    t0 = dt.datetime(2025, 6, 23)
    recs = spark.createDataFrame([(0, i, t0, v) for i, v in enumerate(values)], RECORD_SCHEMA)
    def key(r):
        return (r[0] is None, r[0] or "", r[1], r[2])

    got = sorted(((r.stock_name, r.quantity, r.price) for r in ingest.trade_events(recs).collect()), key=key)
    expected = sorted(((n, q, p) for n, q, p in rows if p != 0), key=key)
    assert got == expected


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.one_of(st.none(), st.floats(min_value=0.01, max_value=1e4, allow_nan=False)), min_size=1, max_size=30))
def test_summary_bounds(spark, closes):
    body = json.dumps({"prices": [{"date": 1000 - i, "adjclose": c} for i, c in enumerate(closes)]})
    history = prices.parse_price_history(spark.createDataFrame([("S", body)], "stock_name string, body string"))
    rows = prices.summary_statistics(history).collect()
    usable = [c for c in closes if c is not None]
    assert len(rows) == (1 if usable else 0)
    if usable:
        r = rows[0]
        assert r.min_price <= r.mean_price * (1 + 1e-12) and r.mean_price <= r.max_price * (1 + 1e-12)
        assert r.min_price == min(usable) and r.max_price == max(usable)
        assert r.price_stddev >= 0
