"""Price-history statistics on a hand-made history with null, zero and
missing prices."""

import json

import pytest

from stockpulse.operators import prices


def body(entries):
    return json.dumps({"prices": entries, "isPending": False})


def e(date, o, c, a, **extra):
    d = {"date": date}
    if o is not None:
        d["open"] = o
    if c is not None:
        d["close"] = c
    if a is not None:
        d["adjclose"] = a
    d.update(extra)
    return d


# Made-up quote responses, newest first.
PAYLOADS = [
    ("AAA", body([e(500, 11.5, 12.5, 12.0), e(400, None, None, None, type="DIVIDEND", amount=0.2),
                  e(300, 9.5, 9.0, 9.0), e(200, 10.0, 11.0, 11.0), e(100, 8.5, 8.0, 8.0)])),
    ("BBB", body([e(200, None, None, None), e(100, 5.0, 5.0, 5.0)])),
    ("CCC", body([e(100, 3.0, 4.0, None)])),
    ("DDD", body([e(200, 2.0, 2.0, 2.0), e(100, 0.0, 0.0, 0.0)])),
    ("EEE", '{"error": "not found"}'),
    ("FFF", '{"prices": [{"date": 1, "open": 2'),
    ("GGG", '{"prices": []}'),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame(PAYLOADS, "stock_name string, body string")


@pytest.fixture(scope="module")
def history(payloads):
    return prices.parse_price_history(payloads).cache()


def test_history_rows_keep_list_order(history):
    got = [(r.pos, r.date, r.adjclose) for r in history.where("stock_name = 'AAA'").orderBy("pos").collect()]
    assert got == [(0, 500, 12.0), (1, 400, None), (2, 300, 9.0), (3, 200, 11.0), (4, 100, 8.0)]
    assert history.where("stock_name IN ('EEE', 'FFF', 'GGG')").count() == 0


def test_summary(history):
    got = {r.stock_name: r for r in prices.summary_statistics(history).collect()}
    assert set(got) == {"AAA", "BBB", "DDD"}
    a = got["AAA"]
    assert a.yearly_return == pytest.approx(0.5)
    assert a.mean_price == pytest.approx(10.0)
    assert (a.min_price, a.max_price) == (8.0, 12.0)
    assert a.price_stddev == pytest.approx(1.5811388, rel=1e-6)
    assert got["BBB"].yearly_return == 0.0 and got["BBB"].price_stddev == 0.0
    assert got["DDD"].yearly_return is None


def test_latest_quotes_do_not_skip_null_entries(history):
    got = {r.stock_name: (r.open, r.close) for r in prices.latest_quotes(history).collect()}
    assert got == {"AAA": (11.5, 12.5), "BBB": (None, None), "CCC": (3.0, 4.0), "DDD": (2.0, 2.0)}


def test_daily_returns_and_zero_divisor(history):
    got = {(r.stock_name, r.pos): r.daily_return for r in prices.daily_returns(history).collect()}
    assert got[("AAA", 0)] == pytest.approx(12.0 / 9.0 - 1)
    assert got[("AAA", 4)] is None
    assert got[("DDD", 0)] is None


def test_ewma_matches_recursion(payloads, history):
    got = {(r.stock_name, r.pos): r.ewma for r in prices.ewma_prices(payloads, alpha=0.1).collect()}
    expected, last = {}, None
    for pos, value in [(4, 8.0), (3, 11.0), (2, 9.0), (0, 12.0)]:
        last = value if last is None else 0.1 * value + 0.9 * last
        expected[("AAA", pos)] = last
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_max_drawdown(history):
    got = {r.stock_name: (r.max_drawdown, r.peak_date, r.trough_date) for r in prices.max_drawdown(history).collect()}
    dd, peak, trough = got["AAA"]
    assert dd == pytest.approx(9.0 / 11.0 - 1)
    assert (peak, trough) == (200, 300)
    assert got["BBB"] == (0.0, 100, 100)


def test_payload_health(payloads):
    got = {r.stock_name: r for r in prices.quote_payload_health(payloads).collect()}
    assert (got["AAA"].entries, got["AAA"].usable, got["AAA"].no_adjclose) == (5, 4, 1)
    assert (got["AAA"].newest_date, got["AAA"].oldest_date) == (500, 100)
    assert got["EEE"].parsed is False and got["EEE"].entries is None and got["EEE"].has_summary is False
    assert got["FFF"].parsed is False
    assert got["GGG"].parsed is True and got["GGG"].entries == 0 and got["GGG"].has_summary is False
    assert got["CCC"].has_summary is False
