"""Advice, cleaning and as-of results worked out by hand; all rows are made up for these tests."""

import datetime as dt

import pytest

from stockpulse.operators import advice, cleaning

HISTORY = "stock_name string, pos int, date bigint, open double, close double, adjclose double"


def seconds(year, month, day):
    return int(dt.datetime(year, month, day, tzinfo=dt.UTC).timestamp())


def test_backtest_picks_by_the_earlier_month_only(spark):
    closes = {"A": [10, 20, 30, 15], "B": [10, 11, 22, 44], "C": [10, 5, 5, None]}
    rows = [(s, 3 - m, seconds(2025, m + 1, 3), None, None, c) for s, cs in closes.items() for m, c in enumerate(cs) if c]
    rows = [(s, p, d, o, c, float(a)) for s, p, d, o, c, a in rows]
    got = [tuple(r) for r in advice.backtest_top_stocks(spark.createDataFrame(rows, HISTORY), k=1).orderBy("month").collect()]
    # March: A (+100% in February) is picked and gains 50%; April: B (+100% in March) gains 100%
    assert got == [
        ("2025-03", 3, 0.5, 0.5, 1.5, 1.5),
        ("2025-04", 2, 1.0, 0.25, 3.0, 1.875),
    ]


def test_a_month_without_prices_breaks_the_chain(spark):
    rows = [("A", 9 - m, seconds(2025, m, 3), None, None, float(m)) for m in (1, 2, 4, 5)]
    got = advice.backtest_top_stocks(spark.createDataFrame(rows, HISTORY)).collect()
    assert [r.month for r in got] == ["2025-05"]


def test_activity_goes_with_the_next_return(spark):
    first = seconds(2025, 3, 3)
    prices = [100.0, 110.0, 99.0, 118.8]  # returns 0.1, -0.1, 0.2
    rows = [(s, 3 - d, first + d * 86_400, None, None, a) for s in "AB" for d, a in enumerate(prices)]
    bought = [(10, "buy_A"), (10, "sell_A"), (20, "buy_A"), (None, "buy_A")]
    trades = [("A", q, e, (first + d * 86_400) * 1e3 + 5) for d, (q, e) in enumerate(bought)]
    calls = [("A", (first + d * 86_400) * 1e3) for d in (0, 1, 2)] + [("A", None), (None, first * 1e3)]
    got = advice.activity_before_returns(
        spark.createDataFrame(trades, "stock_name string, quantity int, event_type string, transaction_timestamp double"),
        spark.createDataFrame(calls, "stock_name string, query_timestamp double"),
        spark.createDataFrame(rows, HISTORY), min_days=3,
    )
    assert {r.stock_name: tuple(r)[1:] for r in got.collect()} == {"A": (3, pytest.approx(1.0), None), "B": (3, None, None)}


def test_clean_trades(spark):
    columns = "accept string, content_length string, content_type string, host string, user_agent string, stock_name string, quantity int, price double, event_type string, transaction_amount double, transaction_timestamp double"
    head = (None,) * 5
    trades = [
        (*head, "abc ", 2, 3.0, "buy_abc ", 99.0, 1.0),
        (*head, "abc ", 2, 3.0, "buy_abc ", 99.0, 1.0),  # a retry
        (*head, None, 0, 3.0, "sell_ABC", None, 2.0),
        (*head, "ABC", 1, 3.0, "Buy_ABC", 3.0, 3.0),
        (*head, "ÁBC", None, 3.0, "buy_ÁBC", 3.0, 4.0),
        (*head, "ABC", None, 3.0, "buy_ABC", 3.0, 5.0),
    ]
    got = cleaning.clean_trades(spark.createDataFrame(trades, columns), spark.createDataFrame([("ABC",)], "stock_name string"))
    assert [tuple(r) for r in got.orderBy("transaction_timestamp").collect()] == [
        ("ABC", "buy", 2, 3.0, 6.0, 1.0, None),
        ("ABC", "sell", 0, 3.0, 0.0, 2.0, None),
        ("ABC", None, 1, 3.0, 3.0, 3.0, "no_side"),
        (None, "buy", None, 3.0, None, 4.0, "unknown_stock"),
        ("ABC", "buy", None, 3.0, None, 5.0, "no_quantity"),
    ]
