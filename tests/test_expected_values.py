"""Results worked out by hand on a small made-up trade log and price history."""

import datetime as dt
import json

import pytest

from stockpulse.operators import activity, forecast, prices

DAY = 86_400_000.0
MONDAY = 20_094 * DAY  # 2025-01-06

# stock, quantity, unit price, event type, amount, time; made up for these tests
TRADES = [
    ("A", 10, 2.0, "buy_A", 20.0, MONDAY),
    ("A", 10, 2.0, "buy_A", 20.0, MONDAY),
    ("A", 5, 3.0, "sell_A", 15.0, MONDAY + 1),
    ("A", 4, 5.0, "buy_A", 20.0, MONDAY + 7 * DAY),
    ("B", 100, 0.55, "sell_B", 55.0, MONDAY),
    ("C", None, 1.0, "buy_C", None, MONDAY),
    (None, 1, 1.0, "buy_", -1.0, None),
]


@pytest.fixture(scope="module")
def trades(spark):
    return spark.createDataFrame(TRADES, "stock_name string, quantity int, price double, event_type string, transaction_amount double, transaction_timestamp double")


@pytest.fixture(scope="module")
def calls(spark):
    rows = [("A", MONDAY), ("A", MONDAY + 1), ("D", MONDAY), (None, MONDAY), ("A", None)]
    return spark.createDataFrame(rows, "stock_name string, query_timestamp double")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(n):
    return dt.date(2025, 1, 6) + dt.timedelta(days=n)


def test_daily_activity(trades):
    assert rows(activity.daily_trade_activity(trades)) == sorted([
        ("A", day(0), "buy", 2, 20, 40.0), ("A", day(0), "sell", 1, 5, 15.0), ("A", day(7), "buy", 1, 4, 20.0),
        ("B", day(0), "sell", 1, 100, 55.0), ("C", day(0), "buy", 1, None, None),
    ], key=str)


def test_value_leaders_share_ranks(trades):
    assert rows(activity.trade_value_leaders(trades)) == sorted([
        ("A", 4, 75.0, 1), ("B", 1, 55.0, 2), ("C", 1, 0.0, 3), (None, 1, -1.0, 4),
    ], key=str)


def test_value_leaders_match_a_plain_ranking(spark):
    amounts = [float("nan"), float("inf"), 1e12, 7.0, 7.0, 7.001, 0.5, 0.0, -0.5, -7.0, -7.0, -1e12]
    df = spark.createDataFrame([(f"S{i}", a) for i, a in enumerate(amounts)], "stock_name string, transaction_amount double")
    got = {r.stock_name: r.value_rank for r in activity.trade_value_leaders(df).collect()}
    assert [got[f"S{i}"] for i in range(len(amounts))] == [1, 2, 3, 5, 5, 4, 6, 7, 8, 9, 9, 10]


def test_top_stocks_and_spread(trades):
    assert rows(activity.top_traded_stocks_per_day(trades, k=1)) == sorted([(day(0), 1, "B", 100), (day(7), 1, "A", 4)], key=str)
    spread = {(r.stock_name, r.day): r.spread for r in activity.buy_sell_price_spread(trades).collect()}
    assert spread == {("A", day(0)): 1.0, ("A", day(7)): None, ("B", day(0)): None, ("C", day(0)): None}


def test_weekly_trend(trades):
    got = {(r.stock_name, r.week): (r.bought, r.sold, r.bought_change, r.sold_change) for r in activity.weekly_trade_trend(trades).collect()}
    assert got[("A", day(0))] == (20, 5, None, None)
    assert got[("A", day(7))] == (4, 0, -16, -5)


def test_lookups(calls, trades):
    assert rows(activity.daily_lookup_counts(calls)) == [("A", day(0), 2), ("D", day(0), 1)]
    assert rows(activity.lookup_trade_conversion(calls, trades)) == [
        ("A", 3, 3, 1, pytest.approx(4 / 3)), ("B", 0, 0, 1, None), ("C", 0, 1, 0, None), ("D", 1, 0, 0, 0.0),
    ]


def test_a_future_trade_does_not_move_the_forecast(spark):
    real = [(f"S{s}", 10, f"buy_S{s}", MONDAY + d * DAY) for s in range(20) for d in range(5)]
    future = [("S1", 10, "buy_S1", MONDAY + 3000 * DAY)]  # deliberately wrong date
    df = spark.createDataFrame(real + future, "stock_name string, quantity int, event_type string, transaction_timestamp double")
    got = forecast.trade_volume_forecast(df, horizon=1, window_days=5).collect()
    assert {(r.day, r.forecast_quantity) for r in got} == {(day(5), 10.0)} and len(got) == 20
    assert forecast.trade_volume_forecast(df.limit(0)).count() == 0


def test_an_odd_element_does_not_hide_the_other_prices(spark):
    entry = {"date": 1_736_121_600, "open": 1.0, "close": 2, "adjclose": 3.5}
    body = json.dumps({"prices": [entry, 7, "x", None, {"date": "soon", "adjclose": True}, entry]})  # deliberately broken list
    history = prices.parse_price_history(spark.createDataFrame([("A", body)], "stock_name string, body string"))
    good = (1_736_121_600, 1.0, 2.0, 3.5)
    assert [tuple(r)[2:] for r in history.orderBy("pos").collect()] == [good, *[(None,) * 4] * 4, good]


def test_price_windows(spark):
    entries = [{"date": 86_400 * (20_089 + d), "adjclose": a} for d, a in [(8, 12.0), (7, 6.0), (1, 8.0), (0, 4.0)]]
    entries[1:1] = [{"date": 86_400 * 20_096, "type": "DIVIDEND"}]
    history = prices.parse_price_history(spark.createDataFrame([("A", json.dumps({"prices": entries}))], "stock_name string, body string"))
    moving = [(r.pos, r.ma2, r.points) for r in prices.moving_average_prices(history, 2).orderBy("pos").collect()]
    assert moving == [(0, 9.0, 2), (2, 7.0, 2), (3, 6.0, 2), (4, 4.0, 1)]
    volatility = [r.volatility for r in prices.rolling_volatility(history, 2).orderBy("pos").collect()]
    assert volatility == [pytest.approx(0.625), pytest.approx(0.625), None, None]  # returns 1, -0.25, 1
