"""Ranking reports on a small trade table with ties, zero and negative
quantities, duplicates and a name that is both a purchase and a sale."""

import pytest

from stockpulse.operators import activity, reports
from stockpulse.schemas import TRADE_SCHEMA
from tests.conftest import rows_of


def trade(event_type, stock, quantity, price, ts=1735800000000.0, amount=None):
    return (None, None, None, None, None, stock, quantity, float(price), event_type, amount, ts)


@pytest.fixture(scope="module")
def trades(spark):
    # Made-up trades with ties, zero and negative quantities and duplicates.
    rows = [
        trade("buy_AAPL", "AAPL", 10, 100),
        trade("buy_AAPL", "AAPL", 5, 110),
        trade("buy_MSFT", "MSFT", 15, 300),
        trade("buy_AMD", "AMD", 0, 80),
        trade("sell_TSLA", "TSLA", 15, 600),
        trade("sell_TSLA", "TSLA", 15, 600),
        trade("sell_bestbuy", "bestbuy", 2, 50),
        trade("sell_INTC", "INTC", -4, 60),
        trade(None, "NULLTYPE", 3, 10),
    ]
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def test_most_purchased(trades):
    got = rows_of(reports.most_purchased_stocks(trades).collect())
    assert got == rows_of([("AAPL", 15, 16.0), ("MSFT", 15, 20.0), ("bestbuy", 2, 25.0), ("AMD", 0, None)])
    ordered = [r[0] for r in reports.most_purchased_stocks(trades).collect()]
    assert ordered == ["AAPL", "MSFT", "bestbuy", "AMD"]


def test_unit_price_basis(trades):
    got = {r[0]: r[2] for r in reports.most_purchased_stocks(trades, price_basis="unit").collect()}
    assert got == {"AAPL": 105.0, "MSFT": 300.0, "bestbuy": 50.0, "AMD": 80.0}


def test_most_sold(trades):
    got = [tuple(r) for r in reports.most_sold_stocks(trades).collect()]
    assert got == [("TSLA", 30, 40.0), ("bestbuy", 2, 25.0), ("INTC", -4, -15.0)]


def test_lowest_sale_prices_keep_duplicates(trades):
    got = [tuple(r) for r in reports.lowest_sale_prices(trades).collect()]
    assert got == [("INTC", -15.0), ("bestbuy", 25.0), ("TSLA", 40.0), ("TSLA", 40.0)]


def test_lowest_purchase_prices_nulls_last(trades):
    got = [tuple(r) for r in reports.lowest_purchase_prices(trades).collect()]
    assert got == [("AAPL", 10.0), ("MSFT", 20.0), ("AAPL", 22.0), ("bestbuy", 25.0), ("AMD", None)]


def test_prefix_match_excludes_substring_names(trades):
    got = {r[0] for r in reports.most_purchased_stocks(trades, match="prefix").collect()}
    assert got == {"AAPL", "MSFT", "AMD"}


def test_most_checked_null_group_counts_zero(spark):
    calls = spark.createDataFrame([("A",), ("A",), (None,), (None,), (None,), ("B",)], "stock_name string")
    got = [tuple(r) for r in reports.most_checked_stocks(calls, k=3).collect()]
    assert got == [("A", 2), ("B", 1), (None, 0)]


def test_net_flow_counts_both_sides(trades):
    got = {r[0]: (r[1], r[2], r[3]) for r in activity.net_trade_flow(trades).collect()}
    assert got["bestbuy"] == (2, 2, 0)
    assert got["INTC"] == (0, -4, 4)
    assert "NULLTYPE" not in got


def test_trade_size_buckets(trades):
    got = {(r[0], r[1]): r[2] for r in activity.trade_size_buckets(trades).collect()}
    assert got[("buy", "<=0")] == 1
    assert got[("buy", "1-10")] == 3  # AAPL 10, AAPL 5, bestbuy 2 (sell_bestbuy contains buy)
    assert got[("sell", "<=0")] == 1


def test_lookup_latency_carries_across_chunks(spark):
    calls = spark.createDataFrame(
        [("A", "ua", 0.0), ("A", "ua", 50.0), ("A", None, 5.0), ("A", "ua", 500.0), ("B", "ua", 1.0)],
        "stock_name string, user_agent string, query_timestamp double",
    )
    trades = spark.createDataFrame(
        [("A", "ua", "buy_A", 50.0), ("A", None, "sell_A", 40.0), ("A", "other", "buy_A", 2.0),
         ("A", "ua", None, 3.0)],
        "stock_name string, user_agent string, event_type string, transaction_timestamp double",
    )
    # Chunks of 10 ms: the lookup at 0 finds its trade at 50 five chunks on
    # (latency 50, beyond the 45 ms limit); the null-client lookup at 5 finds 40;
    # the trade at 50 also follows the lookup at 50 (equal time counts).
    got = {r.stock_name: r for r in activity.lookup_to_trade_latency(calls, trades, within_ms=45.0, chunk_ms=10.0).collect()}
    assert (got["A"].lookups, got["A"].followed_within) == (4, 2)
    assert got["A"].avg_latency_ms == (35.0 + 0.0) / 2
    assert (got["B"].lookups, got["B"].followed_within, got["B"].avg_latency_ms) == (1, 0, None)
