"""Approximate jobs checked against exact brute-force answers on the data."""

import math
from collections import Counter

import pytest

from stockpulse.operators import approx
from stockpulse.sources import tables


@pytest.fixture(scope="module")
def trades(spark, data_root):
    return tables.trade_log(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def calls(spark, data_root):
    return tables.call_log(spark, f"{data_root}/sf0.01")


def test_quantile_ranks_within_bound(trades):
    rows = trades.select("stock_name", "event_type", "price").collect()
    groups = {}
    for r in rows:
        if r.stock_name is None or r.event_type is None:
            continue
        for side in ("buy", "sell"):
            if side in r.event_type:
                groups.setdefault((r.stock_name, side), []).append(r.price)
    got = {(r.stock_name, r.side): r for r in approx.trade_price_quantiles(trades).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_daily_distinct_within_five_percent(trades, calls):
    exact = {}
    for r in trades.select("stock_name", "transaction_timestamp").collect():
        if r.stock_name is not None and r.transaction_timestamp is not None:
            exact.setdefault(int(r.transaction_timestamp // 86_400_000), set()).add(r.stock_name)
    for r in calls.select("stock_name", "query_timestamp").collect():
        if r.stock_name is not None and r.query_timestamp is not None:
            exact.setdefault(int(r.query_timestamp // 86_400_000), set()).add(r.stock_name)
    got = {(r.day.toordinal() - 719163): r.approx_stocks for r in approx.daily_distinct_stocks(trades, calls).collect()}
    assert set(got) == set(exact)
    for day, names in exact.items():
        assert abs(got[day] - len(names)) <= 0.05 * len(names)


def test_heavy_hitters_bounds(trades):
    counts = Counter(r.stock_name for r in trades.select("stock_name").collect() if r.stock_name is not None)
    n = sum(counts.values())
    got = {r.stock_name: r.est_rows for r in approx.heavy_hitters(trades).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got and abs(got[name] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert name not in got


def test_sample_is_reproducible_and_within_bounds(trades):
    a = approx.sample_rows(trades, 0.01, seed=7)
    b = approx.sample_rows(trades, 0.01, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    n = trades.count()
    assert abs(len(rows_a) - n * 0.01) <= 5 * math.sqrt(n * 0.01 * 0.99)
    population = Counter(map(tuple, trades.collect()))
    assert not Counter(rows_a) - population
