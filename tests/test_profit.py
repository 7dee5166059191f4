"""Shares matched first in, first out, against a version with one item per share."""

import random
from collections import defaultdict

import pytest

from stockpulse.operators import profit

DAY = 86_400_000
SCHEMA = "stock_name string, event_type string, quantity int, price double, transaction_timestamp double"


def share_by_share(rows):
    queues = defaultdict(list)
    for stock, kind, quantity, price, ms in sorted((r for r in rows if None not in (r[0], r[1], r[2], r[4])), key=lambda r: (r[4], r[3])):
        for side in ("buy", "sell"):
            if kind.startswith(f"{side}_"):
                queues[stock, side] += [(ms, price)] * max(quantity, 0)
    months = defaultdict(lambda: [0, 0.0, 0.0])
    for stock in {s for s, _ in queues}:
        for bought, sold in zip(queues[stock, "buy"], queues[stock, "sell"], strict=False):
            month = "1970-01" if max(bought, sold)[0] < 31 * DAY else "1970-02"
            total = months[stock, month]
            total[0], total[1], total[2] = total[0] + 1, total[1] + bought[1], total[2] + sold[1]
    return {key: (n, pytest.approx(cost, abs=0.01), pytest.approx(proceeds, abs=0.01), pytest.approx(proceeds - cost, abs=0.01)) for key, (n, cost, proceeds) in months.items()}


@pytest.mark.parametrize("seed", range(3))
def test_equals_matching_single_shares(spark, seed):
    r = random.Random(seed)
    rows = [(r.choice(["A", "A", "A", "B", "é", None]), r.choice(["buy_A", "sell_A", "sell_buy_", "Buy_A", None]), r.choice([None, 0, -3, 1, 2, 7, 40]),
             r.choice([1.5, 2.25, 10.0, -4.0]), r.choice([None, *[float(r.randrange(59 * 4)) * DAY / 4] * 9])) for _ in range(400)]
    rows += rows[:40]
    got = profit.monthly_trade_profit(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(m.stock_name, m.month): (m.shares, m.cost, m.proceeds, m.profit) for m in got} == share_by_share(rows)


def test_huge_trades_need_no_row_per_share(spark):
    most = 2**31 - 1
    rows = [("A", "buy_A", most, 1.0, 0.0), ("A", "buy_A", most, 3.0, 1.0), ("A", "sell_A", most, 2.0, 2.0), ("A", "sell_A", 10, 5.0, 40.0 * DAY)]
    got = profit.monthly_trade_profit(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("A", "1970-01", most, float(most), 2.0 * most, float(most)), ("A", "1970-02", 10, 30.0, 50.0, 20.0)]
