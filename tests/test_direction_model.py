"""The direction model learns a planted pattern and reports its held-out
accuracy correctly."""

import json

import numpy as np

from stockpulse.operators import direction, prices


def test_learns_alternating_returns(spark):
    rng = np.random.default_rng(11)
    payloads = []
    for s in range(6):
        price, entries = 100.0, []
        for day in range(160):
            step = 0.02 if day % 2 == 0 else -0.015
            price *= 1 + step + rng.normal(0, 0.002)
            entries.append({"date": 1_700_000_000 + 86_400 * day, "open": price, "close": price, "adjclose": price})
        # Made-up quote responses, newest first.
        payloads.append((f"S{s}", json.dumps({"prices": entries[::-1]})))
    history = prices.parse_price_history(spark.createDataFrame(payloads, "stock_name string, body string"))
    rows = direction.next_day_direction(history).collect()
    assert len(rows) == 6
    assert all(r.heldout_accuracy > 0.9 for r in rows)
    assert all(r.heldout_rows > 0 for r in rows)
    # The newest move of every series is a down-step (day 159 is odd), so the next one is up.
    assert all(r.advice == "buy" and r.prob_up > 0.5 for r in rows)


def test_features_are_lagged_returns(spark):
    entries = [{"date": d, "adjclose": float(p)} for d, p in [(6, 7), (5, 6), (4, 5), (3, 4), (2, 2), (1, 1)]]
    history = prices.parse_price_history(spark.createDataFrame([("A", json.dumps({"prices": entries}))], "stock_name string, body string"))
    rows = {r.pos: r for r in direction.direction_features(history, lags=2).collect()}
    assert set(rows) == {0, 1, 2, 3}
    assert rows[1].r0 == 6 / 5 - 1 and rows[1].r1 == 5 / 4 - 1
    assert rows[1].label == 1.0 and rows[0].label is None
