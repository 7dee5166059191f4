"""Minimum-variance weights against a direct dense solve."""

import numpy as np
import pytest

from stockpulse.operators import portfolio


def dense_weights(series, delta, min_days):
    names = sorted(s for s, m in series.items() if len(m) >= min_days)
    dates = sorted({d for s in names for d in series[s]})
    x = np.zeros((len(dates), len(names)))
    for j, s in enumerate(names):
        mean = np.mean(list(series[s].values()))
        for i, d in enumerate(dates):
            if d in series[s]:
                x[i, j] = series[s][d] - mean
    keep = (x * x).sum(axis=0) > 0
    x, names = x[:, keep], [n for n, k in zip(names, keep) if k]
    c = delta * np.diag((x * x).sum(axis=0)) + (1 - delta) * x.T @ x
    y = np.linalg.solve(c, np.ones(len(names)))
    return dict(zip(names, y / y.sum())), c


def test_weights_match_dense_solve(spark):
    rng = np.random.default_rng(4)
    common = rng.normal(0, 0.01, 80)
    series = {}
    for s in range(9):
        days = [d for d in range(80) if rng.random() > 0.15]
        beta = rng.uniform(0.5, 1.5)
        series[f"S{s}"] = {d: beta * common[d] + rng.normal(0, 0.01 * (1 + s / 4)) for d in days}
    series["FLAT"] = {d: 0.003 for d in range(80)}
    series["SHORT"] = {d: rng.normal(0, 0.01) for d in range(5)}
    rows = [(s, d, float(v)) for s, m in series.items() for d, v in m.items()]
    df = spark.createDataFrame(rows, "stock_name string, date bigint, daily_return double")
    got = {r.stock_name: r.weight for r in portfolio.min_variance_weights(df, delta=0.1, min_days=20).collect()}
    expected, c = dense_weights(series, 0.1, 20)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    w = np.array([got[k] for k in sorted(got)])
    equal = np.ones(len(w)) / len(w)
    assert w @ c @ w <= equal @ c @ equal
