"""Pairwise return correlations against a brute-force computation, and the
k-means fixed point of the stock clusters."""

import itertools
import math
import random

import numpy as np
import pytest

from stockpulse.operators import clusters, correlation
from stockpulse.plans import prices as price_jobs


def brute_force(series, min_days):
    out = {}
    for a, b in itertools.combinations(sorted(series), 2):
        common = sorted(set(series[a]) & set(series[b]))
        if len(common) < min_days:
            continue
        xa = np.array([series[a][d] for d in common])
        xb = np.array([series[b][d] for d in common])
        if np.all(xa == xa[0]) or np.all(xb == xb[0]):
            out[(a, b)] = (len(common), None)
        else:
            out[(a, b)] = (len(common), float(np.corrcoef(xa, xb)[0, 1]))
    return out


@pytest.mark.parametrize("block_size", [1, 3, 256])
def test_correlations_match_brute_force(spark, block_size):
    rng = random.Random(5)
    series = {}
    for s in ["A", "B", "C", "D", "E", "é", "a b"]:
        days = [d for d in range(60) if rng.random() > 0.2]
        series[s] = {d: rng.gauss(0, 0.02) for d in days}
    series["FLAT"] = {d: 0.01 for d in range(60)}
    series["SHORT"] = {d: rng.gauss(0, 1) for d in range(10)}
    rows = [(s, d, v) for s, m in series.items() for d, v in m.items()]
    rows.append(("A", 99, None))
    df = spark.createDataFrame(rows, "stock_name string, date bigint, daily_return double")
    got = {(r.stock_a, r.stock_b): (r.n_days, r.correlation)
           for r in correlation.return_correlations(df, min_days=20, block_size=block_size).collect()}
    expected = brute_force(series, 20)
    assert set(got) == set(expected)
    for key, (n, c) in expected.items():
        assert got[key][0] == n
        if c is None:
            assert got[key][1] is None or math.isnan(got[key][1])
        else:
            assert got[key][1] == pytest.approx(c, abs=1e-9)


def test_clusters_are_a_kmeans_fixed_point(spark, data_root):
    rows = price_jobs.stock_clusters(spark, f"{data_root}/sf0.01").collect()
    pts = np.array([(r.x, r.y) for r in rows])
    labels = np.array([r.cluster for r in rows])
    ks = sorted(set(labels))
    assert len(ks) == 4
    centres = {c: pts[labels == c].mean(axis=0) for c in ks}
    for p, lab in zip(pts, labels):
        own = np.sum((p - centres[lab]) ** 2)
        assert all(own <= np.sum((p - centres[c]) ** 2) + 1e-9 for c in ks)
    assert abs(pts[:, 0].mean()) < 1e-9 and abs(pts[:, 0].std() - 1) < 1e-9


def test_clusters_with_fewer_distinct_points(spark):
    pts = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 0.0), ("C", 1.0, 1.0)], "stock_name string, x double, y double")
    got = {r.stock_name: r.cluster for r in clusters.kmeans_fixed_point(pts, k=4).collect()}
    assert got["A"] == got["B"] != got["C"]
