"""Vector codes and hard negatives against plain versions that compare everything."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import hard_negatives, vector_codes

SCHEMA = "vec_id bigint, label int, embedding array<float>, code string, id string, block int"


def table(spark, rows):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA).repartition(3)


def made_up_rows(n, width, seed=0):
    """Clustered vectors with ties, repeated rows, short vectors and unusable ones."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(5, width))
    rows = []
    for i in range(n):
        label = int(r.integers(5))
        rows.append((i, label, np.round((centres[label] + r.normal(size=width)) / 4, 1).tolist()))
    rows += [rows[3], rows[10], (n, 1, rows[0][2]), (n + 1, None, rows[1][2]), (n + 2, 2, None), (n + 3, 2, [math.nan] * width), (n + 4, 2, [math.inf] * width)]
    return [*rows, (n + 5, 2, [None] * width), (None, 2, rows[2][2]), (n + 6, 3, rows[5][2][:2]), (n + 7, 3, [])]


def usable(rows, scale, width):
    kept = [(i, label, v) for i, label, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [[math.floor(scale * float(np.float32(x))) for x in v] + [0] * (width - len(v)) for _, _, v in kept]
    return [k[0] for k in kept], [k[1] for k in kept], np.array(whole, np.int64).reshape(-1, width)


def test_nearest_entry_is_exact():
    r = np.random.default_rng(3)
    for width, entries in ((1, 7), (4, 50), (16, 256)):
        parts, book = r.integers(-3, 4, (500, width)), r.integers(-3, 4, (entries, width))
        apart = ((parts[:, None] - book[None]) ** 2).sum(2)
        index, distance = vector_codes.nearest_entries(parts, book)
        assert (index == apart.argmin(1)).all() and (distance == apart.min(1)).all()


@pytest.mark.parametrize("n", [20, 700])
def test_codes_equal_a_plain_search(spark, n):
    rows = made_up_rows(n, 8)
    ids, labels, vectors = usable(rows, vector_codes.SCALE, 8)
    first = sorted(zip(ids, vectors.tolist(), strict=True))[: vector_codes.ENTRIES]
    expected, error, books = [], np.zeros(len(ids), np.int64), []
    for p in range(vector_codes.PARTS):
        parts, book = vectors[:, 2 * p : 2 * p + 2], np.array([v[2 * p : 2 * p + 2] for _, v in first])
        for left in reversed(range(vector_codes.ROUNDS + 1)):
            apart = ((parts[:, None] - book[None]) ** 2).sum(2)
            nearest = apart.argmin(1)
            for entry in set(nearest) if left else ():
                book[entry] = parts[nearest == entry].sum(0) // (nearest == entry).sum()
        expected.append(nearest)
        error += apart.min(1)
        books.append(book)
    codes, codebooks = vector_codes.compress_vectors(table(spark, rows))
    got = sorted((r.id, str(r.label), r.code, r.error) for r in codes.collect())
    assert got == sorted((i, str(label), bytes(map(int, code)).hex(), e) for i, label, code, e in zip(ids, labels, zip(*expected, strict=True), error.tolist(), strict=True))
    assert (codebooks == np.array(books)).all()


@pytest.mark.parametrize("block_rows, tile_queries", [(2048, 4096), (16, 7)])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, block_rows, tile_queries):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "TILE_QUERIES", tile_queries)
    rows = made_up_rows(300, 6)
    ids, labels, vectors = usable([r for r in rows if r[1] is not None], hard_negatives.SCALE, 6)
    expected = set()
    for a in [i for i in range(len(ids)) if ids[i] % 10 == 0]:
        scores = (vectors @ vectors[a]).tolist()
        best = sorted((i for i in range(len(ids)) if ids[i] != ids[a]), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in best if labels[i] == labels[a]][:5]:
            inside = [i for i in best if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(inside[:10], 1)}
    got = hard_negatives.mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 500


def test_far_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    clusters = [(i, "a", i == 0, [5000 * (i % 4 == k) + i % 9 for k in range(4)]) for i in range(400)]
    vectors = spark.createDataFrame(clusters, "id bigint, label string, anchor boolean, vector array<int>")
    blocks = hard_negatives.store_blocks(vectors, 4)
    queries = hard_negatives._anchor_queries(blocks, 4, 5)
    assert 0 < hard_negatives._readings(queries, blocks, 4).count() < blocks.count() / 2


def test_curve_visits_neighbours():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    path = cells[sorted(range(len(cells)), key=hard_negatives.curve_keys(cells, 3).__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_no_rows(spark):
    empty = table(spark, []).limit(0)
    assert vector_codes.compress_vectors(empty)[0].count() == 0
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
