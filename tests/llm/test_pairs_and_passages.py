"""Near-duplicates, repeated passages and benchmark passages against plain versions."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import decontamination, line_dedup, similarity_join

ODD_ROWS = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (4, "A  b"), (None, "a b"), (None, None), (5, "a b c"), (5, "a b c")]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, rows):
    """With a column whose name the operators use themselves."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, key string")


def made_up_copies():
    """Random texts with edited and shortened copies."""
    r = random.Random(3)
    vocabulary, rows = [f"w{i}" for i in range(300)], list(ODD_ROWS)
    for _ in range(40):
        n = r.choice([1, 3, 5, 6, 8, 10, 14, 20, 45, 80, 130, 300])
        base = [r.choice(vocabulary) for _ in range(n)]
        for _ in range(r.randint(1, 6)):
            words = list(base)
            for _ in range(r.randint(0, max(1, n // 30))):
                words[r.randrange(n)] = r.choice(vocabulary)
            rows.append((7 * len(rows) % 1000, " ".join(words[: max(1, int(n * r.uniform(0.8, 1.2)))])))
    return rows


def plain_classes(rows):
    sets = []
    for _, text in rows:
        words = [w for w in re.split("[ \t-\r]+", lower(text)) if w]
        k = min(5, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least.setdefault(find(i), []).append(doc_id)
    return [(d, len(sets[i]), min((x for x in least[find(i)] if x is not None), default=None)) for i, (d, _) in enumerate(rows)]


def test_near_duplicates_equal_all_pairs(spark):
    rows = made_up_copies()
    got = similarity_join.near_duplicates(documents(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_classes(rows), key=str)


def test_large_tiles_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TILE_ROWS", 3)
    rows = [(i, " ".join(f"w{(i // 8) * 100 + k + (k == i % 8 * 9) * 5000}" for k in range(80))) for i in range(32)]
    got = similarity_join.near_duplicates(documents(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted(plain_classes(rows))


def test_unconnected_documents_of_a_tile_meet_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TILE_ROWS", 20)
    group = {n: 0 if n < 60 else n for n in range(200)}
    members = spark.createDataFrame([(0, n, g) for n, g in group.items()], "hub bigint, node bigint, group bigint")
    parts = {}
    for r in similarity_join._dealt(members, complete=True).collect():
        parts.setdefault((r.left, r.right), []).append(r.node)
    assert max(map(len, parts.values())) <= 50
    met = {(a, b) for part in parts.values() for a in part for b in part}
    assert all((a, b) in met for a in group for b in group if group[a] != group[b])


def test_count_tree_bound_misses_nothing():
    r = random.Random(1)
    sets = similarity_join.shingle_sets([" ".join(r.choice("abcdef") * r.randint(1, 2) for _ in range(r.randint(1, 60))).encode() for _ in range(120)])
    tree = similarity_join.CountTree(sets)
    for i, a in enumerate(sets):
        near = set(tree.near(i).tolist())
        assert all(j in near for j, b in enumerate(sets) if similarity_join.linked(a, b))


@pytest.mark.parametrize("operator", [
    similarity_join.near_duplicates, line_dedup.delete_repeated_blocks,
    lambda d: decontamination.find_benchmark_passages(d, d.select(F.col("doc_id").alias("item_id"), "text")),
])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(documents(spark, ODD_ROWS).limit(0)).count() == 0


def plain_hits(rows, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for item, text in items:
        w = words(text)
        k = min(10, len(w))
        for i in range(len(w) - k + 1 if w and item is not None else 0):
            windows.setdefault(tuple(w[i : i + k]), set()).add(str(item))
    out = []
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for k in {len(x) for x in windows}:
            for i in range(len(w) - k + 1):
                if tuple(w[i : i + k]) in windows:
                    hit |= set(range(i, i + k))
                    found |= windows[tuple(w[i : i + k])]
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_benchmark_passages_equal_a_plain_search(spark):
    numbers = "one two three four five six seven eight nine ten eleven twelve".split()
    rows = [*ODD_ROWS, (6, "É x, b"), (7, "é X"), *[(10 + i, " ".join(numbers[i:] + ["and"] * i + numbers)) for i in range(9)]]
    items = [(1, " ".join(numbers[:11])), (2, "B! C"), (3, "é x"), (4, None), (None, "x y"), (10, " ".join(numbers)), (10, "and nothing")]
    found = decontamination.find_benchmark_passages(documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()], key=str) == plain_hits(rows, items)


def test_only_the_first_holder_keeps_a_passage(spark):
    passage = "\n".join(" ".join(f"p{i}{k}" for k in range(20)) for i in range(4))
    own = lambda i: " ".join(f"own{i}{k}" for k in range(30))
    rows = [(3, f"{own(3)}\n{passage}\nend"), (1, f"{own(1)}\n{passage}"), (2, f"{passage}\n{own(2)}\n{passage}"), (4, f"short line\n{own(4)}"), (5, "short line"), (6, None), (7, "")]
    got = {r.doc_id: r.text for r in line_dedup.delete_repeated_blocks(documents(spark, rows)).collect()}
    assert got == {1: rows[1][1], 2: own(2), 3: f"{own(3)}\nend", 4: rows[3][1], 5: "short line", 6: None, 7: ""}


def words(name, n, between=" "):
    return between.join(f"{name}{k}" for k in range(n))


def left_over(spark, *texts):
    """What is left of each text, in order."""
    return [r.text for r in sorted(line_dedup.delete_repeated_blocks(documents(spark, list(enumerate(texts)))).collect())]


def test_short_common_lines_hide_no_passage(spark):
    long = words("p", 60)
    assert left_over(spark, f"a\n{long}", f"{long}\na") == [f"a\n{long}", "a"]
    assert left_over(spark, f"{long}\n\n{long}", f"x\n\ny\n{long}") == [f"{long}\n\n{long}", "x\n\ny"]


def test_passage_whose_lines_occurred_apart(spark):
    a, b = words("a", 26), words("b", 26)
    assert left_over(spark, a, b, f"{a}\n{b}", f"{a}\n{b}\nend") == [a, b, f"{a}\n{b}", "end"]


def test_words_of_indented_and_tabbed_lines(spark):
    code, table = "\n".join([" " * 12 + "}"] * 4), words("t", 60, "\t")
    assert left_over(spark, f"x\n{code}", f"y\n{code}") == [f"x\n{code}", f"y\n{code}"]
    assert left_over(spark, f"x\n{table}", f"y\n{table}") == [f"x\n{table}", "y"]


def test_blocks_equal_a_plain_search():
    r = random.Random(5)
    for _ in range(400):
        sizes = [r.choice([0, 1, 2, 3, 7]) for _ in range(6)]
        later, earlier = ([r.randrange(6) for _ in range(r.randint(1, 14))] for _ in range(2))
        expected = set()
        for i in range(len(later)):
            for j in range(i + 1, len(later) + 1):
                part = later[i:j]
                if sum(sizes[x] for x in part) >= 7 and any(earlier[k : k + len(part)] == part for k in range(len(earlier))):
                    expected |= {k for k in range(i, j) if sizes[later[k]]}
        hashes = [similarity_join.mix(np.array(d, np.uint64) + np.uint64(1)) for d in (later, earlier)]
        found = line_dedup.common_blocks(*hashes, np.array([sizes[x] for x in later]), 7)
        assert {k for s, e in found for k in range(s, e + 1) if sizes[later[k]]} == expected
