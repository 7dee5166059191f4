"""Documents that repeat, or have no id, in near-duplicate search; the texts are made up."""

import random

from stockpulse.llm import similarity_join
from stockpulse.llm.rows import once, row_key, without


def words(seed, n=60):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(10**6)}" for _ in range(n))


def test_one_row_of_each_class_can_be_kept(spark):
    near = words(1) + " end"
    rows = [(5, near), (3, words(1)), (3, words(1)), (None, near), (None, words(2)), (None, words(2) + " x"), (7, None), (7, None), (8, ""), (9, words(3)), (9, words(4)), (10, words(4))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, key int")
    classes = similarity_join.near_duplicates(docs).select("key", "first_key")
    chosen = without(docs, classes.filter("NOT (key <=> first_key)").select("key").distinct())
    kept = once(chosen, classes.filter("key <=> first_key").groupBy("key").count().filter("count > 1"))
    got = sorted(map(tuple, kept.select("doc_id", "text").collect()), key=repr)
    unnamed = [t for i, t in got if i is None]
    assert len(unnamed) == 1 and unnamed[0].startswith(words(2))
    assert [r for r in got if r[0] is not None] == sorted([(3, words(1)), (7, None), (8, ""), (9, words(3)), (9, words(4))], key=repr)
    assert kept.columns == docs.columns and docs.select(row_key()).count() == len(rows)


def test_a_long_template_links_nothing():
    template = words(0, 700)
    tree = similarity_join.CountTree(similarity_join.shingle_sets([f"{template} {words(i, 250)}".encode() for i in range(1, 400)]))
    assert all(tree.near(i).tolist() == [i] for i in range(399))
