"""Finding benchmark passages in training documents.

The word windows of all benchmark items form hash tables that every executor
holds, and documents are looked up in them where they are read.  To look up
fewer windows, each benchmark window is found by a shorter run of its words: of
all runs that start at every fifth word of a document, one lies inside any ten
words.  Where such a run is known, the whole windows around it are compared
word by word.  All of it is built-in DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.rows import row_key, without

WINDOW_WORDS = 10
#: More benchmark windows than this are joined by a shuffle instead of being sent to every executor.
MAX_BROADCAST_WINDOWS = 1_000_000
#: What separates words once A-Z are in lower case: every other ASCII character except a-z and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Words of a text with A-Z in lower case and all other letters as they are."""
    text = F.coalesce(F.col(text), F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _stride(size: int) -> int:
    """Distance of the document's runs for windows of ``size`` words."""
    return (size + 1) // 2


def _run_hash(size: int, words: str, first: int) -> Column:
    """Hash of the run, from word ``first``, that finds windows of ``size`` words."""
    return F.xxhash64(F.lit(size), *[F.get(words, F.lit(first + k)) for k in range(size - _stride(size) + 1)])


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the items, each an array of words; an item with fewer words is one window."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), _words(text_col).alias("words")).filter("item_id IS NOT NULL AND size(words) > 0")
    size = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window")).distinct()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark words in every document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window), ``items`` (sorted ids of the items that occur) and
    ``key`` (see ``rows.row_key``).  Null texts have no words; null item ids
    are left out; rows that repeat count each; without documents there are no
    rows, without benchmark no hits; other columns are ignored.
    """
    known = benchmark_windows(benchmark, window)
    counts = known.groupBy(F.size("window").alias("size")).count().collect()  # at most ``window`` rows
    sizes = sorted(r["size"] for r in counts)
    share = F.broadcast if sum(r["count"] for r in counts) <= MAX_BROADCAST_WINDOWS else lambda df: df

    runs = F.coalesce(*[
        F.when(F.size("window") == k, F.array(*[_run_hash(k, "window", i) for i in range(_stride(k))])) for k in sizes
    ], F.expr("CAST(array() AS array<bigint>)"))
    known_runs = known.select(F.explode(runs).alias("known_run")).distinct()

    carried = ["row", "doc_id", "key", "n_words"]
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("doc_id"), row_key(id_col, text_col).alias("key"), _words(text_col).alias("words")
    ).withColumn("n_words", F.size("words").cast("bigint"))

    def around(k: int) -> Column:
        """At every stride: its place, and the words that windows of ``k`` words containing its run can have."""
        step = _stride(k)
        near = lambda i: F.struct(i.alias("at"), F.lit(k).alias("size"), F.array(*[F.get("words", i + j) for j in range(1 - step, k)]).alias("near"))
        return F.when(F.size("words") >= k, F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.lit(step)), near))

    row_itself = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).alias("size"), F.expr("CAST(array() AS array<string>)").alias("near")))
    run = F.coalesce(*[F.when(F.col("size") == k, _run_hash(k, "near", _stride(k) - 1)) for k in sizes], F.lit(None).cast("bigint"))
    candidates = (
        words.select(*carried, F.inline(F.concat(row_itself, *[F.coalesce(around(k), F.expr("array()")) for k in sizes])))
        .join(share(known_runs), run == F.col("known_run"), "left")
        .filter("known_run IS NOT NULL OR at = -1")
    )
    windows = F.transform(F.sequence(F.lit(1), F.expr("size(near) - size + 1")), lambda j: F.struct((F.col("at") + j - F.expr("(size + 1) div 2")).alias("start"), F.slice("near", j, F.col("size")).alias("words")))
    found = (
        candidates.select(*carried, "size", F.inline(F.when(F.col("at") >= 0, windows).otherwise(F.array(F.struct(F.lit(-1).cast("bigint").alias("start"), F.expr("CAST(array() AS array<string>)").alias("words"))))))
        .join(share(known), F.col("words") == F.col("window"), "left")
        .filter("item_id IS NOT NULL OR size = 0")
        .select(*carried, F.greatest("start", F.lit(0)).alias("start"), F.greatest(F.col("start") + F.col("size"), F.lit(0)).alias("end"), "item_id")
    )
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    return (
        found.withColumn("new", new).groupBy(*carried)
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("doc_id", "n_words", "n_hit", "items", "key")
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, with their columns unchanged."""
    return without(docs, find_benchmark_passages(docs, benchmark, window).filter("n_hit > 0").select("key").distinct())
