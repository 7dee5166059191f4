"""Secrets in texts, told apart by who uses them.

A password or key that many owners publish is an example copied from some
manual; one that a single owner has is probably live.  Patterns find the
candidates, and their hashes are counted over the whole corpus by distinct
documents and owners.  All of it is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of candidates and their patterns, in the order in which equal starts are listed.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "opaque": "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}",
}
#: Shortest value of an assignment.
MIN_VALUE = 6
#: A value that so many owners use is an example.
EXAMPLE_OWNERS = 3


def _pieces(text: Column, pattern: str) -> Column:
    """Matches of a pattern with the lengths of what stands before each."""
    gaps = F.transform(F.split(text, pattern), F.length)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.arrays_zip(gaps.alias("gap"), matches.alias("match")))


def find_secrets(docs: DataFrame, example_owners: int = EXAMPLE_OWNERS, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """Candidate secrets of every document, with their use across the corpus.

    Returns ``doc_id`` and ``secrets``: an array, in order, of ``start``,
    ``kind``, ``end`` (in characters), ``n_docs``, ``n_owners`` and ``live``
    (fewer than ``example_owners`` owners have the value).  Long opaque strings
    that no other pattern finds count only if they are live.  Null and empty
    texts have none; a null owner is nobody; repeated rows get equal results;
    other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("doc_id"), F.col(owner_col).alias("owner"), F.col(text_col).alias("text"))
    pieces = stored(rows.select("row", "doc_id", "owner", *[_pieces(text, p).alias(kind) for kind, p in PATTERNS.items()]), "secret-candidates")

    each = [F.struct(F.lit(i).alias("rank"), F.lit(kind).alias("kind"), F.col(kind).alias("parts")) for i, kind in enumerate(PATTERNS)]
    parts = pieces.select("row", "owner", F.inline(F.array(*each))).select("row", "owner", "rank", "kind", F.posexplode("parts").alias("nth", "part"))
    length = F.coalesce(F.length("part.match"), F.lit(0))
    until = F.sum(F.col("part.gap") + length).over(Window.partitionBy("row", "kind").orderBy("nth"))
    value = F.when(F.col("kind") == "assign", F.regexp_extract("part.match", ASSIGNMENT, 1)).otherwise(F.col("part.match"))
    spans = parts.select("row", "owner", "rank", "kind", (until - length).alias("start"), until.alias("end"), value.alias("value"), F.col("part.match").isNotNull().alias("real")).filter("real")
    mixed = F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]") & F.col("value").rlike("[0-9]")
    spans = spans.filter(F.when(F.col("kind") == "assign", F.length("value") >= MIN_VALUE).when(F.col("kind") == "opaque", mixed).otherwise(True))
    spans = spans.withColumn("value_hash", F.sha2("value", 256)).drop("value", "real")

    by_owner = spans.select("value_hash", "owner", "row").distinct().groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    use = by_owner.groupBy("value_hash").agg(F.sum("n").alias("n_docs"), F.count("owner").alias("n_owners"))
    before = F.max(F.when(F.col("kind") != "opaque", F.col("end"))).over(Window.partitionBy("row").orderBy("start", "rank"))
    known = (
        spans.withColumn("covered", F.coalesce(before, F.lit(0)) > F.col("start")).filter("kind <> 'opaque' OR NOT covered")
        .join(use, "value_hash").withColumn("live", F.col("n_owners") < example_owners).filter("kind <> 'opaque' OR live")
    )
    secret = F.struct("start", "rank", "kind", "end", "n_docs", "n_owners", "live")
    of_row = known.groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    return pieces.select("row", "doc_id").join(of_row, "row", "left").select("doc_id", F.coalesce("secrets", F.expr("array()")).alias("secrets"))
