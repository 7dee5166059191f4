"""From raw documents to packed training sequences.

Five stages, each on all that the one before kept: drop documents that fail the
quality rules, delete passages that an earlier document holds, keep one of each
class of near-duplicates, drop documents with benchmark passages, and pack the
rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import decontamination, line_dedup, packing, quality, similarity_join
from stockpulse.llm.rows import once, without
from stockpulse.llm.storage import stored
from stockpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.keep_passing(docs)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with nothing left go."""
    shorter = line_dedup.delete_repeated_blocks(docs)
    kept = shorter.filter(F.col("removed").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("removed").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return kept.select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest id.

    Rows that repeat an id and a text count as one document, texts without words
    included; documents without an id stay only if their class has no other.
    """
    classes = stored(similarity_join.near_duplicates(docs).select("key", "first_key"), "classes")
    chosen = without(docs, classes.filter("NOT (key <=> first_key)").select("key").distinct())
    repeats = classes.filter("key <=> first_key").groupBy("key").count().filter("count > 1")
    return once(chosen, repeats)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_passages),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
