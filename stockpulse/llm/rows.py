"""Matching decisions about documents to the documents themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identifies a document by content, so that it holds across separate reads:
    its id and a hash of its text.  Keys sort by id; rows equal in both share
    their fate."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in ``keys.key``."""
    return docs.withColumn("_key", row_key()).join(keys.select(F.col("key").alias("_key")), "_key", "left_anti").select(*docs.columns)


def once(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs``, but of those whose key is in ``keys.key`` only one for each key."""
    repeated = docs.withColumn("_key", row_key()).join(keys.select(F.col("key").alias("_key")), "_key", "left_semi")
    return without(docs, keys).unionByName(repeated.dropDuplicates(["_key"]).select(*docs.columns))


def about(df: DataFrame, n: int, seed: int = 7) -> DataFrame:
    """About ``n`` random rows; all of them if there are no more.  Each copy of a
    repeated row is drawn by itself, so no group of copies floods the sample."""
    total = df.count()
    return df if total <= n else df.filter(F.rand(seed) < n / total)
