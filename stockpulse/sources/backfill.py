"""Gaps in the stored event tables, filled from the topics.

An outage or a lost checkpoint leaves events in a topic that never reached their
table.  Equal events can be separate ones, so copies are counted: what the topic
gives more often than the table holds is missing that many times.  A run that
stops while it appends needs no repair, as the next one counts again and adds
only the rest.  One backfill of a table runs at a time, and none beside its ingest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.sources.catalog import SCHEMAS
from stockpulse.sources.compaction import TIME_COLUMNS


def missing_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows of ``events`` that ``stored`` holds less often, with the number
    of ``missing`` copies.  Nulls equal nulls."""
    signed = events.withColumn("_n", F.lit(1)).unionByName(stored.select(*events.columns).withColumn("_n", F.lit(-1)))
    return signed.groupBy(*events.columns).agg(F.sum("_n").alias("missing")).where("missing > 0")


def _stored(spark: SparkSession, paths: list[str], kind: str) -> DataFrame:
    rows = spark.createDataFrame([], SCHEMAS[kind])
    for path in paths:
        try:
            rows = rows.unionByName(spark.read.schema(SCHEMAS[kind]).parquet(path))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return rows


def backfill_event_table(events: DataFrame, kind: str, table: str, additions: str, report: str) -> DataFrame:
    """Appends the copies of ``events`` that the table lacks to ``additions``, and
    returns the distinct rows with their number of ``missing`` copies.

    The table is what ``table`` and ``additions`` hold; they can be one folder.
    ``report`` is a new folder for the result.  A topic keeps only recent records,
    so of the stored rows only those from its span of time are read.
    """
    spark, time = events.sparkSession, TIME_COLUMNS[kind]
    first, last = events.agg(F.min(time), F.max(time)).first()
    stored = _stored(spark, list(dict.fromkeys([table, additions])), kind)
    recent = stored.where(F.col(time).isNull() | F.col(time).between(first, last)) if first is not None else stored.where(F.col(time).isNull())
    missing = missing_events(events, recent)
    missing.write.parquet(report)
    gaps = spark.read.schema(missing.schema).parquet(report)
    copies = gaps.withColumn("_copy", F.explode(F.sequence(F.lit(1), "missing")))
    copies.select(*events.columns).write.mode("append").parquet(additions)
    return gaps
