"""Event tables rewritten by day into few files.

An ingest that lands a batch every 20 seconds leaves thousands of small files a
day.  Compaction gathers the rows of all files landed since the last time and
writes each day that they touch anew, next to the old data.  When the new files
are proven to hold the same rows, one small file appended to the table's log
makes them current.  That is a single step, so a reader sees the table before or
after it, and a compaction that stops earlier changes nothing.

The log has two kinds of rows: the folder, rows and files of a ``event_day``, where
the highest version counts, and landed files whose rows the days now hold.
Nothing is deleted: readers that began earlier still find their files.  One
compaction of a table runs at a time.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.time import utc_day
from stockpulse.sources.catalog import SCHEMAS

FILE_BYTES = 128 << 20
TIME_COLUMNS = {"call": "query_timestamp", "trade": "transaction_timestamp"}
LOG_SCHEMA = "version bigint, event_day date, folder string, rows bigint, files bigint, landed string"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)  # never compacted


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    """``event_day, folder, rows, files`` of every day in the compacted table."""
    days = _log(spark, folder).where("landed IS NULL").groupBy("event_day")
    return days.agg(F.max_by(F.struct("folder", "rows", "files"), "version").alias("d")).select("event_day", "d.*")


def _state(spark: SparkSession, landed: str, kind: str, folder: str) -> tuple[dict, list[str]]:
    """Folder of each compacted day, and the landed files that no day holds yet."""
    log = _log(spark, folder).where("landed IS NOT NULL").select("landed")
    held = {row["landed"] for row in log.collect()}
    days = {row["event_day"]: row["folder"] for row in stored_days(spark, folder).collect()}
    files = spark.read.schema(SCHEMAS[kind]).parquet(landed).inputFiles()
    return days, [file for file in map(unquote, files) if file not in held]


def read_event_table(spark: SparkSession, landed: str, kind: str, folder: str) -> DataFrame:
    """All rows of a table: the compacted days in ``folder`` and what has landed since."""
    days, files = _state(spark, landed, kind, folder)
    paths = [*days.values(), *files]
    return spark.read.schema(SCHEMAS[kind]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[kind])


def _fingerprint(events: DataFrame, columns: list[str]) -> dict:
    """Per day two sums of row hashes, which don't depend on their order, and the numbers of rows and files."""
    shape = [F.col(c).isNull() for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns, *shape).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    counts = [F.count(F.lit(1)).alias("rows"), F.count_distinct("_metadata.file_path").alias("files")]
    return {row["event_day"]: row.asDict() for row in events.groupBy("event_day").agg(*sums, *counts).collect()}


def compact_event_table(spark: SparkSession, landed: str, kind: str, folder: str) -> DataFrame:
    """Moves the rows of lookup (``kind="call"``) or trade events landed since the
    last time into the day-wise table below ``folder``; returns ``stored_days``.

    A day is the UTC date of the event's time, null for events without one.  Its
    rows are in one file, or in several of about ``FILE_BYTES``.  Without new files
    nothing is written.
    """
    schema, day = SCHEMAS[kind], utc_day(TIME_COLUMNS[kind])
    days, files = _state(spark, landed, kind, folder)
    if not files:
        return stored_days(spark, folder)
    fresh = spark.read.schema(schema).parquet(*files)
    touched = [row[0] for row in fresh.select(day).distinct().collect()] if days else []
    rows = spark.read.schema(schema).parquet(*[days[d] for d in touched if d in days], *files).withColumn("event_day", day)
    before = _fingerprint(rows, schema.names)
    size = rows.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]

    # days of more rows than a file holds are dealt over several tasks
    most = max(1, int(FILE_BYTES * sum(d["rows"] for d in before.values()) / (size or 1)))
    parts = F.lit(1)
    for d, found in before.items():
        if found["rows"] > most:
            parts = F.when(F.col("event_day").eqNullSafe(F.lit(d)), -(-found["rows"] // most)).otherwise(parts)
    version = uuid.uuid4().hex
    target = f"{folder}/days/{version}"
    dealt = rows.withColumn("_part", F.pmod(F.monotonically_increasing_id(), parts)).repartition("event_day", "_part").drop("_part")
    dealt.write.partitionBy("event_day").option("maxRecordsPerFile", most).parquet(target)

    written = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, event_day date").parquet(target)
    after = _fingerprint(written, schema.names)
    if {d: found | {"files": 0} for d, found in after.items()} != {d: found | {"files": 0} for d, found in before.items()}:
        raise RuntimeError(f"the compacted rows in {target} differ from the landed ones; the table stays as it was")
    number = (_log(spark, folder).agg(F.max("version")).first()[0] or 0) + 1
    entries = [(number, d, f"{target}/event_day={d or '__HIVE_DEFAULT_PARTITION__'}", found["rows"], found["files"], None) for d, found in after.items()]
    entries += [(number, None, None, None, None, file) for file in files]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return stored_days(spark, folder)
