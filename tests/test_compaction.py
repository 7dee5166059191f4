"""Compaction keeps every row and switches readers over in one step."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse.schemas import CALL_SCHEMA
from stockpulse.sources import compaction

DAY = 86_400_000.0


def event(name, at):
    return (None, None, None, None, "x", name, f"check_stock_{name}", at)


def land(spark, path, rows):
    spark.createDataFrame(rows, CALL_SCHEMA).repartition(len(rows)).write.mode("append").parquet(path)


def rows_in(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def table(tmp_path):
    landed, folder = f"{tmp_path}/landed table", f"{tmp_path}/compacted"
    return landed, "call", folder


def test_rows_stay_while_files_become_few(spark, table):
    first = [event("A", 1.5), event("A", 1.5), event(None, None), event("é", DAY), event("B", DAY + 1), event("C", -1.0)]
    land(spark, table[0], first)
    before = compaction.read_event_table(spark, *table)
    days = {r.event_day: (r.rows, r.files) for r in compaction.compact_event_table(spark, *table).collect()}
    epoch = dt.date(1970, 1, 1)
    assert days == {epoch: (2, 1), epoch + dt.timedelta(1): (2, 1), epoch - dt.timedelta(1): (1, 1), None: (1, 1)}
    after = compaction.read_event_table(spark, *table)
    assert rows_in(before) == rows_in(after) == sorted(first, key=repr)
    assert after.schema == CALL_SCHEMA and len(after.inputFiles()) == 4

    # later batches are visible at once, and only their days are written anew
    land(spark, table[0], [event("D", 2.0), event("A", 1.5)])
    assert rows_in(after) == sorted(first, key=repr)
    everything = sorted([*first, event("D", 2.0), event("A", 1.5)], key=repr)
    assert rows_in(compaction.read_event_table(spark, *table)) == everything
    folders = {r.event_day: r.folder for r in compaction.stored_days(spark, table[2]).collect()}
    again = {r.event_day: (r.folder, r.rows, r.files) for r in compaction.compact_event_table(spark, *table).collect()}
    assert [d for d in again if again[d][0] != folders[d]] == [epoch] and again[epoch][1:] == (4, 1)
    assert rows_in(compaction.read_event_table(spark, *table)) == everything
    assert rows_in(compaction.compact_event_table(spark, *table)) == rows_in(compaction.stored_days(spark, table[2]))


def test_large_days_take_several_files(spark, table, monkeypatch):
    spark.range(5000).select(*[F.lit(None).cast("string").alias(c) for c in CALL_SCHEMA.names[:5]], F.sha2(F.col("id").cast("string"), 256).alias("stock_name"),
                             F.lit("x").alias("event_type"), F.lit(5.0).alias("query_timestamp")).write.parquet(table[0])
    size = spark.read.parquet(table[0]).select("_metadata.file_size", "_metadata.file_path").distinct().agg(F.sum("file_size")).first()[0]
    monkeypatch.setattr(compaction, "FILE_BYTES", size // 4)
    (day,) = compaction.compact_event_table(spark, *table).collect()
    assert day.rows == 5000 and 4 <= day.files <= 8


def test_a_changed_row_stops_the_switch(spark, table, monkeypatch):
    land(spark, table[0], [event("A", 1.0), event("B", 2.0)])
    real = compaction._fingerprint
    monkeypatch.setattr(compaction, "_fingerprint", lambda df, columns: real(df.withColumn("host", F.input_file_name()), columns))
    with pytest.raises(RuntimeError, match="stays as it was"):
        compaction.compact_event_table(spark, *table)
    assert compaction.stored_days(spark, table[2]).count() == 0
    assert rows_in(compaction.read_event_table(spark, *table)) == [event("A", 1.0), event("B", 2.0)]
