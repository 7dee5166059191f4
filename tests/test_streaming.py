"""Streaming jobs: restart safety, new input, catalog refresh and the
equality of streamed and batch results."""

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from stockpulse.schemas import RECORD_SCHEMA
from stockpulse.sources.topics import read_topic_stream
from stockpulse.streaming import ONCE_TRIGGER
from stockpulse.streaming import aggregates as agg
from tests.conftest import rows_of

T0 = dt.datetime(2025, 6, 23, 12, 0, 0)


def call_value(stock, ms):
    # Made-up lookup event as the service would publish it.
    return json.dumps({"event_type": f"check_stock_{stock}", "stock_name": stock, "query_timestamp": ms,
                       "Host": "localhost:5000", "Accept": "*/*"}).encode()


def trade_value(stock, side, price, qty, ms):
    # Made-up trade event as the service would publish it.
    return json.dumps({"event_type": f"{side}_{stock}", "stock_name": stock, "price": price, "quantity": qty,
                       "transaction_amount": price * qty, "transaction_timestamp": ms}).encode()


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stockpulse-test-")


def write_records(spark, folder, rows, name):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/topic", exist_ok=True)
    shutil.copy(f"{folder}/_tmp_{name}/{part}", f"{folder}/topic/{name}.parquet")


def test_aggregates_are_final_across_batches_and_restarts(spark, work):
    base = 1750680000000.0
    batch1 = [(0, 0, T0, trade_value("A", "buy", 10.0, 1, base)),
              (0, 1, T0, trade_value("A", "buy", 13.0, 2, base + 100_000)),
              (1, 0, T0, trade_value("A", "buy", 10.0, 1, base))]
    write_records(spark, work, batch1, "b1")
    src, out, cp = f"{work}/topic", f"{work}/out", f"{work}/cp"
    agg.start_trade_bursts(read_topic_stream(spark, src), f"{out}/bursts", f"{cp}/bursts", ONCE_TRIGGER).awaitTermination()
    agg.start_dedup_trades(read_topic_stream(spark, src), f"{out}/dedup", f"{cp}/dedup", ONCE_TRIGGER).awaitTermination()
    # A late record fills the gap between two sessions; another batch arrives.
    batch2 = [(1, 1, T0, trade_value("A", "sell", 20.0, 1, base + 1_300_000)),
              (0, 2, T0, trade_value("A", "buy", 10.0, 1, base + 700_000))]
    write_records(spark, work, batch2, "b2")
    for _ in range(2):  # the second run finds nothing new
        agg.start_trade_bursts(read_topic_stream(spark, src), f"{out}/bursts", f"{cp}/bursts", ONCE_TRIGGER).awaitTermination()
        agg.start_dedup_trades(read_topic_stream(spark, src), f"{out}/dedup", f"{cp}/dedup", ONCE_TRIGGER).awaitTermination()
    bursts = [tuple(r) for r in agg.read_trade_bursts(spark, f"{out}/bursts").collect()]
    assert bursts == [("A", base, base + 1_300_000, 5)]
    dedup = sorted((r.partition, r.offset) for r in agg.read_dedup_trades(spark, f"{out}/dedup").collect())
    assert dedup == [(0, 0), (0, 1), (0, 2), (1, 1)]


def test_price_jumps_cross_chunk_boundaries(spark):
    rows = [("A", 0, 0, 1000.0, 10.0), ("A", 0, 1, 3_700_000.0, 13.0), ("A", 1, 0, 3_700_000.0, 13.0),
            ("A", 0, 2, 90_000_000.0, 10.0), ("B", 0, 3, 5.0, 1.0)]
    df = spark.createDataFrame(rows, agg.MOVE_SCHEMA)
    got = sorted((r.partition, r.offset, r.prev_price) for r in agg.price_jumps(df).collect())
    assert got == [(0, 1, 10.0), (0, 2, 13.0)]


def _split_topic(spark, data_dir, table, folder, parts=3):
    """Writes a topic table as several files; the test feeds them newest part
    first, one file per micro-batch, so late and early records cross batches."""
    recs = spark.read.parquet(f"{data_dir}/{table}.parquet")
    ordered = recs.withColumn("_part", F.ntile(parts).over(Window.orderBy("broker_ts", "partition", "offset")))
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(range(parts, 0, -1)):
        tmp = f"{folder}/_tmp_{p}"
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.makedirs(f"{folder}/in", exist_ok=True)
        shutil.copy(f"{tmp}/{part}", f"{folder}/in/{i:02d}.parquet")
    return f"{folder}/in"


def _rows(df):
    return rows_of(df.collect())


def test_closed_windows_are_final_and_emitted_once(spark, work):
    base = 1750680000000.0
    hour = 3_600_000.0
    day = 24 * hour
    # Made-up trades: two early hours, then records four days later that
    # move the watermark (3 days of allowed lateness) past the early hours.
    early = [(0, i, T0, trade_value("A", "buy", 10.0, 2, base + i * 60_000.0)) for i in range(3)]
    early.append((1, 0, T0, trade_value("A", "sell", 11.0, 5, base + hour)))
    late = [(0, 10, T0 + dt.timedelta(days=4), trade_value("A", "buy", 10.0, 1, base + 4 * day))]
    write_records(spark, work, early, "b1")
    src, out = f"{work}/topic", f"{work}/closed"

    def run():
        records = read_topic_stream(spark, src)
        agg.start_trade_volume_windows(records, f"{work}/volume", f"{work}/cp", ONCE_TRIGGER, out).awaitTermination()
        return sorted((r.epoch, str(r.window_start), r.side, r.trades, r.quantity) for r in spark.read.schema(f"{agg.VOLUME_SCHEMA}, epoch bigint").parquet(out).collect())

    assert run() == []
    # A trade dated far ahead of its arrival closes nothing.
    write_records(spark, work, [(0, 5, T0, trade_value("B", "buy", 1.0, 1, base + 900 * day))], "b2")
    assert run() == []
    write_records(spark, work, late, "b3")
    final = [(2, "2025-06-23 12:00:00", "buy", 3, 6), (2, "2025-06-23 13:00:00", "sell", 1, 5)]
    assert run() == run() == final
    # A trade later than that appends a correction of its window, and no other.
    write_records(spark, work, [(0, 11, T0 + dt.timedelta(days=4), trade_value("A", "buy", 10.0, 7, base))], "b4")
    assert run() == [*final, (3, "2025-06-23 12:00:00", "buy", 4, 13)]
    current = sorted((r.side, r.trades, r.quantity) for r in agg.read_closed_windows(spark, out).collect())
    assert current == [("buy", 4, 13), ("sell", 1, 5)]


def test_stored_trades_are_distinct(spark, work):
    one, other = trade_value("A", "buy", 1.0, 2, 5.0), trade_value("B", "sell", 1.0, 2, 5.0)
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    batches = [[(0, 5, at(5), one), (0, 6, at(6), one)], [(1, 1, at(9), one), (1, 2, at(9), other)], [(2, 1, at(1), one), (2, 2, at(9), other)], [(2, 3, at(2), one)]]
    for i, batch in enumerate(batches):
        write_records(spark, work, batch, f"b{i}")
        agg.start_dedup_trades(read_topic_stream(spark, f"{work}/topic"), f"{work}/out", f"{work}/cp", ONCE_TRIGGER).awaitTermination()
    assert sorted(r.stock_name for r in spark.read.parquet(f"{work}/out/events").collect()) == ["A", "B"]
    assert sorted((r.stock_name, r.partition, r.offset) for r in agg.read_dedup_trades(spark, f"{work}/out").collect()) == [("A", 2, 1), ("B", 1, 2)]


def test_replayed_batch_replaces_its_own_output(spark, work):
    path = f"{work}/epochs"
    first = spark.createDataFrame([("A", 1)], "stock_name string, lookups bigint")
    agg.write_epoch(first, path, 0)
    agg.write_epoch(spark.createDataFrame([("A", 2), ("B", 1)], "stock_name string, lookups bigint"), path, 1)
    # Batch 1 is replayed after a failure, with the same data.
    agg.write_epoch(spark.createDataFrame([("A", 2), ("B", 1)], "stock_name string, lookups bigint"), path, 1)
    assert spark.read.parquet(path).count() == 3
    assert sorted(tuple(r) for r in agg.read_call_counts(spark, path).collect()) == [("A", 2), ("B", 1)]


def test_call_counts_survive_a_restart(spark, work):
    write_records(spark, work, [(0, 0, T0, call_value("A", 1.0)), (0, 1, T0, call_value("B", 2.0)),
                                (1, 0, T0, call_value("A", 3.0))], "b1")
    src, out, cp = f"{work}/topic", f"{work}/counts", f"{work}/cp"
    agg.start_call_counts(read_topic_stream(spark, src), out, cp, ONCE_TRIGGER).awaitTermination()
    # The job stops; new records land; it restarts from its checkpoint twice.
    write_records(spark, work, [(0, 2, T0, call_value("A", 4.0)), (1, 1, T0, call_value("C", 5.0))], "b2")
    for _ in range(2):
        agg.start_call_counts(read_topic_stream(spark, src), out, cp, ONCE_TRIGGER).awaitTermination()
    got = sorted(tuple(r) for r in agg.read_call_counts(spark, out).collect())
    assert got == [("A", 3), ("B", 1), ("C", 1)]
