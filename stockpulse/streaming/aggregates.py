"""Continuous results over the event topics.

Results that must be final "whatever the arrival order or batch boundaries"
(records may arrive up to two days late) are kept as small per-micro-batch
outputs that merge associatively:

* lookup counts use Spark's streaming aggregation state in update mode (one
  counter per stock); each micro-batch appends the rows it changed to a
  changelog table, and the current value of a key is its latest row;
* hourly volumes, deduplication, sessions and price moves append per-batch
  partial results (volumes of the batch, earliest copy per value, sessions of
  the batch, landed trades) that a final merge combines exactly, however late
  or out of order records arrive.  Each batch also appends the hourly windows
  that it closes, and corrections of closed ones, to a table of their own.

Each micro-batch writes its own ``epoch=<id>`` partition with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it.  Together with the checkpointed offsets this
gives exactly-once results.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpulse.functions.time import epoch_ms_of, utc_hour_start
from stockpulse.functions.trades import is_buy, is_sell
from stockpulse.operators import ingest
from stockpulse.streaming import LIVE_TRIGGER

SESSION_GAP_MS = 600_000.0
JUMP_THRESHOLD = 0.2
#: Trades arrive up to two days late; a day more is allowed before a window counts as closed.
LATENESS_MS = 3 * 86_400_000.0


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Idempotently writes one micro-batch's output as partition ``epoch``."""
    (df.withColumn("epoch", F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def _start_epochs(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None,
                  transform: Callable[[DataFrame], DataFrame] = lambda d: d,
                  output_mode: str = "append") -> StreamingQuery:
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(transform(batch), path, epoch_id)

    return (stream.writeStream.foreachBatch(each_batch).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start())


def _read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, epoch bigint").parquet(path)


def _latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*values), "epoch").alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# Lookup counts per stock ------------------------------------------------------

CALL_COUNTS_SCHEMA = "stock_name string, lookups bigint"


def call_counts_stream(records: DataFrame) -> DataFrame:
    """Running count of kept lookups per non-null stock name (stateful)."""
    calls = ingest.call_events(records, columns=["stock_name"]).where(F.col("stock_name").isNotNull())
    return calls.groupBy("stock_name").agg(F.count(F.lit(1)).alias("lookups"))


def start_call_counts(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start_epochs(call_counts_stream(records), path, checkpoint, trigger, output_mode="update")


def read_call_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current lookup count of every stock."""
    return _latest_per_key(_read_epochs(spark, path, CALL_COUNTS_SCHEMA), ["stock_name"], ["lookups"])


# Hourly trade volume per stock and side --------------------------------------

VOLUME_SCHEMA = "window_start timestamp, stock_name string, side string, trades bigint, quantity bigint"
WINDOW_KEYS = ["window_start", "stock_name", "side"]


def _sided_trades(records: DataFrame) -> DataFrame:
    t = ingest.trade_events(
        records, keep_position=True, columns=["stock_name", "quantity", "event_type", "transaction_timestamp"]
    ).where(F.col("transaction_timestamp").isNotNull())
    sides = F.filter(F.array(F.when(is_buy(), F.lit("buy")), F.when(is_sell(), F.lit("sell"))), lambda s: s.isNotNull())
    return t.withColumn("window_start", utc_hour_start("transaction_timestamp")).withColumn("side", F.explode(sides))


def hourly_volume(trades: DataFrame) -> DataFrame:
    """Trades and quantity per UTC hour, stock and side of sided trades, and up to
    which time they tell that trading has come (``seen``).  A trade can't tell of a
    time after the broker received it, whatever its own time says."""
    arrived = F.coalesce(epoch_ms_of("broker_ts"), F.col("transaction_timestamp"))
    return trades.groupBy(*WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").cast("long").alias("quantity"),
        F.max(F.least("transaction_timestamp", arrived)).alias("seen"),
    )


def start_trade_volume_windows(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                               closed_path: str | None = None, lateness_ms: float = LATENESS_MS) -> StreamingQuery:
    """Appends each batch's hourly volumes; the current value of a window is
    the sum over batches, exact however late or out of order records arrive,
    and no state is kept beyond the checkpointed offsets.

    With ``closed_path``, each batch also appends there the windows that it closes
    (see :func:`closed_windows`)."""

    def each_batch(batch: DataFrame, epoch: int) -> None:
        write_epoch(hourly_volume(batch), path, epoch)
        if closed_path:
            write_epoch(closed_windows(_read_epochs(batch.sparkSession, path, f"{VOLUME_SCHEMA}, seen double"), epoch, lateness_ms), closed_path, epoch)

    return (_sided_trades(records).writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start())


def closed_windows(volumes: DataFrame, epoch: int, lateness_ms: float = LATENESS_MS) -> DataFrame:
    """The windows that batch ``epoch`` closes, and closed ones that it changes after all.

    A window closes when trading has come ``lateness_ms`` past its end.  A later
    trade makes it appear again with its new totals, so the latest batch of a window
    holds its value.  ``volumes`` are the hourly volumes by batch."""
    upto, end = volumes.where(F.col("epoch") <= epoch), F.unix_millis("window_start") + F.lit(3_600_000)
    seen = upto.agg(F.max("seen").alias("now"), F.max(F.when(F.col("epoch") < epoch, F.col("seen"))).alias("before")).first()
    closed = end <= F.lit(seen["now"]).cast("double") - lateness_ms
    open_before = F.coalesce(end > F.lit(seen["before"]).cast("double") - lateness_ms, F.lit(True))
    totals = upto.where(closed).groupBy(*WINDOW_KEYS).agg(
        F.sum("trades").alias("trades"), F.sum("quantity").alias("quantity"), F.max("epoch").alias("changed"))
    return totals.where(open_before | (F.col("changed") == epoch)).drop("changed")


def read_closed_windows(spark: SparkSession, path: str) -> DataFrame:
    """The value of every closed window, corrections included."""
    return _latest_per_key(_read_epochs(spark, path, VOLUME_SCHEMA), WINDOW_KEYS, ["trades", "quantity"])


def read_trade_volume_windows(spark: SparkSession, path: str) -> DataFrame:
    """Current volume of every window: the per-batch volumes summed."""
    return _read_epochs(spark, path, VOLUME_SCHEMA).groupBy(*WINDOW_KEYS).agg(
        F.sum("trades").alias("trades"), F.sum("quantity").alias("quantity")
    )


# Deduplicated trade events ---------------------------------------------------

DEDUP_COLUMNS = ["stock_name", "event_type", "price", "quantity", "transaction_timestamp"]
POSITION_SCHEMA = "value_hash string, broker_ts timestamp, partition int, offset bigint"
DEDUP_SCHEMA = ("value_hash string, value binary, partition int, offset bigint, broker_ts timestamp, "
                "stock_name string, event_type string, price double, quantity int, transaction_timestamp double")


def earliest_copies(events: DataFrame) -> DataFrame:
    """The copy with the earliest ``(broker_ts, partition, offset)`` per
    identical value.  Grouping is on a SHA-256 of the value with the value
    itself kept to make the key exact."""
    order = F.struct("broker_ts", "partition", "offset")
    row = F.struct("partition", "offset", "broker_ts", *DEDUP_COLUMNS)
    return events.groupBy(F.sha2(F.col("value"), 256).alias("value_hash"), "value").agg(
        F.min_by(row, order).alias("_r")
    ).select("value_hash", "value", "_r.*")


def _kept_trades_with_value(records: DataFrame) -> DataFrame:
    return ingest.trade_events(records, keep_position=True, keep_value=True, columns=DEDUP_COLUMNS).select(
        "partition", "offset", "broker_ts", "value", *DEDUP_COLUMNS
    )


def start_dedup_trades(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends each distinct event once to the table ``path``/events.

    A copy of a stored event is dropped.  If the broker received it before the
    stored one, its position goes to ``path``/earlier: copies differ in nothing else.
    To find stored events, a batch reads their hashes and positions only."""

    def each_batch(batch: DataFrame, epoch: int) -> None:
        spark, position = batch.sparkSession, F.struct("broker_ts", "partition", "offset")
        copies = earliest_copies(batch).persist()
        if epoch:  # what this batch wrote before a restart doesn't count
            held = [_read_epochs(spark, f"{path}/{part}", POSITION_SCHEMA).where(F.col("epoch") < epoch) for part in ("events", "earlier")]
            stored = held[0].unionByName(held[1]).groupBy("value_hash").agg(F.min(position).alias("stored"))
            fresh = copies.join(stored.select("value_hash"), "value_hash", "left_anti")
            earlier = copies.join(stored, "value_hash").where(position < F.col("stored")).select("value_hash", "broker_ts", "partition", "offset")
        else:
            fresh, earlier = copies, copies.select("value_hash", "broker_ts", "partition", "offset").limit(0)
        write_epoch(fresh, f"{path}/events", epoch)
        write_epoch(earlier, f"{path}/earlier", epoch)
        copies.unpersist()

    return (_kept_trades_with_value(records).writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start())


def read_dedup_trades(spark: SparkSession, path: str) -> DataFrame:
    """Each produced trade event once, with the position of its earliest copy."""
    order = F.struct("broker_ts", "partition", "offset")
    earlier = _read_epochs(spark, f"{path}/earlier", POSITION_SCHEMA).groupBy("value_hash").agg(F.min(order).alias("first"))
    place = F.coalesce("first", order)
    return _read_epochs(spark, f"{path}/events", DEDUP_SCHEMA).join(earlier, "value_hash", "left").select(
        place["partition"].alias("partition"), place["offset"].alias("offset"), *DEDUP_COLUMNS)


# Trading bursts (event-time sessions) ----------------------------------------

SESSION_SCHEMA = "stock_name string, start_ms double, end_ms double, trades bigint"


def merge_sessions(intervals: DataFrame, gap_ms: float = SESSION_GAP_MS, keys: tuple = ("stock_name",)) -> DataFrame:
    """Merges ``start_ms, end_ms, trades`` intervals per ``keys`` into
    sessions: intervals sorted by start join the running session while they
    start no more than ``gap_ms`` after its latest end.  Merging is
    associative, so partial sessions (per batch, per time chunk) combine into
    the sessions of all trades."""
    w = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    prev_end = F.max("end_ms").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("start_ms") - prev_end > F.lit(gap_ms)), 1).otherwise(0)
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy(*keys, "_sid").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("trades").alias("trades")
    ).drop("_sid")


def trade_sessions(trades: DataFrame, gap_ms: float = SESSION_GAP_MS, chunk_ms: float = 3_600_000.0) -> DataFrame:
    """Sessions of trades per stock: a new one starts after a gap over ``gap_ms``.

    Sessions are first built inside ``(stock, hour)`` chunks, so a stock with
    a large share of the trades is spread over many tasks, and the chunk
    sessions (far fewer rows) are then merged per stock."""
    points = trades.where(F.col("stock_name").isNotNull() & F.col("transaction_timestamp").isNotNull()).select(
        "stock_name", F.col("transaction_timestamp").alias("start_ms"),
        F.col("transaction_timestamp").alias("end_ms"),
        F.floor(F.col("transaction_timestamp") / F.lit(chunk_ms)).alias("_chunk"),
    )
    # Copies at one instant are one interval.
    points = points.groupBy("stock_name", "_chunk", "start_ms", "end_ms").agg(F.count(F.lit(1)).alias("trades"))
    local = merge_sessions(points, gap_ms, keys=("stock_name", "_chunk")).drop("_chunk")
    return merge_sessions(local, gap_ms)


def start_trade_bursts(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       gap_ms: float = SESSION_GAP_MS) -> StreamingQuery:
    """Appends the sessions of each batch's trades."""
    trades = ingest.trade_events(records, columns=["stock_name", "transaction_timestamp"])
    return _start_epochs(trades, path, checkpoint, trigger, transform=lambda b: trade_sessions(b, gap_ms))


def read_trade_bursts(spark: SparkSession, path: str, gap_ms: float = SESSION_GAP_MS) -> DataFrame:
    """Sessions over all trades so far, merged from the per-batch sessions."""
    return merge_sessions(_read_epochs(spark, path, SESSION_SCHEMA).drop("epoch"), gap_ms)


# Price jump alerts ------------------------------------------------------------

MOVE_SCHEMA = "stock_name string, partition int, offset bigint, transaction_timestamp double, price double"


def _moves(records: DataFrame) -> DataFrame:
    return ingest.trade_events(
        records, keep_position=True, columns=["stock_name", "transaction_timestamp", "price"]
    ).where(
        F.col("stock_name").isNotNull() & F.col("transaction_timestamp").isNotNull()
    ).select("stock_name", "partition", "offset", "transaction_timestamp", "price")


def start_price_moves(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Lands the trades the alert rule reads, one partition per batch."""
    return _start_epochs(_moves(records), path, checkpoint, trigger)


def price_jumps(trades: DataFrame, threshold: float = JUMP_THRESHOLD, chunk_ms: float = 3_600_000.0) -> DataFrame:
    """Trades whose price moved more than ``threshold`` from the previous
    trade of the same stock (order: time, partition, offset).

    The previous trade is found within ``(stock, hour)`` chunks, so a stock
    with a large share of all trades is spread over many tasks; the first
    trade of a chunk takes the last trade of the stock's previous non-empty
    chunk from a small per-chunk summary.
    """
    t = trades.withColumn("_chunk", F.floor(F.col("transaction_timestamp") / F.lit(chunk_ms)))
    order = ["transaction_timestamp", "partition", "offset"]
    in_chunk = Window.partitionBy("stock_name", "_chunk").orderBy(*order)
    chunks = t.groupBy("stock_name", "_chunk").agg(
        F.max_by("price", F.struct(*order)).alias("_last_price")
    )
    prev_chunk = chunks.withColumn(
        "_carry", F.lag("_last_price").over(Window.partitionBy("stock_name").orderBy("_chunk"))
    ).select("stock_name", "_chunk", "_carry")
    with_prev = t.withColumn("prev_price", F.lag("price").over(in_chunk)).withColumn(
        "_first", F.row_number().over(in_chunk) == 1
    ).join(prev_chunk, ["stock_name", "_chunk"], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("prev_price"))
    out = with_prev.withColumn("prev_price", prev).where(F.col("prev_price").isNotNull()).withColumn(
        "change", F.try_divide(F.col("price"), F.col("prev_price")) - F.lit(1.0)
    )
    return out.where(F.abs(F.col("change")) > F.lit(threshold)).select(
        "stock_name", "partition", "offset", "transaction_timestamp", "prev_price", "price", "change"
    )


def read_price_jump_alerts(spark: SparkSession, path: str, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    return price_jumps(_read_epochs(spark, path, MOVE_SCHEMA).drop("epoch"), threshold)


# Lookup answers ---------------------------------------------------------------

def lookup_answers_stream(records: DataFrame, summary: DataFrame) -> DataFrame:
    """Each kept lookup joined to its stock's price summary (stream-static
    join on the exact name; lookups of stocks without a summary give no row)."""
    calls = ingest.call_events(records, keep_position=True, columns=["stock_name", "query_timestamp"]).select(
        "partition", "offset", "stock_name", "query_timestamp"
    )
    return calls.join(summary, "stock_name").select(
        "partition", "offset", "stock_name", "query_timestamp",
        "yearly_return", "mean_price", "min_price", "max_price", "price_stddev",
    )


def start_lookup_answers(records: DataFrame, summary: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Appends answered lookups to a results table (file sink, exactly once)."""
    return (lookup_answers_stream(records, summary).writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or LIVE_TRIGGER)).start())
