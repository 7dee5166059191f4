"""The whole service path as streams: request, event, topic, event table.

Three steps follow each other, and each one's output is the next one's input:
the request log becomes events, these are published to one folder per topic, and
the two ingests land them.  Every step keeps its progress in a checkpoint and
writes through Spark's file sink, which skips a batch that it has already
written.  So a stop at any point loses nothing, and starting again with the same
folder repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockpulse.operators import requests
from stockpulse.schemas import REQUEST_SCHEMA
from stockpulse.sources.sinks import publish_event_stream
from stockpulse.sources.topics import PublishedTopic, read_parquet_stream
from stockpulse.streaming import LIVE_TRIGGER
from stockpulse.streaming.ingest import await_all, start_ingest
from stockpulse.streaming.live import KINDS


def start_publishing(spark: SparkSession, request_log: str, history: DataFrame, folder: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publishes the event of every logged request below ``folder``/topics.

    A request logged more than once gives one event, however far apart its copies
    are: their ids stay in the query's state.  Trades are priced from ``history``
    (see ``operators.requests.build_events``)."""
    log = read_parquet_stream(spark, request_log, REQUEST_SCHEMA, max_files_per_trigger)
    routed = requests.route_requests(log.dropDuplicates(["request_id"]))
    events = requests.serialize_events(requests.build_events(routed, history))
    return publish_event_stream(events, f"{folder}/topics", f"{folder}/checkpoints/publish", trigger or LIVE_TRIGGER)


def start_landing(spark: SparkSession, folder: str, trigger: dict | None = None, **batch_size: int) -> list[StreamingQuery]:
    """Lands the published lookups and trades in one event table per topic, below ``folder``."""
    queries = []
    for topic, kind in KINDS.items():
        source = PublishedTopic(f"{folder}/topics", topic)
        run = start_ingest(spark, source, kind, f"{folder}/{topic}", f"{folder}/quarantine/{topic}", f"{folder}/checkpoints/{topic}", trigger or LIVE_TRIGGER, **batch_size)
        queries += [run.events, run.quarantine]
    return queries


def replay_request_log(spark: SparkSession, request_log: str, history: DataFrame, folder: str, trigger: dict) -> None:
    """Sends everything in the request log through all steps, one after the other."""
    await_all([start_publishing(spark, request_log, history, folder, trigger)])
    await_all(start_landing(spark, folder, trigger))
