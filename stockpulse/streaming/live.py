"""Both topic ingests as one job that accounts for every record.

Per topic, kept events go to the event table, rejected records to a quarantine,
and a third query counts what became of the records of each partition.  All six
queries share one fate: when one fails, the others stop and the job ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpulse.operators import ingest
from stockpulse.schemas import CALL_TOPIC, TRADE_TOPIC
from stockpulse.sources import catalog
from stockpulse.sources.topics import read_topic_stream
from stockpulse.streaming import LIVE_TRIGGER
from stockpulse.streaming.aggregates import write_epoch
from stockpulse.streaming.ingest import start_ingest

KINDS = {CALL_TOPIC: ingest.CALL_KIND, TRADE_TOPIC: ingest.TRADE_KIND}
ACCOUNT_SCHEMA = "partition int, records bigint, landed bigint, rejected bigint, next_offset bigint, topic string, epoch bigint"


def account(records: DataFrame, kind: str) -> DataFrame:
    """What becomes of the records of each partition, and the offset after the last."""
    return ingest.classify_records(records, kind).groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("keep").alias("landed"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"), (F.max("offset") + 1).alias("next_offset"),
    )


def start_live_ingest(spark: SparkSession, sources: dict, folder: str, trigger: dict | None = None, **batch_size: int) -> list[StreamingQuery]:
    """Starts all queries for ``sources``: topic name -> Kafka topic or path of records.

    Below ``folder`` each topic has its event table ``<topic>``, and ``quarantine``,
    ``accounts`` and ``checkpoints`` hold the rest.  Starting again with the same
    folder goes on where the last run stopped.
    """
    trigger, queries = trigger or LIVE_TRIGGER, []
    for topic, source in sources.items():
        kind, progress = KINDS[topic], f"{folder}/checkpoints/{topic}"
        run = start_ingest(spark, source, kind, f"{folder}/{topic}", f"{folder}/quarantine/{topic}", progress, trigger, **batch_size)

        def count_batch(batch: DataFrame, epoch: int, kind: str = kind, path: str = f"{folder}/accounts/topic={topic}") -> None:
            write_epoch(account(batch, kind), path, epoch)

        records = read_topic_stream(spark, source, **batch_size)
        counts = records.writeStream.foreachBatch(count_batch).option("checkpointLocation", f"{progress}/accounts").trigger(**trigger).start()
        queries += [run.events, run.quarantine, counts]
    return queries


def register_tables(spark: SparkSession, folder: str) -> None:
    """Registers the event table of every topic below ``folder``, landed rows or not.
    Once registered, a table only needs a refresh to show what has landed since."""
    for topic, kind in KINDS.items():
        catalog.register_event_table(spark, topic, f"{folder}/{topic}", kind)


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each topic and partition so far: landed, rejected or dropped."""
    counts = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{folder}/accounts")
    total = counts.groupBy("topic", "partition").agg(
        *[F.sum(c).alias(c) for c in ("records", "landed", "rejected")], F.max("next_offset").alias("next_offset"))
    return total.select("topic", "partition", "records", "landed", "rejected", (F.col("records") - F.col("landed") - F.col("rejected")).alias("dropped"), "next_offset")
