"""Publishing serialised events to their topics.

Events are ``topic, value`` rows (value: JSON bytes, no key).  A Kafka target
writes each row to its topic; a folder target writes one sub-folder per topic
(``topic=<name>``) of JSON-lines text, which the file readers replay.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTarget:
    bootstrap_servers: str
    options: dict = field(default_factory=dict)


def publish_events(serialized: DataFrame, target, mode: str = "append") -> None:
    """Writes a batch of serialised events (``topic, value``) to ``target``:
    a :class:`KafkaTarget` or a folder path."""
    if isinstance(target, KafkaTarget):
        (serialized.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target.bootstrap_servers)
         .options(**target.options).save())
        return
    (serialized.select("topic", F.col("value").cast("string").alias("value"))
     .write.mode(mode).partitionBy("topic").text(target))


def publish_event_stream(serialized: DataFrame, target, checkpoint: str, trigger: dict | None = None):
    """Streaming form of :func:`publish_events`; returns the running query."""
    trigger = trigger or {"processingTime": "20 seconds"}
    if isinstance(target, KafkaTarget):
        w = (serialized.select("topic", "value").writeStream.format("kafka")
             .option("kafka.bootstrap.servers", target.bootstrap_servers).options(**target.options))
    else:
        w = (serialized.select("topic", F.col("value").cast("string").alias("value"))
             .writeStream.format("text").partitionBy("topic").option("path", target))
    return w.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_published(spark, folder: str, topic: str) -> DataFrame:
    """Published events of one topic from a folder target, as JSON text."""
    return spark.read.text(f"{folder.rstrip('/')}/topic={topic}").select(F.col("value"))
