"""Topic records as batch or streaming DataFrames.

A topic is either a Kafka topic or a Parquet dataset of records already
dumped from one (``partition, offset, broker_ts, value``).  Both readers give
the same columns, so every ingest rule runs unchanged on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.schemas import RECORD_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic: bootstrap servers, topic name and extra source options."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)

    def reader_options(self, streaming: bool) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        if not streaming:
            opts["endingOffsets"] = "latest"
        opts.update(self.options)
        return opts


@dataclass(frozen=True)
class PublishedTopic:
    """One topic of a folder that events are published to (see ``sources.sinks``).

    Its records have no partition, offset or broker time.  Reading goes through
    the publisher's commit log, so events of an unfinished batch don't count."""

    folder: str
    topic: str

    def records(self, reader) -> DataFrame:
        lines = reader.format("text").schema("value string, topic string").load(self.folder)
        none = lambda dtype: F.lit(None).cast(dtype)
        return lines.where(F.col("topic") == self.topic).select(
            none("int").alias("partition"), none("long").alias("offset"), none("timestamp").alias("broker_ts"), F.col("value").cast("binary").alias("value"))


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
    )


def _split_file_path(spark: SparkSession, path: str, schema):
    """(folder, file name) for a dataset that is a single file, else (path, None).

    A file stream source watches a folder; a single file is read by watching
    its folder with a file-name filter.  Spark itself lists the files, so this
    works for every storage that it can read, and for files without records.
    """
    path = path.rstrip("/")
    folder, _, name = path.rpartition("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if files and unquote(files[0]).split("/")[-2:] == path.split("/")[-2:]:
        return folder, name
    return path, None


def read_topic(spark: SparkSession, source) -> DataFrame:
    """Bounded read of a whole topic from its first record."""
    if isinstance(source, KafkaTopic):
        df = spark.read.format("kafka").options(**source.reader_options(streaming=False)).load()
        return _kafka_records(df)
    if isinstance(source, PublishedTopic):
        return source.records(spark.read)
    return spark.read.schema(RECORD_SCHEMA).parquet(source)


def read_parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file, or a growing folder of them, as a stream from its first row."""
    folder, name = _split_file_path(spark, path, schema)
    reader = spark.readStream.schema(schema).format("parquet")
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_topic_stream(spark: SparkSession, source, max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a topic from its earliest record.

    ``max_offsets_per_trigger`` (Kafka) and ``max_files_per_trigger`` (record
    folders) cap the size of a micro-batch, so a backlog is worked off in
    bounded batches instead of one huge first batch."""
    if isinstance(source, KafkaTopic):
        opts = source.reader_options(streaming=True)
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return _kafka_records(spark.readStream.format("kafka").options(**opts).load())
    if isinstance(source, PublishedTopic):
        reader = spark.readStream
        return source.records(reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader)
    return read_parquet_stream(spark, source, RECORD_SCHEMA, max_files_per_trigger)


def decode_records(records: DataFrame) -> DataFrame:
    """Adds ``text``: the record value decoded as UTF-8 (null stays null)."""
    return records.withColumn("text", F.col("value").cast("string"))
