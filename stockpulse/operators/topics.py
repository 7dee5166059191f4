"""Inspection of raw topic records: replay, partition backlog and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.json import as_double, as_string, variant_fields
from stockpulse.functions.time import epoch_ms_of
from stockpulse.operators.ingest import select_records
from stockpulse.schemas import CALL_TOPIC, TRADE_TOPIC

EVENT_TIME_KEYS = {CALL_TOPIC: "query_timestamp", TRADE_TOPIC: "transaction_timestamp"}


def replay_records(records: DataFrame, topic: str) -> DataFrame:
    """Every record of a topic decoded to text, with no filtering, parsing
    or deduplication: ``topic, partition, offset, broker_ts, value``."""
    return records.select(
        F.lit(topic).alias("topic"), "partition", "offset", "broker_ts", F.col("value").cast("string").alias("value")
    )


def partition_summary(records: DataFrame, topic: str) -> DataFrame:
    """Per partition: record count, null values, offset and broker-time range."""
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    ).select(F.lit(topic).alias("topic"), "*")


def late_records(records: DataFrame, topic: str, threshold_ms: float = 3_600_000.0) -> DataFrame:
    """Records whose event time lags the broker time by more than
    ``threshold_ms``; only JSON objects with a numeric event time count.

    The value is parsed once; rows are selected through a generator so the
    condition is not pushed below the parse (see ``ingest.select_records``)."""
    key = EVENT_TIME_KEYS[topic]
    doc = F.try_parse_json(F.col("value").cast("string"))
    r = records.select("partition", "offset", "broker_ts", variant_fields(doc, ["stock_name", key]).alias("fields"))
    event_ms = as_double(F.col("fields")[key])
    lag = epoch_ms_of("broker_ts") - event_ms
    row = F.struct(
        F.lit(topic).alias("topic"), F.col("partition"), F.col("offset"),
        as_string(F.col("fields")["stock_name"]).alias("stock_name"),
        event_ms.alias("event_ms"), F.col("broker_ts"), lag.alias("lag_ms"),
    )
    late = F.col("fields").isNotNull() & (lag > F.lit(float(threshold_ms)))
    return r.select(F.inline(F.when(late, F.array(row))))


def quarantine_reason_trend(records: DataFrame, topic: str, kind: str) -> DataFrame:
    """Rejected records of a topic per UTC day of broker time and reason, to
    watch producer breakage over time: ``topic, day, reason, records``."""
    rejected = select_records(records, kind, "rejected", [
        F.col("broker_ts"), lambda reason: reason.alias("reason"),
    ])
    day = F.date_from_unix_date(F.floor(F.unix_micros("broker_ts") / F.lit(86_400_000_000)).cast("int"))
    return rejected.groupBy(day.alias("day"), "reason").agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(topic).alias("topic"), "day", "reason", "records"
    )
