"""Events recovered from records that an ingest rejected.

Only faults whose meaning is beyond doubt are repaired, in this order:

1. strings in single quotes, where ``\\'`` is a quote and double quotes need no escape
2. an object wrapped in an array of its own
3. lookups: an ``event_type`` that is missing or no string, if the stock is named
4. trades: a ``price`` given as text that holds only a number

A repair changes the record's JSON text, which then passes the usual ingest rules.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.json import accept_repeated_keys, as_string, parse_document, variant_fields
from stockpulse.operators.ingest import CALL_KIND, classify_records, event_columns, rejected_records

#: A string in double or single quotes, text between strings, or a quote without its pair.
_TOKEN = r"""(?s)"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[^"']++|."""
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def double_quoted(text: Column) -> Column:
    """JSON text with its single-quoted strings in double quotes."""

    def token(t: Column) -> Column:
        inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), r"(?s)(\\[^'])|\\(')", "$1$2")
        escaped = F.regexp_replace(inner, r'(?s)\G((?:[^"\\]++|\\.)*+)"', r'$1\\"')
        return F.when(t.startswith("'") & (F.length(t) > 1), F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(t)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), token), "")


def _with_key(text: Column, pair: Column) -> Column:
    """A JSON object with one more key at its end, which replaces an earlier one;
    ``pair`` is an object that holds only that key."""
    return F.concat(F.regexp_replace(text, r"\}\s*\z", ","), F.substring(pair, F.lit(2), F.length(pair)))


def repair_records(rejected: DataFrame, kind: str) -> DataFrame:
    """Replaces ``value``, the text of rejected records, by its repaired form."""
    accept_repeated_keys(rejected.sparkSession)
    is_object = lambda text: variant_fields(parse_document(text), ["event_type"]).isNotNull()
    quoted = rejected.withColumn("value", double_quoted(F.col("value")))
    inner = F.regexp_extract("value", r"(?s)^\s*\[(.*)\]\s*\z", 1)
    single = quoted.withColumn("value", F.when(is_object(inner), inner).otherwise(F.col("value")))
    keys = single.withColumn("keys", variant_fields(parse_document(F.col("value")), ["event_type", "stock_name", "price"]))
    text = lambda name: as_string(F.col("keys").getField(name))
    if kind == CALL_KIND:
        named = F.to_json(F.struct(F.concat(F.lit("check_stock_"), text("stock_name")).alias("event_type")))
        fault, pair = text("event_type").isNull() & text("stock_name").isNotNull(), named
    else:
        fault, pair = text("price").rlike(_NUMBER), F.concat(F.lit('{"price":'), text("price"), F.lit("}"))
    return keys.withColumn("value", F.when(fault, _with_key(F.col("value"), pair)).otherwise(F.col("value"))).drop("keys")


def recover_records(records: DataFrame, kind: str) -> DataFrame:
    """Every record that the ingest rejects, with its ``outcome`` after repair:
    ``landed``, ``dropped`` as another kind of event, or ``lost``.

    Also gives ``partition``, ``offset``, the original ``reason`` and ``value``, and the
    stored columns, which are null unless the record landed.
    """
    rejected = rejected_records(records, kind).withColumnsRenamed({"reason": "first_reason"}).withColumn("original", F.col("value"))
    again = classify_records(repair_records(rejected, kind).withColumn("value", F.col("value").cast("binary")), kind)
    outcome = F.when(F.col("keep"), "landed").when(F.col("reason").isNull(), "dropped").otherwise("lost")
    typed = again.select("partition", "offset", F.col("first_reason").alias("reason"), F.col("original").alias("value"), outcome.alias("outcome"), *event_columns(kind))
    kept = [F.when(F.col("outcome") == "landed", F.col(c)).alias(c) for c in typed.columns[5:]]
    return typed.select(*typed.columns[:5], *kept)


def read_recovered(spark: SparkSession, folder: str, schema) -> DataFrame:
    """What earlier runs stored in ``folder``; nothing if there were none."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def store_recovered(recovered: DataFrame, folder: str) -> DataFrame:
    """Appends records that ``folder`` doesn't hold yet, and returns all it holds.

    One write stores everything, by outcome: ``outcome=landed`` is a further folder of
    the event table, and ``outcome=lost`` the quarantine.  A run that stops halfway is
    completed by the next, and no record lands twice.
    """
    spark = recovered.sparkSession
    held = read_recovered(spark, folder, recovered.schema).select("partition", "offset")
    recovered.join(held, ["partition", "offset"], "left_anti").write.mode("append").partitionBy("outcome").parquet(folder)
    return read_recovered(spark, folder, recovered.schema).select(*recovered.columns)
