"""Ingest rules of the two event topics.

Every raw record is either *kept* (parsed into the stored table), *dropped*
silently (another kind of event) or *rejected* into a quarantine with a
reason.  Each value is decoded and parsed once into a VARIANT; all checks and
field reads work on that parsed value, inside the JVM.

Lookup topic (``stock_call``): kept when the value is a JSON object whose
``event_type`` is a string starting with ``check_stock`` (case-sensitive).
Rejections, first that applies: ``null``, ``empty`` (zero length or only
white space), ``malformed`` (not valid JSON: single quotes, truncation),
``not_object``, ``no_event_type`` (missing, null or not a string).

Trade topic (``stock_operation``): kept when the value is a JSON object whose
``price`` is a non-zero number; a missing, null or zero price drops it.
Rejections: ``null``, ``empty``, ``malformed``, ``not_object``, ``bad_price``
(present, not null and not a number, such as ``"12.5"`` or ``true``).

Kept rows read each stored column from its JSON key (header columns from the
HTTP header names); a missing or mistyped field is null and the row stays.  A
``quantity`` that is not an integer within 32 bits is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.json import accept_repeated_keys, as_double, as_int, as_string, is_number_type, parse_document, value_type, variant_fields
from stockpulse.schemas import CALL_COLUMNS, HEADER_KEYS, TRADE_COLUMNS, TRADE_COLUMN_NAMES, CALL_COLUMN_NAMES
from pyspark.sql import types as T

CALL_KIND = "call"
TRADE_KIND = "trade"


def _blank(text):
    return F.coalesce(text.rlike(r"^\s*$"), F.lit(False))


# Top-level keys any ingest rule or stored column reads.
EVENT_KEYS = list(dict.fromkeys(HEADER_KEYS.get(c, c) for c in CALL_COLUMN_NAMES + TRADE_COLUMN_NAMES))


def parse_records(records: DataFrame) -> DataFrame:
    """Adds ``text`` (UTF-8 decoded value), ``doc`` (parsed VARIANT, null
    when the text is not valid JSON) and ``fields`` (the event keys as a
    struct of VARIANT values, null unless the document is an object)."""
    accept_repeated_keys(records.sparkSession)
    text = F.col("value").cast("string")
    return (records.withColumn("text", text).withColumn("doc", parse_document(F.col("text")))
            .withColumn("fields", variant_fields(F.col("doc"), EVENT_KEYS)))


def _key(name: str) -> Column:
    return F.col("fields").getField(HEADER_KEYS.get(name, name))


def _base_reason(text, doc):
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(_blank(text), F.lit("empty"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(F.col("fields").isNull(), F.lit("not_object"))
    )


def _call_rule(text, doc):
    """(reason, keep) of a lookup record."""
    event_type = as_string(_key("event_type"))
    reason = _base_reason(text, doc).when(event_type.isNull(), F.lit("no_event_type"))
    keep = reason.isNull() & F.coalesce(event_type.startswith("check_stock"), F.lit(False))
    return reason, keep


def _trade_rule(text, doc):
    """(reason, keep) of a trade record."""
    price_type = value_type(_key("price"))
    bad_price = price_type.isNotNull() & (price_type != "VOID") & ~is_number_type(price_type)
    reason = _base_reason(text, doc).when(bad_price, F.lit("bad_price"))
    keep = reason.isNull() & F.coalesce(as_double(_key("price")) != 0, F.lit(False))
    return reason, keep


def _rule(kind: str):
    return _call_rule if kind == CALL_KIND else _trade_rule


def classify_records(records: DataFrame, kind: str) -> DataFrame:
    """Adds ``text``, ``doc``, ``reason`` (null unless rejected) and ``keep``
    to every record, for inspection."""
    p = parse_records(records)
    reason, keep = _rule(kind)(F.col("text"), F.col("doc"))
    return p.withColumn("reason", reason).withColumn("keep", keep)


def classify_call_records(records: DataFrame) -> DataFrame:
    """Adds ``reason`` (null unless rejected) and ``keep`` to lookup records."""
    return classify_records(records, CALL_KIND)


def classify_trade_records(records: DataFrame) -> DataFrame:
    """Adds ``reason`` (null unless rejected) and ``keep`` to trade records."""
    return classify_records(records, TRADE_KIND)


def select_records(records: DataFrame, kind: str, which: str, columns) -> DataFrame:
    """The ``kept`` or ``rejected`` records of a topic as ``columns``, which
    may use ``text``, ``doc``, ``reason`` and the record's own columns.

    Each record yields its row or nothing through a generator
    (``inline(when(condition, array(row)))``).  A plain filter on the rule
    would be pushed below the parse and parse the value again for every
    reference to the document; a generator keeps it to one parse per record.
    """
    p = parse_records(records)
    reason, keep = _rule(kind)(F.col("text"), F.col("doc"))
    condition = keep if which == "kept" else reason.isNotNull()
    cols = [c(reason) if callable(c) else c for c in columns]
    return p.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def _typed(name: str, dtype):
    value = _key(name)
    if isinstance(dtype, T.StringType):
        return as_string(value).alias(name)
    if isinstance(dtype, T.IntegerType):
        return as_int(value).alias(name)
    if isinstance(dtype, T.DoubleType):
        return as_double(value).alias(name)
    raise TypeError(dtype)


def event_columns(kind: str, names: list[str] | None = None) -> list:
    """Typed stored columns read from the parsed record's ``fields`` (all of
    them in stored order, or only ``names``)."""
    cols = CALL_COLUMNS if kind == CALL_KIND else TRADE_COLUMNS
    return [_typed(n, t) for n, t in cols if names is None or n in names]


def call_events(records: DataFrame, keep_position: bool = False, keep_value: bool = False,
                columns: list[str] | None = None) -> DataFrame:
    """Kept lookup records as stored lookup events (stored column order).

    ``keep_position`` also keeps ``partition``, ``offset`` and ``broker_ts``;
    ``keep_value`` the raw ``value``; ``columns`` reads only those stored
    columns (the generator is opaque to column pruning, so a job that needs
    few fields should name them)."""
    extra = (["partition", "offset", "broker_ts"] if keep_position else []) + (["value"] if keep_value else [])
    return select_records(records, CALL_KIND, "kept", [F.col(c) for c in extra] + event_columns(CALL_KIND, columns))


def trade_events(records: DataFrame, keep_position: bool = False, keep_value: bool = False,
                 columns: list[str] | None = None) -> DataFrame:
    """Kept trade records as stored trade events (stored column order); the
    options are those of :func:`call_events`."""
    extra = (["partition", "offset", "broker_ts"] if keep_position else []) + (["value"] if keep_value else [])
    return select_records(records, TRADE_KIND, "kept", [F.col(c) for c in extra] + event_columns(TRADE_KIND, columns))


def rejected_records(records: DataFrame, kind: str) -> DataFrame:
    """Quarantine rows: ``partition, offset, value, reason``."""
    return select_records(records, kind, "rejected", [
        F.col("partition"), F.col("offset"), F.col("text").alias("value"), lambda reason: reason.alias("reason"),
    ])


def filter_call_events(records: DataFrame) -> DataFrame:
    """The raw lookup records the lookup ingest keeps (columns unchanged)."""
    return select_records(records, CALL_KIND, "kept", [F.col(c) for c in records.columns])


def filter_trade_events(records: DataFrame) -> DataFrame:
    """The raw trade records the trade ingest keeps (columns unchanged)."""
    return select_records(records, TRADE_KIND, "kept", [F.col(c) for c in records.columns])


def parse_call_events(records: DataFrame) -> DataFrame:
    """Kept lookup records read with the fixed lookup schema."""
    return call_events(records)


def parse_trade_events(records: DataFrame) -> DataFrame:
    """Kept trade records read with the fixed trade schema."""
    return trade_events(records)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Renames header-style event columns (``Accept``, ``Content-Length``,
    ``User-Agent`` ...) to the stored snake_case names."""
    return df.withColumnsRenamed({key: col for col, key in HEADER_KEYS.items() if key in df.columns})
