"""Typed access to fields of a JSON document held as a VARIANT.

A record is parsed once with ``try_parse_json``.  The top-level keys a job
reads are then pulled out in one step as a struct of VARIANT fields
(``fields``), and each field is read with a type check, so that a string
``"12.5"`` or ``true`` is not silently cast to a number and a number is not
read as text.  Keys match exactly and case-sensitively.  An object may repeat a
key, as JSON allows; its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def accept_repeated_keys(spark: SparkSession | None) -> None:
    """Lets the session's JSON parser read objects that repeat a key.  The parser
    takes this from the session when a query is planned."""
    if spark is not None:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def parse_document(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value; null for anything else.

    The parser stops after the first value, so text that follows it would go
    unnoticed.  Inside brackets it makes the array invalid or longer."""
    accept_repeated_keys(SparkSession.getActiveSession())
    values = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    one = F.filter(values, lambda v: F.try_variant_get(v, "$[1]", "variant").isNull())
    return F.try_variant_get(F.get(one, 0), "$[0]", "variant")


def variant_fields(doc: Column, keys: list[str]) -> Column:
    """Struct of the given top-level keys as VARIANT values; null when the
    document is not a JSON object."""
    ddl = ", ".join(f"`{k.replace('`', '``')}`: variant" for k in keys)
    return F.try_variant_get(doc, "$", f"struct<{ddl}>")


def value_type(value: Column) -> Column:
    """Variant type name of a value (``STRING``, ``BIGINT``, ``DECIMAL(5,2)``,
    ``DOUBLE``, ``BOOLEAN``, ``VOID`` for JSON null); null when absent."""
    return F.schema_of_variant(value)


def is_number_type(type_name: Column) -> Column:
    return type_name.isin(*_INTEGRAL, "FLOAT", "DOUBLE") | type_name.startswith("DECIMAL")


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(value_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_double(value: Column) -> Column:
    """The value as double when it is a JSON number, else null."""
    return F.when(is_number_type(value_type(value)), F.try_variant_get(value, "$", "double"))


def as_int(value: Column) -> Column:
    """The value when it is a JSON integer within 32 bits, else null."""
    return F.when(value_type(value).isin(*_INTEGRAL), F.try_variant_get(value, "$", "int"))


def as_long(value: Column) -> Column:
    """The value when it is a JSON integer within 64 bits, else null."""
    return F.when(value_type(value).isin(*_INTEGRAL), F.try_variant_get(value, "$", "bigint"))


def string_field(doc: Column, key: str) -> Column:
    """A top-level key's value when it is a JSON string, else null."""
    return as_string(F.try_variant_get(doc, _path(key), "variant"))


def double_field(doc: Column, key: str) -> Column:
    """A top-level key's value as double when it is a JSON number, else null."""
    return as_double(F.try_variant_get(doc, _path(key), "variant"))


def is_stock_call_event(text: Column) -> Column:
    """True for a JSON object whose ``event_type`` is a string starting with
    ``check_stock``; false otherwise (never null)."""
    event_type = string_field(parse_document(text), "event_type")
    return F.coalesce(event_type.startswith("check_stock"), F.lit(False))


def is_stock_transaction_event(text: Column) -> Column:
    """True for a JSON object whose ``price`` is a non-zero number; false
    otherwise (never null)."""
    return F.coalesce(double_field(parse_document(text), "price") != 0, F.lit(False))
