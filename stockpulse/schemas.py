"""Stored schemas of the landed event tables and of the raw topic records.

The column order is the stored order of the lookup and trade tables.  Event
JSON uses HTTP header names as keys (``Host``, ``User-Agent`` ...); the stored
tables use snake_case names.  ``*_JSON_KEYS`` maps each stored column to the
JSON key it is read from.
"""

from pyspark.sql import types as T

# Stored lookup-event columns, in stored order, with their types.
CALL_COLUMNS = [
    ("accept", T.StringType()),
    ("content_length", T.StringType()),
    ("content_type", T.StringType()),
    ("host", T.StringType()),
    ("user_agent", T.StringType()),
    ("stock_name", T.StringType()),
    ("event_type", T.StringType()),
    ("query_timestamp", T.DoubleType()),
]

# Stored trade-event columns, in stored order, with their types.
TRADE_COLUMNS = [
    ("accept", T.StringType()),
    ("content_length", T.StringType()),
    ("content_type", T.StringType()),
    ("host", T.StringType()),
    ("user_agent", T.StringType()),
    ("stock_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", T.DoubleType()),
    ("event_type", T.StringType()),
    ("transaction_amount", T.DoubleType()),
    ("transaction_timestamp", T.DoubleType()),
]

# JSON key of each stored column: request headers keep their HTTP spelling.
HEADER_KEYS = {
    "accept": "Accept",
    "content_length": "Content-Length",
    "content_type": "Content-Type",
    "host": "Host",
    "user_agent": "User-Agent",
}

CALL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CALL_COLUMNS])
TRADE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRADE_COLUMNS])

CALL_COLUMN_NAMES = [n for n, _ in CALL_COLUMNS]
TRADE_COLUMN_NAMES = [n for n, _ in TRADE_COLUMNS]

# Raw record of a topic, as a Kafka source delivers it (broker time renamed).
RECORD_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("broker_ts", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Logged HTTP request of the service.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("request_ms", T.DoubleType(), True),
    T.StructField("method", T.StringType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType()), True),
])

# The part of a saved quote-service response that the jobs read.  Entries are
# newest first; keys that are missing or not numbers parse as null.
QUOTE_BODY_SCHEMA = T.StructType([
    T.StructField("prices", T.ArrayType(T.StructType([
        T.StructField("date", T.LongType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("adjclose", T.DoubleType(), True),
    ])), True),
])

# Topic names used by the service.
DEFAULT_TOPIC = "default_call"
CALL_TOPIC = "stock_call"
TRADE_TOPIC = "stock_operation"
