"""Column expressions shared by the operators; all run inside the JVM."""

from stockpulse.functions.json import (
    as_double,
    as_int,
    as_string,
    is_stock_call_event,
    is_stock_transaction_event,
    variant_fields,
)
from stockpulse.functions.time import (
    epoch_ms_of,
    format_day_first,
    utc_day,
    utc_hour_start,
    utc_month,
)
from stockpulse.functions.trades import is_buy, is_sell, price_per_share

__all__ = [
    "as_double",
    "as_int",
    "as_string",
    "is_stock_call_event",
    "is_stock_transaction_event",
    "variant_fields",
    "epoch_ms_of",
    "format_day_first",
    "utc_day",
    "utc_hour_start",
    "utc_month",
    "is_buy",
    "is_sell",
    "price_per_share",
]
