"""Trade-side predicates and per-share price.

A trade is a purchase when its ``event_type`` contains ``buy`` and a sale when
it contains ``sell``.  The test is a case-sensitive substring test, so
``sell_buyq`` is both; a null ``event_type`` is neither.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_buy(event_type="event_type") -> Column:
    """True when the event type contains ``buy``.

    Null for a null event type, which filters, ``when`` and ``count_if`` all
    treat as not true.  Kept as a bare ``contains`` so that filters reach the
    Parquet scan as ``StringContains``."""
    return _col(event_type).contains("buy")


def is_sell(event_type="event_type") -> Column:
    """True when the event type contains ``sell`` (null for a null type)."""
    return _col(event_type).contains("sell")


def side_predicate(side: str, event_type="event_type") -> Column:
    if side == "buy":
        return is_buy(event_type)
    if side == "sell":
        return is_sell(event_type)
    raise ValueError(f"side must be 'buy' or 'sell', not {side!r}")


def price_per_share(price="price", quantity="quantity") -> Column:
    """``price / quantity``; null when the quantity is null or zero."""
    return F.try_divide(_col(price), _col(quantity))
