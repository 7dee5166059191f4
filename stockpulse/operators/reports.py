"""The service's ranking reports over the landed lookup and trade tables.

Every report is one aggregation or projection followed by ``orderBy().limit()``,
which Spark plans as a per-partition top-k and a small merge
(``TakeOrderedAndProject``), so no full sort of the table happens.  Ties are
broken by ``stock_name`` and nulls sort last in both directions.

Purchases are trades whose ``event_type`` contains ``buy`` and sales those
containing ``sell`` (both possible).  By default the per-share price is
``price / quantity``, as the service's reports define it; ``price_basis="unit"``
averages the recorded ``price`` itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.trades import price_per_share, side_predicate

_TOTAL_NAMES = {"buy": "total_quantity_purchased", "sell": "total_quantity_sold"}


def _per_share(price_basis: str):
    if price_basis == "ratio":
        return price_per_share("price", "quantity")
    if price_basis == "unit":
        return F.col("price")
    raise ValueError("price_basis must be 'ratio' or 'unit'")


def side_trades(trades: DataFrame, side: str, match: str = "substring") -> DataFrame:
    """Trades of one side: ``buy`` or ``sell``.

    ``match="substring"`` is the reports' rule; ``match="prefix"`` requires
    the event type to start with ``buy_`` or ``sell_``.
    """
    if match == "substring":
        return trades.where(side_predicate(side))
    if match == "prefix":
        return trades.where(F.col("event_type").startswith(f"{side}_"))
    raise ValueError("match must be 'substring' or 'prefix'")


def purchases(trades: DataFrame) -> DataFrame:
    """Trades whose ``event_type`` contains ``buy``."""
    return side_trades(trades, "buy")


def sales(trades: DataFrame) -> DataFrame:
    """Trades whose ``event_type`` contains ``sell``."""
    return side_trades(trades, "sell")


def call_frequency(calls: DataFrame) -> DataFrame:
    """Lookups per stock name, counting non-null names (the null group is 0)."""
    return calls.groupBy("stock_name").agg(F.count("stock_name").alias("call_frequency"))


def most_checked_stocks(calls: DataFrame, k: int = 1) -> DataFrame:
    """Stocks looked up most often: ``stock_name, call_frequency``.

    ``call_frequency`` counts non-null names, so the null group counts 0.
    """
    return (
        call_frequency(calls)
        .orderBy(F.col("call_frequency").desc_nulls_last(), F.col("stock_name").asc_nulls_last())
        .limit(k)
    )


def side_quantity_report(
    trades: DataFrame,
    side: str,
    ascending: bool,
    k: int = 5,
    price_basis: str = "ratio",
    match: str = "substring",
) -> DataFrame:
    """Total quantity and mean per-share price per stock for one side,
    ranked by total quantity; the null stock name is a group of its own."""
    total = _TOTAL_NAMES[side]
    order = F.col(total).asc_nulls_last() if ascending else F.col(total).desc_nulls_last()
    return (
        side_trades(trades, side, match)
        .groupBy("stock_name")
        .agg(
            F.sum("quantity").alias(total),
            F.avg(_per_share(price_basis)).alias("avg_price_per_stock"),
        )
        .orderBy(order, F.col("stock_name").asc_nulls_last())
        .limit(k)
    )


def most_purchased_stocks(trades: DataFrame, k: int = 5, **kw) -> DataFrame:
    return side_quantity_report(trades, "buy", ascending=False, k=k, **kw)


def least_purchased_stocks(trades: DataFrame, k: int = 5, **kw) -> DataFrame:
    return side_quantity_report(trades, "buy", ascending=True, k=k, **kw)


def most_sold_stocks(trades: DataFrame, k: int = 5, **kw) -> DataFrame:
    return side_quantity_report(trades, "sell", ascending=False, k=k, **kw)


def least_sold_stocks(trades: DataFrame, k: int = 5, **kw) -> DataFrame:
    return side_quantity_report(trades, "sell", ascending=True, k=k, **kw)


def with_price_per_stock(trades: DataFrame) -> DataFrame:
    """Adds ``price_per_stock = price / quantity`` (null for quantity 0 or null)."""
    return trades.withColumn("price_per_stock", price_per_share("price", "quantity"))


def side_price_report(trades: DataFrame, side: str, ascending: bool, k: int = 5, match: str = "substring") -> DataFrame:
    """Individual trades of one side ranked by per-share price.

    A stock can appear several times and equal rows may repeat."""
    p = F.col("price_per_stock")
    order = p.asc_nulls_last() if ascending else p.desc_nulls_last()
    return (
        with_price_per_stock(side_trades(trades, side, match))
        .select("stock_name", "price_per_stock")
        .orderBy(order, F.col("stock_name").asc_nulls_last())
        .limit(k)
    )


def highest_sale_prices(trades: DataFrame, k: int = 5, **kw) -> DataFrame:
    return side_price_report(trades, "sell", ascending=False, k=k, **kw)


def lowest_sale_prices(trades: DataFrame, k: int = 5, **kw) -> DataFrame:
    return side_price_report(trades, "sell", ascending=True, k=k, **kw)


def highest_purchase_prices(trades: DataFrame, k: int = 5, **kw) -> DataFrame:
    return side_price_report(trades, "buy", ascending=False, k=k, **kw)


def lowest_purchase_prices(trades: DataFrame, k: int = 5, **kw) -> DataFrame:
    return side_price_report(trades, "buy", ascending=True, k=k, **kw)
