"""Trading and lookup activity per stock, day and side.

All rows count, duplicates included, and stock names compare exactly.  A row
that is both a purchase and a sale counts on both sides.  Per-side figures are
computed as conditional aggregates in one grouped pass (partial aggregation
happens before the shuffle, so a hot stock costs no more than any other) and
only then unpivoted into one row per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.time import utc_day
from stockpulse.functions.trades import is_buy, is_sell

_SIDES = ("buy", "sell")


def _side_flags(trades: DataFrame) -> DataFrame:
    return trades.withColumn("_buy", is_buy()).withColumn("_sell", is_sell())


def _unpivot_sides(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Turns ``buy_<m>``/``sell_<m>`` columns into one row per side."""
    per_side = [
        F.struct(F.lit(side).alias("side"), *[F.col(f"{side}_{m}").alias(m) for m in metrics])
        for side in _SIDES
    ]
    return df.select(*keys, F.inline(F.array(*per_side)))


def daily_trade_activity(trades: DataFrame) -> DataFrame:
    """Trades, quantity and amount per stock, UTC day and side."""
    t = (
        _side_flags(trades)
        .where(F.col("transaction_timestamp").isNotNull() & (F.col("_buy") | F.col("_sell")))
        .withColumn("day", utc_day("transaction_timestamp"))
    )
    aggs = []
    for side in _SIDES:
        flag = F.col(f"_{side}")
        aggs += [
            F.count_if(flag).alias(f"{side}_trades"),
            F.sum(F.when(flag, F.col("quantity"))).alias(f"{side}_quantity"),
            F.sum(F.when(flag, F.col("transaction_amount"))).alias(f"{side}_amount"),
        ]
    g = t.groupBy("stock_name", "day").agg(*aggs)
    return _unpivot_sides(g, ["stock_name", "day"], ["trades", "quantity", "amount"]).where(F.col("trades") > 0)


def net_trade_flow(trades: DataFrame) -> DataFrame:
    """Shares bought, sold and net per stock over the whole log."""
    t = _side_flags(trades).where(F.col("_buy") | F.col("_sell"))
    return (
        t.groupBy("stock_name")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_buy"), F.col("quantity"))), F.lit(0)).cast("long").alias("bought"),
            F.coalesce(F.sum(F.when(F.col("_sell"), F.col("quantity"))), F.lit(0)).cast("long").alias("sold"),
        )
        .withColumn("net", F.col("bought") - F.col("sold"))
    )


def lookup_trade_conversion(calls: DataFrame, trades: DataFrame) -> DataFrame:
    """Lookups, buys and sells per stock, and trades per lookup.

    Both sides are aggregated to one row per stock before the join, so the
    join moves at most one row per stock and side."""
    lookups = calls.where(F.col("stock_name").isNotNull()).groupBy("stock_name").agg(F.count(F.lit(1)).alias("lookups"))
    t = _side_flags(trades).where(F.col("stock_name").isNotNull())
    sides = t.groupBy("stock_name").agg(
        F.count_if(F.col("_buy")).alias("buys"), F.count_if(F.col("_sell")).alias("sells")
    )
    joined = lookups.join(sides, "stock_name", "full_outer")
    return joined.select(
        "stock_name",
        F.coalesce("lookups", F.lit(0)).cast("long").alias("lookups"),
        F.coalesce("buys", F.lit(0)).cast("long").alias("buys"),
        F.coalesce("sells", F.lit(0)).cast("long").alias("sells"),
    ).withColumn(
        "trades_per_lookup",
        F.when(F.col("lookups") > 0, (F.col("buys") + F.col("sells")) / F.col("lookups")),
    )


def daily_lookup_counts(calls: DataFrame) -> DataFrame:
    """Lookups per stock and UTC day."""
    return (
        calls.where(F.col("query_timestamp").isNotNull() & F.col("stock_name").isNotNull())
        .groupBy("stock_name", utc_day("query_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("lookups"))
    )


def top_traded_stocks_per_day(trades: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` stocks with most shares traded on each UTC day.

    The ranking window runs over the per-day, per-stock aggregate, which has
    one row per stock and day whatever the number of trades."""
    t = _side_flags(trades).where(
        (F.col("_buy") | F.col("_sell"))
        & F.col("stock_name").isNotNull()
        & F.col("transaction_timestamp").isNotNull()
    )
    per_day = t.groupBy(utc_day("transaction_timestamp").alias("day"), "stock_name").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")
    )
    w = Window.partitionBy("day").orderBy(F.col("quantity").desc(), F.col("stock_name").asc())
    return (
        per_day.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "stock_name", "quantity")
    )


def trade_value_leaders(trades: DataFrame) -> DataFrame:
    """Trades and total traded amount per stock, with a dense rank by amount.

    Names are free text, so their number has no bound.  They are ranked within
    bands of similar amounts, and each band starts after the ranks of the bands
    above it; only the list of bands is ordered in one task."""
    per_stock = trades.groupBy("stock_name").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount"),
    )
    amount = F.col("total_amount")
    band = F.when(F.isnan(amount), F.lit(float("inf"))).otherwise(F.signum(amount) * F.ceil(F.log2(F.abs(amount) + 1) * 64))
    in_band = Window.partitionBy("_band").orderBy(amount.desc())
    ranked = per_stock.withColumn("_band", band).withColumn("_rank", F.dense_rank().over(in_band))
    above = Window.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = ranked.groupBy("_band").agg(F.max("_rank").alias("_ranks")).select(
        "_band", F.coalesce(F.sum("_ranks").over(above), F.lit(0)).alias("_above")
    )
    return ranked.join(bands, "_band").select(
        "stock_name", "trades", "total_amount", (F.col("_above") + F.col("_rank")).cast("int").alias("value_rank")
    )


def trade_size_bucket(quantity="quantity"):
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (
        F.when(q.isNull(), "null")
        .when(q <= 0, "<=0")
        .when(q <= 10, "1-10")
        .when(q <= 50, "11-50")
        .when(q <= 1000, "51-1000")
        .otherwise(">1000")
    )


def trade_size_buckets(trades: DataFrame) -> DataFrame:
    """Trades per side and quantity bucket."""
    g = (
        _side_flags(trades)
        .groupBy(trade_size_bucket().alias("bucket"))
        .agg(F.count_if(F.col("_buy")).alias("buy_trades"), F.count_if(F.col("_sell")).alias("sell_trades"))
    )
    return _unpivot_sides(g, ["bucket"], ["trades"]).where(F.col("trades") > 0).select("side", "bucket", "trades")


def side_totals_unit_price(trades: DataFrame) -> DataFrame:
    """Per stock and side: trades, total quantity and mean recorded unit price."""
    t = _side_flags(trades).where(F.col("_buy") | F.col("_sell"))
    aggs = []
    for side in _SIDES:
        flag = F.col(f"_{side}")
        aggs += [
            F.count_if(flag).alias(f"{side}_trades"),
            F.sum(F.when(flag, F.col("quantity"))).alias(f"{side}_total_quantity"),
            F.avg(F.when(flag, F.col("price"))).alias(f"{side}_avg_unit_price"),
        ]
    g = t.groupBy("stock_name").agg(*aggs)
    return (
        _unpivot_sides(g, ["stock_name"], ["trades", "total_quantity", "avg_unit_price"])
        .where(F.col("trades") > 0)
        .select("stock_name", "side", "trades", "total_quantity", "avg_unit_price")
    )


def buy_sell_price_spread(trades: DataFrame) -> DataFrame:
    """Mean sale price minus mean purchase price per stock and UTC day."""
    t = _side_flags(trades).where(
        (F.col("_buy") | F.col("_sell"))
        & F.col("stock_name").isNotNull()
        & F.col("transaction_timestamp").isNotNull()
    )
    return (
        t.groupBy("stock_name", utc_day("transaction_timestamp").alias("day"))
        .agg(
            F.avg(F.when(F.col("_buy"), F.col("price"))).alias("avg_buy_price"),
            F.avg(F.when(F.col("_sell"), F.col("price"))).alias("avg_sell_price"),
        )
        .withColumn("spread", F.col("avg_sell_price") - F.col("avg_buy_price"))
    )


def net_position(trades: DataFrame) -> DataFrame:
    """Net shares bought minus sold per non-null stock name."""
    t = _side_flags(trades).where((F.col("_buy") | F.col("_sell")) & F.col("stock_name").isNotNull())
    return t.groupBy("stock_name").agg(
        (
            F.coalesce(F.sum(F.when(F.col("_buy"), F.col("quantity"))), F.lit(0))
            - F.coalesce(F.sum(F.when(F.col("_sell"), F.col("quantity"))), F.lit(0))
        ).cast("long").alias("net_quantity")
    )


def weekly_trade_trend(trades: DataFrame) -> DataFrame:
    """Shares bought and sold per stock and week (weeks start on Monday, UTC)
    and their change from the stock's previous week with trades.

    Columns: ``stock_name, week, bought, sold, bought_change, sold_change``;
    the changes are null for a stock's first week.  The window runs over the
    weekly aggregate (one row per stock and week)."""
    t = _side_flags(trades).where(
        (F.col("_buy") | F.col("_sell")) & F.col("stock_name").isNotNull() & F.col("transaction_timestamp").isNotNull()
    )
    weekly = t.groupBy("stock_name", F.date_trunc("week", utc_day("transaction_timestamp")).cast("date").alias("week")).agg(
        F.coalesce(F.sum(F.when(F.col("_buy"), F.col("quantity"))), F.lit(0)).cast("long").alias("bought"),
        F.coalesce(F.sum(F.when(F.col("_sell"), F.col("quantity"))), F.lit(0)).cast("long").alias("sold"),
    )
    w = Window.partitionBy("stock_name").orderBy("week")
    return weekly.withColumn("bought_change", F.col("bought") - F.lag("bought").over(w)).withColumn(
        "sold_change", F.col("sold") - F.lag("sold").over(w)
    )


def lookup_to_trade_latency(calls: DataFrame, trades: DataFrame, within_ms: float = 3_600_000.0,
                            chunk_ms: float = 3_600_000.0) -> DataFrame:
    """How soon lookups turn into trades, per stock.

    For each lookup (non-null stock and time) the next trade is the earliest
    purchase or sale of the same stock by the same client software
    (``user_agent``, null being its own value) at or after the lookup time.
    Per stock: ``lookups``, ``followed_within`` (next trade within
    ``within_ms``), ``share_within`` and ``avg_latency_ms`` over those.

    Lookups and trades are merged into one time-ordered stream per (stock,
    client) and cut into ``chunk_ms`` chunks, so a hot stock is spread over
    many tasks and no lookup is ever paired with every trade: the next trade
    inside a chunk comes from a forward window, and for lookups with none the
    first trade of the next chunk that has one comes from a small per-chunk
    summary.
    """
    keys = ["stock_name", "user_agent"]
    looks = calls.where(F.col("stock_name").isNotNull() & F.col("query_timestamp").isNotNull()).select(
        *keys, F.col("query_timestamp").alias("ts"), F.lit(0).alias("kind")
    )
    done = _side_flags(trades).where(
        (F.col("_buy") | F.col("_sell")) & F.col("stock_name").isNotNull() & F.col("transaction_timestamp").isNotNull()
    ).select(*keys, F.col("transaction_timestamp").alias("ts"), F.lit(1).alias("kind"))
    ev = looks.unionByName(done).withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ms)))
    trade_ts = F.when(F.col("kind") == 1, F.col("ts"))
    # At equal times the trade sorts after the lookup, so it counts as next.
    # Newest first: a frame that starts at the first row is carried along, one
    # that ends at the last row would be computed anew for every row.
    ahead = Window.partitionBy(*keys, "_chunk").orderBy(F.desc("ts"), F.desc("kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_chunk = ev.withColumn("_next", F.min(trade_ts).over(ahead)).where(F.col("kind") == 0)
    chunks = ev.groupBy(*keys, "_chunk").agg(F.min(trade_ts).alias("_first_trade"))
    later = Window.partitionBy(*keys).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.withColumn("_carry", F.min("_first_trade").over(later)).select(
        *[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_chunk").alias("_c_chunk"), "_carry"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys] + [F.col("_chunk") == F.col("_c_chunk")]
    latency = in_chunk.join(carry, cond, "left").withColumn(
        "latency_ms", F.coalesce("_next", "_carry") - F.col("ts")
    )
    within = F.col("latency_ms") <= F.lit(within_ms)
    return latency.groupBy("stock_name").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_if(within).alias("followed_within"),
        F.avg(F.when(within, F.col("latency_ms"))).alias("avg_latency_ms"),
    ).withColumn("share_within", F.col("followed_within") / F.col("lookups")).select(
        "stock_name", "lookups", "followed_within", "share_within", "avg_latency_ms"
    )
