"""Pairwise correlation of daily returns between all stocks.

The output has one row per pair of stocks, so the work is quadratic in the
number of stocks by nature.  It is organised as a blocked matrix product:
stocks are numbered in name order and cut into blocks of ``block_size``; each
task receives the return series of two blocks (a *tile*) and computes, for
all pairs in the tile at once, the pairwise-complete sums

    n = M'M,  Sa = X'M,  Sb = M'X,  Saa = (X*X)'M,  Sbb = M'(X*X),  Sab = X'X

over the dates (``M`` marks present returns, ``X`` holds them, zero where
absent).  A tile holds at most ``2 * block_size`` series of one history each,
so task size is bounded whatever the number of stocks, and no row is ever
emitted per pair and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "stock_a string, stock_b string, n_days bigint, correlation double"
MIN_DAYS = 20
ZERO_VARIANCE = 1e-9


def _tile_pairs_fn(min_days: int, zero_variance: float):
    """Builds the per-tile function.  It is created inside this factory so
    that Spark ships it to the Python workers by value (workers need numpy
    and pandas, not this package)."""
    import numpy as np
    import pandas as pd

    ZERO_VARIANCE = zero_variance

    def _tile_pairs(pdf: pd.DataFrame, min_days: int) -> pd.DataFrame:
        wide = pdf.pivot_table(index="date", columns="stock_name", values="x", aggfunc="first")
        names = np.array(wide.columns, dtype=object)
        block = pdf.drop_duplicates("stock_name").set_index("stock_name")["block"].reindex(names).to_numpy()
        values = wide.to_numpy(dtype=float)
        mask = ~np.isnan(values)
        # Shift each series by one of its own values: correlation is unchanged and
        # the sums below lose less precision.
        first = np.nanmax(np.where(mask, values, -np.inf), axis=0)
        x = np.where(mask, values - first, 0.0)
        m = mask.astype(float)
        xx = x * x
        n = m.T @ m
        sa = x.T @ m
        sb = sa.T
        saa = xx.T @ m
        sbb = saa.T
        sab = x.T @ x
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sab - sa * sb / n
            va = saa - sa * sa / n
            vb = sbb - sb * sb / n
            corr = cov / np.sqrt(va * vb)
        flat_a = va <= ZERO_VARIANCE * np.maximum(saa, np.finfo(float).tiny)
        flat_b = vb <= ZERO_VARIANCE * np.maximum(sbb, np.finfo(float).tiny)
        corr = np.where(flat_a | flat_b, np.nan, np.clip(corr, -1.0, 1.0))
        lo, hi = pdf["tile_lo"].iat[0], pdf["tile_hi"].iat[0]
        ia, ib = np.nonzero(n >= min_days)
        keep = (ia != ib) & (block[ia] == lo) & (block[ib] == hi) & (names[ia] < names[ib])
        ia, ib = ia[keep], ib[keep]
        return pd.DataFrame({
            "stock_a": names[ia].astype(str),
            "stock_b": names[ib].astype(str),
            "n_days": n[ia, ib].astype("int64"),
            "correlation": corr[ia, ib],
        })

    return lambda pdf: _tile_pairs(pdf, min_days)


def return_correlations(returns: DataFrame, min_days: int = MIN_DAYS, block_size: int = 256) -> DataFrame:
    """Pearson correlation of the daily returns of every pair of stocks
    ``stock_a < stock_b`` over the dates both have a return; pairs with fewer
    than ``min_days`` common dates are left out; null when either series is
    constant over the common dates.

    ``returns`` has ``stock_name, date, daily_return``.
    """
    r = returns.where(F.col("daily_return").isNotNull()).select("stock_name", "date", F.col("daily_return").alias("x"))
    # Number the stocks in name order; the window runs over one row per stock.
    stocks = r.select("stock_name").distinct()
    numbered = stocks.withColumn("_i", F.row_number().over(Window.orderBy("stock_name")) - 1).withColumn(
        "block", F.floor(F.col("_i") / block_size)
    ).withColumn("_blocks", F.max("block").over(Window.partitionBy()) + 1)
    # Each block's series go to every tile that pairs the block with another.
    tiles = numbered.select(
        "stock_name", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("other")
    ).select(
        "stock_name", "block",
        F.least("block", "other").alias("tile_lo"), F.greatest("block", "other").alias("tile_hi"),
    )
    # The numbering window leaves the small stock table in one partition;
    # spread the tiles over tasks explicitly before the per-tile work.
    tiled = r.join(tiles, "stock_name").repartition("tile_lo", "tile_hi")
    return tiled.groupBy("tile_lo", "tile_hi").applyInPandas(_tile_pairs_fn(min_days, ZERO_VARIANCE), OUTPUT_SCHEMA)
