"""Minimum-variance portfolio over all stocks.

The fully invested portfolio with the least variance of daily returns has
weights ``w = C^-1 1 / (1' C^-1 1)`` for the covariance ``C``.  Returns are
centred per stock, with a missing day counting as the stock's mean, and the
covariance is shrunk towards its diagonal, ``C = delta * diag(d) + (1 -
delta) * X'X`` (``X``: dates x stocks, ``d``: each stock's sum of squares),
which keeps it invertible and the weights stable.

The number of stocks can be large, so ``C`` (stocks x stocks) is never
formed.  By the Woodbury identity

    C^-1 1 = P 1 - P X' K^-1 X P 1,   P = diag(1 / (delta d)),
    K = I / (1 - delta) + X P X'     (dates x dates)

only ``K`` needs solving, and its size is bounded by the length of the
price history, not by the number of stocks.  ``K`` is summed from partial
Gram matrices, one per partition of stocks (computed with numpy inside the
partition); ``X P 1`` and the final weights are ordinary aggregations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM_SCHEMA = "i int, j int, value double"


def _partial_gram_fn(n_dates: int, delta: float):
    """Per-partition ``sum_s x_s x_s' / (delta d_s)`` as ``(i, j, value)``
    rows; built in a factory so Spark ships it to workers by value."""
    import numpy as np
    import pandas as pd

    def partial(batches):
        k = np.zeros((n_dates, n_dates))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            for i, x, d in zip(pdf["i"], pdf["x"], pdf["d"]):
                v = np.zeros(n_dates)
                v[i] = x
                k += np.outer(v, v) / (delta * d)
        if seen:
            ii, jj = np.nonzero(k)
            yield pd.DataFrame({"i": ii.astype("int32"), "j": jj.astype("int32"), "value": k[ii, jj]})

    return partial


def min_variance_weights(returns: DataFrame, delta: float = 0.1, min_days: int = 20) -> DataFrame:
    """``stock_name, weight, n_days``: minimum-variance weights (summing to 1)
    over stocks with at least ``min_days`` daily returns and non-constant
    returns.  ``returns`` has ``stock_name, date, daily_return``."""
    r = returns.where(F.col("daily_return").isNotNull())
    # Per-stock count, mean and sum of squares as window aggregates: the
    # returns are already partitioned by stock, so no further shuffle.
    per_stock = Window.partitionBy("stock_name")
    centred = r.withColumn("n_days", F.count(F.lit(1)).over(per_stock)).withColumn(
        "x", F.col("daily_return") - F.avg("daily_return").over(per_stock)
    )
    x = centred.withColumn("d", F.sum(F.col("x") * F.col("x")).over(per_stock)).where(
        (F.col("n_days") >= min_days) & (F.col("d") > 0)
    ).select("stock_name", "date", "x", "d", "n_days").cache()
    # Dates of the history, numbered 0..n-1: one value per trading day, so the
    # list is bounded by the history length whatever the number of stocks.
    date_values = sorted(r[0] for r in x.select("date").distinct().collect())
    n_dates = len(date_values)
    if n_dates == 0:
        x.unpersist()
        return x.select("stock_name", F.lit(0.0).alias("weight"), "n_days").limit(0)
    dates = returns.sparkSession.createDataFrame(list(zip(date_values, range(n_dates))), "date bigint, i int")
    # All rows of a stock must sit in one partition for its outer product.
    xi = x.join(dates, "date").select("stock_name", "i", "x", "d", "n_days").repartition("stock_name")

    # One row per stock, so that no stock's returns are split between two batches.
    series = xi.groupBy("stock_name").agg(F.collect_list(F.struct("i", "x")).alias("r"), F.first("d").alias("d"))
    gram = (
        series.select(F.col("r.i").alias("i"), F.col("r.x").alias("x"), "d")
        .mapInPandas(_partial_gram_fn(n_dates, delta), GRAM_SCHEMA)
        .groupBy("i", "j").agg(F.sum("value").alias("value"))
    )
    # The dates x dates system and its right-hand side come back through Arrow.
    k = np.eye(n_dates) / (1.0 - delta)
    g = gram.toArrow()
    np.add.at(k, (g["i"].to_numpy(), g["j"].to_numpy()), g["value"].to_numpy())
    b = np.zeros(n_dates)
    rhs = xi.groupBy("i").agg(F.sum(F.col("x") / (F.lit(delta) * F.col("d"))).alias("b")).toArrow()
    b[rhs["i"].to_numpy()] = rhs["b"].to_numpy()
    z = np.linalg.solve(k, b)
    x.unpersist()

    z_df = xi.sparkSession.createDataFrame([(int(i), float(v)) for i, v in enumerate(z)], "i int, z double")
    y = xi.join(z_df, "i").groupBy("stock_name").agg(
        ((F.lit(1.0) - F.sum(F.col("x") * F.col("z"))) / (F.lit(delta) * F.first("d"))).alias("y"),
        F.first("n_days").alias("n_days"),
    )
    total = y.agg(F.sum("y")).scalar()
    return y.select("stock_name", (F.col("y") / total).alias("weight"), F.col("n_days").cast("long").alias("n_days"))
