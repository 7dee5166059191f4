"""Grouping stocks with similar return and relative volatility.

Each stock is a point ``(x, y)``: its summary return and coefficient of
variation (``price_stddev / mean_price``), both standardised over the stocks.
Spark ML's k-means gives the starting centres; Lloyd iterations then run as
DataFrame aggregations until no centre moves, so the result is a k-means
fixed point: every cluster is non-empty, each centre is the mean of its
members and every stock is at least as close to its own centre as to any
other.  Only the ``k`` centres travel to the driver between iterations.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 1000
TOLERANCE = 1e-12


def cluster_features(summary: DataFrame) -> DataFrame:
    """``stock_name, x, y`` with standardised return and relative volatility."""
    s = summary.where(
        F.col("yearly_return").isNotNull() & F.col("price_stddev").isNotNull()
        & F.col("mean_price").isNotNull() & (F.col("mean_price") != 0)
    ).select("stock_name", F.col("yearly_return").alias("ret"), (F.col("price_stddev") / F.col("mean_price")).alias("cv"))
    stats = s.agg(F.avg("ret"), F.stddev_pop("ret"), F.avg("cv"), F.stddev_pop("cv")).first()
    if stats is None or stats[0] is None:
        return s.select("stock_name", F.lit(0.0).alias("x"), F.lit(0.0).alias("y")).limit(0)

    def scaled(c, mean, sd):
        return (F.col(c) - F.lit(mean)) / F.lit(sd if sd else 1.0)

    return s.select("stock_name", scaled("ret", stats[0], stats[1]).alias("x"), scaled("cv", stats[2], stats[3]).alias("y"))


def _assign(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    dists = [(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in centres]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return points.withColumn("cluster", best.cast("int")).withColumn("_d", best_d)


def kmeans_fixed_point(points: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Clusters ``stock_name, x, y`` points into at most ``k`` clusters
    (fewer when there are fewer distinct points)."""
    points = points.cache()
    distinct = points.select("x", "y").distinct().count()
    k = min(k, distinct)
    if k <= 1:
        points.unpersist()
        return points.withColumn("cluster", F.lit(0).cast("int"))
    model = KMeans(k=k, seed=seed, maxIter=10, tol=0.0).fit(
        VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    )
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(MAX_ITERATIONS):
        assigned = _assign(points, centres)
        rows = {r["cluster"]: (r["cx"], r["cy"]) for r in
                assigned.groupBy("cluster").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy")).collect()}
        new = list(centres)
        for j in range(len(centres)):
            if j in rows:
                new[j] = rows[j]
            else:
                # An empty cluster restarts at the point farthest from its centre.
                far = assigned.orderBy(F.col("_d").desc(), "stock_name").select("x", "y").first()
                new[j] = (far["x"], far["y"])
        moved = max(abs(a[0] - b[0]) + abs(a[1] - b[1]) for a, b in zip(centres, new))
        centres = new
        if moved <= TOLERANCE and len(rows) == len(centres):
            break
    else:
        points.unpersist()
        raise RuntimeError(f"the centres still move after {MAX_ITERATIONS} rounds")
    points.unpersist()
    return _assign(points, centres).select("stock_name", "x", "y", "cluster")


def stock_clusters(summary: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    return kmeans_fixed_point(cluster_features(summary), k=k, seed=seed)
