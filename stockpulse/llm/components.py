"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored


def tree_roots(parents: DataFrame) -> DataFrame:
    """``node`` and ``root`` of its tree for every row of ``parents(node, parent)``.

    A node has one parent at most, with a smaller number.  Each round replaces
    every parent by its own parent, so paths shrink by half.
    """
    trees = stored(parents.select("node", F.col("parent").alias("root")), "trees")
    while True:
        above = trees.select(F.col("node").alias("root"), F.col("root").alias("above"))
        longer = trees.join(above, "root").limit(1).count()
        if not longer:
            return trees
        trees = stored(trees.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root")), "trees")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of
    ``links(a, b)`` that isn't the root itself.

    Every node hangs under its smallest neighbour if that is smaller than itself.
    The trees become single nodes, until no link between two of them is left.
    """
    known, open_links = None, stored(links.select("a", "b").filter("a <> b").distinct(), "component-links")
    while not open_links.isEmpty():
        either = open_links.union(open_links.select("b", "a"))
        parents = either.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")).filter("parent < node")
        trees = tree_roots(parents)
        for end in ("a", "b"):
            open_links = open_links.join(trees.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        open_links = stored(open_links.select("a", "b").filter("a <> b").distinct(), "component-links")
        if known is not None:
            higher = trees.select(F.col("node").alias("root"), F.col("root").alias("higher"))
            # those whose root hangs under another now, and those that were roots themselves
            trees = known.join(higher, "root", "left").select("node", F.coalesce("higher", "root").alias("root")).union(trees)
        known = trees
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0) if known is None else known
