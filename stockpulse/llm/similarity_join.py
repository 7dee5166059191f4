"""Joining documents whose sets of word shingles are nearly equal.

Shingles are hashed into groups.  Two sets with a Jaccard similarity of at
least 0.8 agree on the whole content of some groups, so documents meet in tiles
by group content.  Within a tile each document is a point whose coordinates are
its group counts.  The points form an R-tree: the sum of the smaller
coordinates bounds how many shingles two documents share, for single points and
for whole branches.  Pairs that the bound lets through are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components, tree_roots
from stockpulse.llm.rows import row_key
from stockpulse.llm.storage import stored
from stockpulse.llm.texts import mix, shingle_hashes, slices, text_column, words_of_texts

SHINGLE_WORDS = 5
#: Linked: 100 * shared >= 80 * all shingles, which is 9 * shared >= 4 * (size + other size).
#: Chance that linked documents meet in no tile; below that of two shingles with one 64-bit hash.
MISS = 1e-12
#: Coordinates of a point, and children of a branch.
GROUPS = 64
FAN_OUT = 16
#: Documents of a tile that one task compares; larger tiles are split.
TILE_ROWS = 2000


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles."""
    found = []
    for words, firsts in words_of_texts(texts, lower=True):
        # runs that reach into the next text are computed too, but never used
        shingles = shingle_hashes(words, SHINGLE_WORDS)
        for start, end in zip(firsts, firsts[1:]):
            own = np.sort(shingles[start : end - SHINGLE_WORDS + 1] if end - start >= SHINGLE_WORDS else shingle_hashes(words[start:end], SHINGLE_WORDS))
            found.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return found


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets are similar enough."""
    both = np.sort(np.concatenate([a, b]))
    return 9 * int((both[1:] == both[:-1]).sum()) >= 4 * len(both)


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    """Hashes of group contents; two linked sets have one in common.

    Linked sets of n shingles or more differ in at most n / 4.  Sets of about
    one size are dealt into the same number of groups, so many that a
    difference leaves whole groups equal.  A set gives the contents of its
    first groups, until the chance to miss a linked set is below ``MISS``.
    One with too few filled groups adds its first n / 5 + 1 shingles, one of
    which a linked set must share.
    """
    n = len(shingles)
    if not n:
        return shingles
    keys, sure = [], True
    level = n.bit_length() - 1
    for k in (level, level + 1) if 5 * n // 4 >= 2 << level else (level,):
        groups = (4 << k) // 9 + 1
        enough = math.ceil(math.log(MISS) / math.log(-math.expm1(-n / 4 / groups)))
        group = (shingles % np.uint64(groups)).astype(np.int64)
        near = group < 2 * enough
        order = np.argsort(group[near], kind="stable")
        group, member = group[near][order], shingles[near][order]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        content = np.add.reduceat(mix(member + np.uint64(k)), starts) if len(starts) else member
        keys.append(mix(content + np.uint64(k << 32))[:enough])
        sure &= len(starts) >= enough or groups <= 2 * enough and len(starts) > n // 4
    if not sure:
        keys.append(mix(shingles[: n - (4 * n + 4) // 5 + 1]))
    return np.unique(np.concatenate(keys))


class CountTree:
    """An R-tree of group counts, packed by set size.

    Only shingles that two sets of the tree hold are counted, as no others can be
    shared.  So texts that have no more than a long template in common lie far apart.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles)
        same = shingles[order[1:]] == shingles[order[:-1]]
        held = order[np.append(same, False) | np.append(False, same)]
        counts = np.bincount(owners[held] * GROUPS + (shingles[held] >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=len(sets) * GROUPS)
        self.points = counts.reshape(len(sets), GROUPS).astype(np.int32)
        self.order = np.lexsort((*self.points.T[:4], self.sizes))
        highest, least = self.points[self.order], self.sizes[self.order]
        self.levels = [(highest, least)]
        while len(highest) > FAN_OUT:
            starts = np.arange(0, len(highest), FAN_OUT)
            highest, least = np.maximum.reduceat(highest, starts), np.minimum.reduceat(least, starts)
            self.levels.append((highest, least))

    def near(self, i: int) -> np.ndarray:
        """Points that may be linked with point ``i``, itself included: no branch is left
        out whose largest counts allow enough shared shingles."""
        point, size = self.points[i], self.sizes[i]
        at = np.arange(len(self.levels[-1][0]))
        for depth, (highest, least) in enumerate(reversed(self.levels)):
            at = at[9 * np.minimum(highest[at], point).sum(1) >= 4 * (size + least[at])]
            if depth < len(self.levels) - 1:
                at = (at[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                at = at[at < len(self.levels[len(self.levels) - depth - 2][0])]
        return np.union1d(self.order[at], i)


def links_in_tile(groups: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Which groups of a tile its links connect: each such group with the first one
    of its class.

    ``groups`` tells which documents are known to be connected.  The first
    document is asked for its links first; those that it reaches need no
    further comparison with each other.
    """
    first = {}
    for i, g in enumerate(groups):
        first.setdefault(g, i)
    root = {g: g for g in groups}

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    tree = CountTree(sets)
    for i in range(len(groups)):
        if i and find(groups[i]) == find(groups[0]):
            continue
        for j in tree.near(i):
            one, other = sorted((find(groups[i]), find(groups[j])), key=first.__getitem__)
            if one != other and linked(sets[i], sets[j]):
                root[other] = one
    return [(g, find(g)) for g in first if find(g) != g]


def _dealt(members: DataFrame, complete: bool) -> DataFrame:
    """``members(hub, node, group)`` dealt into parts, named by ``left`` and ``right``.

    Each part of a tile has its hub.  With ``complete``, documents that aren't
    known to be connected with the hub must meet all others instead: both kinds
    are dealt into blocks, and each pair of blocks that must meet is a part.
    """
    own = members.filter("node = hub").select("hub", F.col("group").alias("hub_group"))
    known = members.join(own, "hub").select("hub", "node", "group", (F.lit(complete) & (F.col("group") != F.col("hub_group"))).alias("apart"))
    blocks = lambda chosen: F.ceil(F.count_if(chosen) / (TILE_ROWS // 2 if complete else TILE_ROWS)).cast("int")
    sizes = known.groupBy("hub").agg(blocks(~F.col("apart")).alias("near"), blocks(F.col("apart")).alias("far"))
    block = F.pmod(F.xxhash64("node"), F.when(F.col("apart"), F.col("far")).otherwise(F.col("near"))).cast("int")
    each = lambda n: F.sequence(F.lit(0), F.greatest(F.col(n), F.lit(1)) - 1)
    part = lambda left, right: F.struct(left.alias("left"), right.alias("right"))
    others = F.transform(F.filter(each("far"), lambda q: q != F.col("block")), lambda q: part(-1 - F.least(q, "block"), F.greatest(q, "block")))
    parts = F.when(F.col("apart"), F.concat(F.transform(each("near"), lambda p: part(p, F.col("block"))), others))
    if not complete:
        parts = parts.when(F.col("node") == F.col("hub"), F.transform(each("near"), lambda p: part(p, F.lit(0))))
    parts = parts.otherwise(F.transform(each("far"), lambda q: part(F.col("block"), q)))
    return known.join(sizes, "hub").withColumn("block", block).select("hub", "node", "group", F.inline(parts))


def _tile_links(members: DataFrame, texts: DataFrame, complete: bool) -> DataFrame:
    """Groups that links within a tile of ``members(hub, node, group)`` connect, as
    ``a`` and the first one of its class, ``b``: all that link with the hub at
    least, or with ``complete`` all that are linked."""

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("hub", "left", "right", "node", "group")], text_column(batch, "text"), strict=True))
        found = []
        for (hub, *_), tile in groupby(rows, key=lambda r: r[:3]):
            by_node = {node: (group, text) for _, _, _, node, group, text in tile}
            nodes = sorted(by_node, key=lambda n: (n != hub, n))
            found += links_in_tile([by_node[n][0] for n in nodes], shingle_sets([by_node[n][1] for n in nodes]))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b"])

    part = ("hub", "left", "right")
    return _dealt(members, complete).join(texts, "node").repartition(*part).sortWithinPartitions(*part).mapInArrow(tiles, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-duplicates that every document belongs to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable
    by links, the document's own included), ``key`` (see ``rows.row_key``) and
    ``first_key`` (that of the class's first document; those without an id come last).
    Texts without words, null ones included, have no shingles and no links.
    Rows that repeat, or share an id, are documents of their own; null ids
    count only if a class has no other.  An empty table gives no rows; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(text_column(batch, "text"))
            prints = [b"".join(mix(s + np.uint64(seed)).sum(dtype=np.uint64).tobytes() for seed in (1, 2)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()), pa.array([tile_keys(s).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "print", "keys"],
            )

    signed = stored(texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(sign, "doc_id bigint, text_hash bigint, n_shingles bigint, print binary, keys array<bigint>"), "shingle-keys")
    # documents with equal sets are one node from here on
    nodes = signed.filter("print IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_hash")).alias("one"), F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), "text_hash")).alias("first"), F.any_value("keys").alias("keys"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    held = nodes.select("node", F.explode("keys").alias("tile"))
    shared = held.groupBy("tile").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last").select("tile", "hub")
    held = stored(held.join(shared, "tile"), "tiles")

    one = nodes.join(held.select("node").distinct(), "node").select("node", F.col("one.doc_id").alias("doc_id"), F.col("one.text_hash").alias("text_hash"))
    same = texts.withColumn("text_hash", F.xxhash64("text")).alias("t").join(one.alias("o"), F.expr("t.text_hash = o.text_hash AND t.doc_id <=> o.doc_id"))
    meeting = stored(same.select("o.node", "t.text"), "texts")

    # first each document with the hub that it shares most tiles with, which connects most copies
    most = held.groupBy("node", "hub").agg(F.count(F.lit(1)).alias("n")).groupBy("node").agg(F.max_by("hub", F.struct("n", -F.col("hub"))).alias("hub"))
    most = stored(most, "hubs")
    first = stored(most.union(most.select(F.col("hub").alias("node"), "hub")).distinct().withColumn("group", F.col("node")), "first-tiles")
    known = tree_roots(_tile_links(first, meeting, complete=False).toDF("node", "parent"))

    # then all tiles that still hold documents of different classes
    grouped = held.join(known, "node", "left").select("tile", "hub", "node", F.coalesce("root", "node").alias("group"))
    open_tiles = grouped.groupBy("tile").agg(F.min("group").alias("a"), F.max("group").alias("b")).filter("a < b").select("tile")
    rest = stored(grouped.join(open_tiles, "tile", "left_semi").select("hub", "node", "group").distinct(), "open-tiles")
    joined = connected_components(_tile_links(rest, meeting, complete=True)).select(F.col("node").alias("group"), F.col("root").alias("class"))

    grouped = nodes.select("print", "node", "least_id", "first").join(known, "node", "left").withColumn("group", F.coalesce("root", "node"))
    classes = grouped.join(joined, "group", "left").select("print", "least_id", "first", F.coalesce("class", "group").alias("root"))
    least = classes.groupBy("root").agg(F.min("least_id").alias("component_id"), F.min("first").alias("first"))
    return (
        signed.withColumn("key", F.struct(F.col("doc_id").alias("id"), "text_hash"))
        .join(classes.select("print", "root").join(least, "root").drop("root"), "print", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "key",
                F.when(F.col("first").isNull(), F.col("key")).otherwise(F.struct("first.id", "first.text_hash")).alias("first_key"))
    )
