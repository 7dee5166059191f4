"""Hard negatives for contrastive training: rows of another label that score
nearly as high with an anchor as its true matches do.

All rows lie on a Hilbert curve through their vectors and are stored in that
order, in Parquet blocks with the smallest and largest value of every component
(a zone map).  Interval arithmetic on a zone map gives the lowest and highest
score that a query can have in the block.  A query reads only the blocks whose
scores can fall into the window that it asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored
from stockpulse.llm.vectors import matrix, whole_vectors, widest

#: Whole steps per unit, and the largest component: products of 4096 of them add up exactly in a double.
SCALE = 256
LIMIT = 1 << 20
POSITIVES = 5
NEGATIVES = 10
#: Scores of negatives, in hundredths of the positive's score.
LEAST_SHARE, MOST_SHARE = 30, 90
#: Bits of each component that place a vector on the curve.
CURVE_BITS = 4
BLOCK_ROWS = 2048
#: Rows that one task compares with a tile, at least; it keeps the best rows over all of them.
DEAL_ROWS = 8192
#: Queries that travel together, and scores computed at once.
TILE_QUERIES = 4096
_SCORES = 1 << 21
_ANY = 1 << 62

_BLOCK = "ids array<bigint>, labels array<string>, anchors array<boolean>, vectors binary, low array<bigint>, high array<bigint>"
_QUERY = "anchor bigint, positive bigint, positive_score bigint, label string, vector array<int>, least bigint, most bigint"


def curve_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Positions on a Hilbert curve of points whose coordinates are below ``2 ** bits``.

    Going from the highest bit down, each set bit of a coordinate inverts the
    lower bits of the first one, and each other bit exchanges them with it.  That
    turns every cell of the grid the way the curve enters it.  A Gray code then
    puts neighbouring cells in sequence.
    """
    x = cells.T.astype(np.uint32).copy()
    for bit in reversed(range(1, bits)):
        lower = np.uint32((1 << bit) - 1)
        for axis in x:
            inverted = (axis >> np.uint32(bit) & np.uint32(1)).astype(bool)
            exchanged = np.where(inverted, np.uint32(0), (x[0] ^ axis) & lower)
            x[0] ^= np.where(inverted, lower, exchanged)
            axis ^= exchanged
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint32)
    for bit in range(1, bits):
        flips ^= np.where(x[-1] >> np.uint32(bit) & np.uint32(1), np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flips
    levels = np.stack([x >> np.uint32(bit) & np.uint32(1) for bit in reversed(range(bits))])
    return [row.tobytes() for row in np.packbits(levels.transpose(2, 0, 1).reshape(x.shape[1], -1).astype(np.uint8), axis=1)]


def _on_curve(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` with their ``place`` on the curve, on a grid between the smallest and largest component."""
    low, high = (x or 0 for x in vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first())

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (np.clip(matrix(batch.column(3), width), low, high) - low << CURVE_BITS) // (high - low + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_keys(cells, CURVE_BITS), pa.binary())], names=["id", "label", "anchor", "vector", "place"])

    return vectors.select("id", "label", "anchor", "vector").mapInArrow(places, "id bigint, label string, anchor boolean, vector array<int>, place binary")


def store_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors(id, label, anchor, vector)`` in blocks along the curve, each with its zone map."""

    def packed(rows: pa.Table) -> pa.RecordBatch:
        columns = {name: rows.column(name).combine_chunks() for name in rows.column_names}
        values = matrix(columns["vector"], width)
        row = {"ids": columns["id"], "labels": columns["label"], "anchors": columns["anchor"], "vectors": values.astype("<i4").tobytes(), "low": values.min(0), "high": values.max(0)}
        return pa.RecordBatch.from_pydict({k: pa.array([v if isinstance(v, bytes) else v.tolist()]) for k, v in row.items()})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(waiting)
                yield packed(rows.slice(0, BLOCK_ROWS))
                waiting = rows.slice(BLOCK_ROWS).to_batches()
        if sum(b.num_rows for b in waiting):
            yield packed(pa.Table.from_batches(waiting))

    # equal vectors share a place, so the id keeps a large group of them from meeting in one task
    placed = stored(_on_curve(vectors, width), "curve").repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return stored(placed.drop("place").mapInArrow(blocks, _BLOCK).select(F.monotonically_increasing_id().alias("block"), "*"), "blocks")


def _anchor_queries(blocks: DataFrame, width: int, k: int) -> DataFrame:
    """One query per anchor for the ``k`` best rows of its label.  The least score
    that can matter is already known if its own block holds as many."""

    def queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, labels, anchors, vectors in zip(*[batch.column(i).to_pylist() for i in range(5)], strict=True):
                ids, labels, values = np.array(ids), np.array(labels), np.frombuffer(vectors, "<i4").reshape(len(ids), width).astype(float)
                for i in np.flatnonzero(anchors):
                    scores = np.sort((values[(labels == labels[i]) & (ids != ids[i])] @ values[i]).astype(np.int64))
                    least = int(scores[-k]) if len(scores) >= k else -_ANY
                    row = {"block": block, "anchor": int(ids[i]), "label": str(labels[i]), "vector": values[i].astype(np.int32).tolist(), "least": least}
                    yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("block", pa.int64()), ("anchor", pa.int64()), ("label", pa.string()), ("vector", pa.list_(pa.int32())), ("least", pa.int64())])
    found = blocks.select("block", "ids", "labels", "anchors", "vectors").mapInArrow(queries, "block bigint, anchor bigint, label string, vector array<int>, least bigint")
    # rows that share an id are one anchor
    one = found.groupBy("anchor").agg(F.min(F.struct("label", "vector", "least", "block")).alias("q")).select("anchor", "q.*")
    none = F.lit(None).cast("bigint")
    return one.repartitionByRange("block", "anchor").sortWithinPartitions("block", "anchor").select(
        "anchor", none.alias("positive"), none.alias("positive_score"), "label", "vector", "least", F.lit(_ANY).alias("most"))


def _readings(queries: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """``tile``, ``block``, and the ``queries`` of the tile whose window can hold a score in the block."""
    number = "monotonically_increasing_id()"
    numbered = stored(queries.withColumn("tile", F.expr(f"{number} div {TILE_QUERIES}")).withColumn("slot", F.expr(f"{number} % {TILE_QUERIES}")), "queries")
    tiles = numbered.groupBy("tile").agg(F.collect_list(F.struct("slot", "anchor", "positive", "positive_score", "label", "vector", "least", "most")).alias("queries"))
    pages = -(-blocks.count() // 1024) or 1
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(F.collect_list(F.struct("block", "low", "high")).alias("zones"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked = pa.RecordBatch.from_struct_array(batch.column(1)[i].values)
                vectors = matrix(asked.column("vector"), width).astype(float)
                least, most = (np.asarray(asked.column(c)) for c in ("least", "most"))
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                for zone in batch.column(2)[i].as_py():
                    low, high = np.array(zone["low"], float), np.array(zone["high"], float)
                    chosen = np.flatnonzero((up @ high + down @ low >= least) & (up @ low + down @ high <= most))
                    if len(chosen):
                        rows = asked.take(pa.array(chosen)).to_struct_array()
                        yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([zone["block"]]), pa.ListArray.from_arrays([0, len(rows)], rows)], names=["tile", "block", "queries"])

    meeting = tiles.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page").select("tile", "queries", "zones")
    return meeting.mapInArrow(choose, f"tile bigint, block bigint, queries {tiles.schema['queries'].dataType.simpleString()}")


def _found(asked: dict, best: np.ndarray) -> pa.RecordBatch:
    """The rows found (``slot, score, id``) with what identifies their queries."""
    keys = [pa.array([asked[slot][c] for slot in best[0]], pa.int64()) for c in range(3)]
    return pa.RecordBatch.from_arrays([*keys, pa.array(best[2]), pa.array(best[1])], names=["anchor", "positive", "positive_score", "id", "score"])


def best_rows(queries: DataFrame, blocks: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """For each query the ``k`` rows with the highest scores from ``least`` to
    ``most``, the smaller id first among equals: ``anchor``, ``positive``,
    ``positive_score``, ``id``, ``score``, ``rank``.  Their label is that of the
    query, or with ``same_label`` false another one."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, asked, best = None, {}, np.zeros((3, 0), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                if tile != batch.column(0)[i].as_py():
                    yield _found(asked, best)
                    tile, asked = batch.column(0)[i].as_py(), {}
                    floor = np.full(TILE_QUERIES, -_ANY)
                    best = np.zeros((3, 0), np.int64)  # slot, score, id
                queries = pa.RecordBatch.from_struct_array(batch.column(1)[i].values)
                slots, least, most = (np.asarray(queries.column(c)) for c in ("slot", "least", "most"))
                for slot, *key in zip(*[queries.column(c).to_pylist() for c in ("slot", "anchor", "positive", "positive_score")], strict=True):
                    asked[slot] = key
                anchors, labels = np.asarray(queries.column("anchor")), np.asarray(queries.column("label").to_pylist())
                ids, theirs = np.asarray(batch.column(2)[i].values), np.asarray(batch.column(3)[i].as_py())
                rows = np.frombuffer(batch.column(4)[i].as_py(), "<i4").reshape(len(ids), width).astype(float).T
                vectors = matrix(queries.column("vector"), width).astype(float)
                floor[slots] = np.maximum(floor[slots], least)
                step = max(1, _SCORES // len(ids))
                for at in range(0, len(slots), step):
                    part = slice(at, at + step)
                    scores = vectors[part] @ rows
                    fits = (scores >= floor[slots[part], None]) & (scores <= most[part, None])
                    q, r = np.nonzero(fits)
                    fitting = ((labels[part][q] == theirs[r]) == same_label) & (anchors[part][q] != ids[r])
                    q, r = q[fitting], r[fitting]
                    best = np.hstack([best, [slots[part][q], scores[q, r].astype(np.int64), ids[r]]])
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                last = best[:, place == k - 1]
                floor[last[0]] = last[1]
                best = best[:, place < k]
        yield _found(asked, best)

    # each task keeps the best rows of one tile over all blocks that it is dealt
    rows = blocks.agg(F.sum(F.size("ids"))).first()[0] or 0
    tasks = min(1 + rows // DEAL_ROWS, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    deal = F.pmod(F.xxhash64("block"), F.lit(tasks))
    read = _readings(queries, blocks, width).join(blocks.select("block", "ids", "labels", "vectors"), "block")
    dealt = read.repartition("tile", deal).sortWithinPartitions("tile").select("tile", "queries", "ids", "labels", "vectors")
    found = dealt.mapInArrow(search, "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor", "positive", "positive_score").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(df: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The hardest negatives of every anchor, for each of its positives.

    ``anchor`` tells which rows of ``df`` are anchors.  Scores are inner products
    of vectors in whole steps.  An anchor's positives are the ``POSITIVES`` best
    other rows of its label; the negatives of each are the ``NEGATIVES`` best
    rows of another label whose score is ``LEAST_SHARE`` to ``MOST_SHARE``
    hundredths of the positive's.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, take
    no part.  Vectors with fewer components than the longest end in zeros.  Rows
    that share an id stay apart as matches, but none is a match of its own id; as
    anchors they count once.  An empty table gives no rows; other columns are ignored.
    """
    marked = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.struct(F.col(label_col).cast("string").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("about"))
    whole = whole_vectors(marked, SCALE, LIMIT, "id", "about", "vector").select("id", "label.*", "vector").filter("label IS NOT NULL")
    vectors = stored(whole, "vectors")
    width = widest(vectors)
    blocks = store_blocks(vectors, width)
    positives = best_rows(_anchor_queries(blocks, width, POSITIVES), blocks, width, POSITIVES, same_label=True)
    asked = vectors.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("q")).select(F.col("id").alias("anchor"), "q.*")
    matches = positives.filter("score >= 0").select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")).distinct()
    windows = matches.join(asked, "anchor").select(
        "anchor", "positive", "positive_score", "label", "vector",
        F.expr(f"({LEAST_SHARE} * positive_score + 99) div 100").alias("least"), F.expr(f"{MOST_SHARE} * positive_score div 100").alias("most"))
    return best_rows(windows, blocks, width, NEGATIVES, same_label=False).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
