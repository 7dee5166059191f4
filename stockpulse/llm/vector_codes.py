"""Compressing vectors to a few bytes: each is cut into parts, and each part is
replaced by the number of its nearest codebook entry.

The nearest entry is found by an equal-average search.  The gap between two
component sums bounds the distance: its square is at most the number of
components times the squared distance.  Entries are sorted by their sum, and the
search goes outward from the part's own sum on both sides, until that bound
alone exceeds the best distance so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored
from stockpulse.llm.vectors import matrix, whole_vectors, widest

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Whole steps per unit, and the largest component: squared sums of 1024 of them fit 64 bits.
SCALE = 1024
LIMIT = 1 << 20
#: Parts searched at once.
_BATCH = 8192


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part, the lower one of equals, and its squared distance."""
    order = np.argsort(entries.sum(1), kind="stable")
    ordered, sums = entries[order], entries.sum(1)[order]
    best = np.full(len(parts), (1 << 62) // parts.shape[1])
    index = np.full(len(parts), len(entries))
    own = parts.sum(1)
    start = np.searchsorted(sums, own)
    for step, at in ((-1, start - 1), (1, start)):
        searching = np.arange(len(parts))
        while True:
            inside = (at >= 0) & (at < len(sums))
            searching, at = searching[inside], at[inside]
            gap = own[searching] - sums[at]
            near = gap * gap <= best[searching] * parts.shape[1]
            searching, at = searching[near], at[near]
            if not len(searching):
                break
            apart = parts[searching] - ordered[at]
            distance = np.einsum("ij,ij->i", apart, apart)
            better = (distance < best[searching]) | (distance == best[searching]) & (order[at] < index[searching])
            best[searching[better]], index[searching[better]] = distance[better], order[at[better]]
            at = at + step
    return index, best


def _cut(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The vectors of a batch by part position."""
    vectors = matrix(batch.column(batch.schema.get_field_index("vector")), PARTS * width)
    return (vectors[:, i * width : (i + 1) * width] for i in range(PARTS))


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    width = codebooks.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for i, parts in enumerate(_cut(batch, width)):
                for at in range(0, len(parts), _BATCH):
                    index = nearest_entries(parts[at : at + _BATCH], codebooks[i])[0]
                    np.add.at(total[i], index, parts[at : at + _BATCH])
                    count[i] += np.bincount(index, minlength=count.shape[1])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "count": pa.array(count[part, entry], pa.int64()),
            "total": pa.array(list(total[part, entry]), pa.list_(pa.int64())),
        })

    partial = vectors.mapInArrow(sums, "part int, entry int, count bigint, total array<bigint>")
    means = partial.select("part", "entry", "count", F.posexplode("total")).groupBy("part", "entry", "pos").agg(
        F.sum("col").alias("total"), F.sum("count").alias("count"))
    moved = codebooks.copy()
    for part, entry, pos, total, count in means.collect():  # at most one row per number in the codebooks
        moved[part, entry, pos] = total // count
    return moved


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors(id, vector)``, as an array of part, entry, component.

    They start as the parts of the vectors with the smallest ids.  Each round
    moves every entry to the mean of the parts nearest to it.
    """
    first = vectors.select("id", "vector").orderBy("id", "vector").limit(ENTRIES)
    width = -(-widest(vectors) // PARTS)
    rows = [(row["vector"] + [0] * (PARTS * width))[: PARTS * width] for row in first.collect()]
    codebooks = np.array(rows, np.int64).reshape(len(rows), PARTS, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (entry of each part, two hex digits each) and
    ``error`` (squared distance to the entries) of ``vectors(id, label, vector)``."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, PARTS), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            for i, parts in enumerate(_cut(batch, codebooks.shape[2])):
                for at in range(0, len(parts), _BATCH):
                    index, distance = nearest_entries(parts[at : at + _BATCH], codebooks[i])
                    found[at : at + _BATCH, i] = index
                    error[at : at + _BATCH] += distance
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in found]), pa.array(error)], names=["id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("id", "label", "vector").mapInArrow(codes, f"id bigint, label {label}, code string, error bigint")


def compress_vectors(df: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (see ``encode_vectors``), and the codebooks to decode them with.

    Rows with a null id or vector, or a null or non-finite component, are left
    out.  Vectors with fewer components than the longest end in zeros.  Rows that
    repeat all stay.  An empty table gives no codes.  Other columns are ignored.
    """
    vectors = stored(whole_vectors(df, SCALE, LIMIT, id_col, label_col, vector_col), "vectors")
    codebooks = train_codebooks(vectors)
    return encode_vectors(vectors, codebooks), codebooks
