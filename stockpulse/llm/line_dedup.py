"""Removing passages that a document shares with an earlier one.

A run is the shortest stretch of lines with enough words from a given line on,
or back from one.  A hash of each run leads from a document to the first holder
of that run, and the two are aligned like two versions of a file: runs that
occur once in both, in the same order, are the anchors (patience diff), and
equal neighbours extend them to blocks.  Runs that the alignment leaves over
have moved or repeat, and count as well.  All blocks are deleted from the later
document, so the first holder keeps every passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.rows import row_key
from stockpulse.llm.storage import stored
from stockpulse.llm.texts import slices, span_hashes, text_column, word_bounds

#: Common blocks with fewer words stay: headings and stock phrases are no copies.
MIN_BLOCK_WORDS = 50


def hashed_lines(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each line, and its number of words."""
    lines = text.split(b"\n")
    hashes = np.frombuffer(b"".join(blake2b(line, digest_size=8).digest() for line in lines), np.uint64)
    ends = np.cumsum([len(line) + 1 for line in lines])
    words = np.diff(np.searchsorted(word_bounds(np.frombuffer(text, np.uint8))[0], ends), prepend=0)
    return hashes, words


def line_runs(hashes: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, line after the last, and hash of each run.

    Every line with words of a block that has ``min_words`` lies in a run within that block.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    filled = np.flatnonzero(words)
    ahead = np.searchsorted(total, total[filled] + min_words)
    back = np.searchsorted(total, total[filled + 1] - min_words, side="right") - 1
    spans = np.concatenate([np.stack([filled, ahead], 1)[ahead < len(total)], np.stack([back, filled + 1], 1)[back >= 0]])
    starts, ends = np.unique(spans, axis=0).T
    return starts, ends, span_hashes(hashes, starts, ends)


def _in_order(common: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The longest part of ``common`` whose last items increase."""
    ends: list[int] = []  # smallest last item of an increasing part, by length
    tails: list[int] = []
    back = [-1] * len(common)
    for n, (_, _, j) in enumerate(common):
        k = bisect_left(ends, j)
        back[n] = tails[k - 1] if k else -1
        ends[k : k + 1], tails[k : k + 1] = [j], [n]
    out, n = [], tails[-1] if tails else -1
    while n >= 0:
        out.append(common[n])
        n = back[n]
    return out[::-1]


def common_blocks(later: np.ndarray, earlier: np.ndarray, words: np.ndarray, min_words: int = MIN_BLOCK_WORDS) -> list[tuple[int, int]]:
    """First and last line of each long block of ``later`` that ``earlier`` holds too.

    ``words`` counts the words of the later document's lines.
    """
    known = dict(zip(later.tolist(), words.tolist(), strict=True))
    starts, ends, runs = (a.tolist() for a in line_runs(later, words, min_words))
    places, _, others = (a.tolist() for a in line_runs(earlier, np.array([known.get(h, min_words) for h in earlier.tolist()], np.int64), min_words))
    place = dict(zip(reversed(others), reversed(places), strict=True))
    count, other = Counter(runs), Counter(others)
    common = [(s, e, place[h], count[h] == 1 == other[h]) for s, e, h in zip(starts, ends, runs, strict=True) if h in place]
    anchors = _in_order([c[:3] for c in common if c[3]])
    a, b, held = later.tolist(), earlier.tolist(), bytearray(len(later))
    for start, end, at in anchors + [c[:3] for c in common]:
        if 0 not in held[start:end]:
            continue
        to = at + end - start
        while start and at and not held[start - 1] and a[start - 1] == b[at - 1]:
            start, at = start - 1, at - 1
        while end < len(a) and to < len(b) and not held[end] and a[end] == b[to]:
            end, to = end + 1, to + 1
        held[start:end] = b"\1" * (end - start)
    edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + held + b"\0", np.int8)))
    return [(int(s), int(e) - 1) for s, e in zip(edges[::2], edges[1::2], strict=True)]


def repeated_blocks(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of lines to delete: ``key`` of the document, and ``blocks`` with the
    first and last line of each, counted from 0."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = [hashed_lines(t or b"") for t in text_column(batch, "text")]
            runs = [np.unique(line_runs(*of, min_words)[2]) for of in lines]
            arrays = [pa.array([h.view(np.int64) for h, _ in lines], pa.list_(pa.int64())), pa.array([w for _, w in lines], pa.list_(pa.int64())), pa.array([r.view(np.int64) for r in runs], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc", "hashes", "words", "runs"])

    rows = docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    key = rows.schema["doc"].dataType.simpleString()
    lines = stored(rows.mapInArrow(split, f"doc {key}, hashes array<bigint>, words array<bigint>, runs array<bigint>"), "lines")
    runs = lines.select("doc", F.explode("runs").alias("run"))
    first = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last").select("run", "first")
    pairs = stored(runs.join(first, "run").filter("doc <> first").select("doc", "first").distinct(), "line-pairs")
    involved = pairs.select(F.explode(F.array("doc", "first")).alias("doc")).distinct()
    whole = stored(lines.join(involved, "doc", "left_semi").select("doc", "hashes", "words").dropDuplicates(["doc"]), "lines-of-pairs")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [common_blocks(a.view(np.uint64), b.view(np.uint64), w, min_words) for a, b, w in zip(batch["hashes"], batch["earlier"], batch["words"], strict=True)]
            rows = [(i, h, s, e) for i, h, found in zip(batch["id"], batch["text_hash"], blocks, strict=True) for s, e in found]
            yield pd.DataFrame(rows, columns=["id", "text_hash", "first", "last"]).astype({"id": "Int64"})

    return (
        pairs.join(whole, "doc").join(whole.select(F.col("doc").alias("first"), F.col("hashes").alias("earlier")), "first")
        .select("doc.*", "hashes", "words", "earlier")
        .mapInPandas(align, "id bigint, text_hash bigint, first int, last int")
        .groupBy(F.struct("id", "text_hash").alias("key")).agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("blocks"))
    )


def delete_repeated_blocks(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` with shared passages deleted from all but their first holder.

    Adds ``removed``: the deleted blocks of lines, null where nothing was
    deleted (such texts are unchanged; null texts stay null).  The order of
    documents is that of ``doc_id``, null first.  Rows that repeat both id and
    text are one document here: each of them keeps what the first holder keeps.
    A column named ``removed`` is replaced; all others stay as they are.
    """
    blocks = repeated_blocks(docs, min_words).select(F.col("key").alias("_key"), F.col("blocks").alias("_blocks"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.exists("_blocks", lambda b: (b["first"] <= i) & (i <= b["last"])))
    columns = [c for c in docs.columns if c not in ("text", "removed")]
    joined = docs.withColumn("_key", row_key()).join(blocks, "_key", "left")
    text = F.when(F.col("_blocks").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return joined.select(*columns, text, F.col("_blocks").alias("removed"))
