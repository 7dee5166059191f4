"""Token files with random access to every token.

A token id is stored in bytes, lowest first, only as many as it needs.  Level k
holds byte k of the ids that reach it, and a bitmap tells which of them
continue on level k + 1.  A directory of running bit counts turns a position on
one level into the position on the next, so any token is read with a few
lookups and no decoding of its neighbours (directly addressable codes).

A file is a Parquet dataset of segments.  Each row holds some whole documents:
their ids, where each document's tokens start, and the levels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.encoding import encoder, tokenizer_path
from stockpulse.llm.texts import slices, text_column

#: Bits between two entries of a rank directory.
RANK_BITS = 512
#: A segment is closed when it holds this many tokens.
SEGMENT_TOKENS = 1 << 20

SEGMENT_SCHEMA = (
    "part int, segment int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, doc_starts array<bigint>, "
    "levels array<struct<chunks: binary, continues: binary, ranks: binary>>"
)


class Level(NamedTuple):
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray


_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def encode_levels(ids: np.ndarray) -> list[Level]:
    """The levels of a sequence of ids; one empty level for no ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64) if len(more) else np.empty(0, np.int64)
        levels.append(Level((rest & 255).astype(np.uint8), bits, (np.cumsum(counts) - counts).astype("<u4")))
        rest = rest[more] >> 8
        if not len(rest):
            return levels


def token_at(levels: list[Level], position: int) -> int:
    """One token, without reading the others."""
    value = 0
    for k, level in enumerate(levels):
        value |= int(level.chunks[position]) << (8 * k)
        byte, bit = divmod(position, 8)
        if not level.continues[byte] >> bit & 1:
            break
        position = _rank(level, position)
    return value


def _rank(level: Level, position: int) -> int:
    """How many ids before ``position`` continue on the next level."""
    block, byte = position // RANK_BITS, position // 8
    if position >= len(level.chunks):
        block = min(block, len(level.ranks) - 1)
    inside = level.continues[block * RANK_BITS // 8 : byte]
    partial = int(level.continues[byte]) & ((1 << position % 8) - 1) if position % 8 else 0
    return int(level.ranks[block]) + int(_ONES[inside].sum()) + partial.bit_count()


def tokens_between(levels: list[Level], start: int, end: int) -> np.ndarray:
    """Tokens ``start`` to ``end`` (exclusive)."""
    out = np.zeros(end - start, np.uint32)
    at = np.arange(end - start)
    for k, level in enumerate(levels):
        if start >= end:
            break
        out[at] |= level.chunks[start:end].astype(np.uint32) << np.uint32(8 * k)
        first = start // 8
        more = np.unpackbits(level.continues[first : (end + 7) // 8], bitorder="little")[start - 8 * first : end - 8 * first].astype(bool)
        at = at[more]
        start = _rank(level, start)
        end = start + len(at)
    return out


def read_levels(levels: list[dict]) -> list[Level]:
    """The levels of one stored segment."""
    return [Level(np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["continues"], np.uint8), np.frombuffer(x["ranks"], "<u4")) for x in levels]


def write_token_files(docs: DataFrame, path: str, tokenizer: str = "word_bpe_49k.json", folder: str | None = None,
                      end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write all ids in ascending
    order of document id below ``path``.

    A null text counts as empty and gives the end id alone.  Rows that share an
    id all stay, ordered by a hash of their text; a null id comes first.  An
    empty table gives a dataset without rows.  Other columns are ignored.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path(tokenizer, folder), drops_space=True).encode
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        starts = [0]

        def segment() -> pa.RecordBatch:
            nonlocal number, before
            levels = [{k: v.tobytes() for k, v in level._asdict().items()} for level in encode_levels(np.concatenate(parts))]
            row = {"part": part, "segment": number, "first_token": before, "n_tokens": starts[-1], "doc_ids": list(doc_ids), "doc_starts": starts[:-1], "levels": levels}
            number, before = number + 1, before + starts[-1]
            doc_ids.clear(), parts.clear()
            starts[:] = [0]
            return pa.RecordBatch.from_pylist([row], _SEGMENT_ARROW)

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column(0).to_pylist(), text_column(batch, "text"), strict=True):
                ids = np.append(encode(text), np.uint32(end_id))
                doc_ids.append(doc_id)
                parts.append(ids)
                starts.append(starts[-1] + len(ids))
                if starts[-1] >= SEGMENT_TOKENS:
                    yield segment()
        if doc_ids:
            yield segment()

    sorted_docs.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


_LEVEL_ARROW = pa.struct([("chunks", pa.binary()), ("continues", pa.binary()), ("ranks", pa.binary())])
_SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL_ARROW)),
])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian 32-bit integers)."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = sorted(segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())  # one row per written partition
    before, offsets = 0, {}
    for part, n in totals:
        offsets[part] = before
        before += n

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                levels = read_levels(row.levels)
                starts = np.asarray(row.doc_starts, np.int64)
                ends = np.append(starts[1:], row.n_tokens)
                sums = [zlib.crc32(tokens_between(levels, s, e).astype("<u4").tobytes()) for s, e in zip(starts, ends, strict=True)]
                yield pd.DataFrame({"doc_id": pd.array(list(row.doc_ids), "Int64"), "start": offsets[row.part] + row.first_token + starts, "n_tokens": ends - starts, "ids_crc32": sums})

    return segments.mapInPandas(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
