"""Packing documents into training sequences of fixed length.

How full the sequences get depends only on how many pieces there are of each
length, and that histogram has the same size for any corpus.  So the fillings
are searched on the histogram, each is used as often as the counts allow, and
every piece then finds its sequence by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.encoding import encoder, tokenizer_path
from stockpulse.llm.storage import stored
from stockpulse.llm.texts import slices, text_column

SEQUENCE_TOKENS = 2048
#: Branches that the search for fewer sequences tries at most.
SEARCH_STEPS = 2000


class Filling(NamedTuple):
    """Lengths that share a sequence, and how many sequences are filled so."""

    lengths: tuple[int, ...]
    times: int


def _reachable(counts: np.ndarray, room: int) -> int:
    """The sums up to ``room`` that pieces can make, as a bit set."""
    sums, mask = 1, (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1]).tolist():
        left, step = min(int(counts[length]), room // length), 1
        while left:
            step = min(step, left)
            sums |= sums << (step * length) & mask
            left -= step
            step *= 2
    return sums


def completions(counts: np.ndarray, room: int, waste: int) -> Iterator[tuple[int, ...]]:
    """The undominated fillings of ``room`` that leave at most ``waste`` of it empty, fullest first.

    A filling is dominated if a piece outside it could take the place of one or
    several of its pieces without more waste: what it replaces is easier to
    place elsewhere.
    """

    def exactly(target: int, length: int, left: np.ndarray, chosen: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        if not target:
            yield chosen
            return
        for n in np.flatnonzero(left[: min(length, target) + 1])[::-1].tolist():
            left[n] -= 1
            if _reachable(left[: n + 1], target - n) >> (target - n) & 1:
                yield from exactly(target - n, n, left, (*chosen, n))
            left[n] += 1

    sums = _reachable(counts, room)
    for total in range(room, max(0, room - waste) - 1, -1):
        if sums >> total & 1:
            for filling in exactly(total, room, counts.copy(), ()):
                if not _dominated(filling, counts, room - total):
                    yield filling


def _dominated(filling: tuple[int, ...], counts: np.ndarray, waste: int) -> bool:
    parts, several, one = Counter(filling), 0, 0  # sums of one piece and of more, as bit sets
    for n in filling:
        several |= (several | one) << n
        one |= 1 << n
    for m in np.flatnonzero(counts[: sum(filling) + waste + 1]).tolist():
        if counts[m] > parts[m] and (several >> max(0, m - waste) & (1 << min(waste, m) + 1) - 1 or one >> max(0, m - waste) & (1 << min(waste, m)) - 1):
            return True
    return False


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Best-fit decreasing: each sequence takes the largest piece that still fits."""
    left, out = counts.copy(), []
    while left.any():
        room, chosen = capacity, []
        trial = left.copy()
        while (fit := np.flatnonzero(trial[: room + 1])).size:
            chosen.append(int(fit[-1]))
            trial[fit[-1]] -= 1
            room -= chosen[-1]
        out.append(_use(left, chosen))
    return out


def _use(left: np.ndarray, chosen: list[int], most: int | None = None) -> Filling:
    """Take a filling as often as the counts allow, or ``most`` times."""
    need = Counter(chosen)
    times = min([int(left[n]) // k for n, k in need.items()] + ([] if most is None else [most]))
    for n, k in need.items():
        left[n] -= k * times
    return Filling(tuple(chosen), times)


def plan_fillings(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Fillings for ``counts[n]`` pieces of n tokens, in as few sequences as found.

    Bin completion by branch and bound: the branches are the undominated fillings
    around the largest piece left, each taken as often as possible or once.  A
    branch is left when its waste means that it can't beat the best packing so
    far, which is best-fit decreasing at first.  The search ends when no packing
    can have fewer sequences, or after ``steps`` branches.
    """
    best = best_fit(counts, capacity)
    size = lambda fillings: sum(f.times for f in fillings)
    tokens = lambda left: int((left * np.arange(len(left))).sum())
    # the tokens fill so many sequences, and pieces of more than half a sequence need one each
    least = lambda left: max(-(-tokens(left) // capacity), int(left[capacity // 2 + 1 :].sum()))

    def branches(left: np.ndarray, used: int) -> Iterator[tuple[Filling, np.ndarray]]:
        largest = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[largest] -= 1
        for rest in completions(others, capacity - largest, (size(best) - 1 - used) * capacity - tokens(left)):
            for most in (None, 1):
                after = left.copy()
                filling = _use(after, [largest, *rest], most)
                yield filling, after
                if filling.times == 1:
                    break

    path: list[Filling] = []
    open_branches = [branches(counts, 0)] if size(best) > least(counts) else []
    while open_branches and steps:
        found = next(open_branches[-1], None)
        if found is None:
            open_branches.pop()
            path = path[: len(open_branches) - 1]
            continue
        steps -= 1
        filling, left = found
        path = [*path[: len(open_branches) - 1], filling]
        if size(path) + least(left) >= size(best):
            continue
        if left.any():
            open_branches.append(branches(left, size(path)))
            continue
        best = list(path)
        if size(best) == least(counts):
            break
    return best


class _Slots(NamedTuple):
    """For each length, runs of ranks that one filling takes, sorted by length and rank."""

    keys: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


_RANKS = np.int64(1 << 48)


def _slots(fillings: list[Filling]) -> _Slots:
    rows, taken, sequence = [], Counter(), 0
    for lengths, times in fillings:
        offset = 0
        for n, each in sorted(Counter(lengths).items(), reverse=True):
            rows.append((n * int(_RANKS) + taken[n], each, sequence, offset))
            taken[n] += each * times
            offset += each * n
        sequence += times
    return _Slots(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def token_pieces(docs: DataFrame, tokenizer: str, folder: str | None, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's ids cut to at most ``capacity``: only the first piece may
    be shorter.  ``slot`` numbers a task's pieces of one length."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path(tokenizer, folder), drops_space=False).encode
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), text_column(batch, "text"), strict=True):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                end = len(ids) % capacity or capacity
                start = piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end]), part, seen[end - start]))
                    seen[end - start] += 1
                    start, end, piece = end, end + capacity, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_ARROW.types, strict=True)], schema=_PIECE_ARROW)

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, slot bigint")


_PIECE_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()), ("slot", pa.int64())])


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None, end_id: int = 0,
                   capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text is its
    end id alone; rows that repeat are packed each; an empty table gives no
    rows; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, folder, end_id, capacity, id_col, text_col), "token-pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    slots = _slots(plan_fillings(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            at = np.searchsorted(slots.keys, length * _RANKS + rank, side="right") - 1
            turn, nth = np.divmod(rank - slots.keys[at] % _RANKS, slots.each[at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slots.sequence[at] + turn), pa.array(slots.offset[at] + nth * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return (
        pieces.join(before, ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("slot")).alias("rank"))
        .mapInArrow(places, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    )
