"""Words of raw UTF-8 texts as NumPy arrays, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space and the five control characters from tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Longest stretch of text hashed at once, so that a very long text needs no large arrays.
_BLOCK = 1 << 19
_PRIME = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal low bits mean nothing."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse modulo 2**64, raised to 0 .. n-1."""
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        base = np.full(size, _PRIME, np.uint64)
        back = np.full(size, pow(_PRIME, -1, 1 << 64), np.uint64)
        base[0] = back[0] = 1
        _powers, _inverse = np.cumprod(base), np.cumprod(back)
    return _powers, _inverse


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text; ``lower`` folds A-Z."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        first = starts[i]
        part = data[first:ends[j - 1]]
        if lower:
            part = LOWER[part]
        up, down = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=total[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((total[e] - total[s]) * down[s])
        i = j
    return out


def words_of_texts(texts: list[bytes | None], lower: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word hashes of many texts, several texts at once: the hashes, and where
    each text's words start, with their total number at the end."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end] or b"") <= _BLOCK):
            size += len(texts[end] or b"") + 1
            end += 1
        joined = b"\n".join(text or b"" for text in texts[at:end])
        offsets = np.cumsum([0, *(len(text or b"") + 1 for text in texts[at:end])])
        yield word_hashes(joined, lower), np.searchsorted(word_bounds(np.frombuffer(joined, np.uint8))[0], offsets)
        at = end


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; of the whole text if it has fewer; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - size + 1 + k]
    return mix(total)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the 64-bit values from each start up to its end."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def text_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    column = batch.column(batch.schema.get_field_index(name))
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end
