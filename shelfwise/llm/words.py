"""Words and shingles of many texts at once, as numpy arrays over Arrow string buffers.

Texts are lower-cased in A-Z only and words are runs of anything but ASCII
white space.  Both rules act on single bytes, so whole batches are handled
without creating one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_500_000
SLICE_ROWS = 2_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most SLICE_ROWS rows and ``most`` bytes of ``column`` (one row may hold more)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = buffer_of(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
            end = min(max(end, start + 1), start + SLICE_ROWS, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def buffer_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry closes the last)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def lowered(raw: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z in lower case."""
    return _LOWER[raw]


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each text's words begin in that list."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mixing function)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, taken from running sums."""
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * _power(_BASE, len(raw)), out=total[1:])
    inverse = _power(pow(_BASE, -1, 2**64), len(raw) + 1)
    return mixed((total[ends] - total[starts]) * inverse[starts])


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    A text with fewer than ``width`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    counts = np.diff(first)
    number = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(number)))
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], number) + np.repeat(first[:-1], number)
    last = np.repeat(first[1:], number)
    values = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(width):
        values += np.where(at + k < last, padded[at + k] * factors[k], factors[k])
    values = mixed(values)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[begin[:-1][number > 0]] = True
    return values[fresh], np.concatenate(([0], np.cumsum(fresh)))[begin]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingles`` of whole texts, lower-cased in A-Z."""
    raw, offsets = buffer_of(texts)
    raw = lowered(raw)
    starts, ends, first = word_bounds(raw, offsets)
    return shingles(word_hashes(raw, starts, ends), first, width)
