"""Vectorised word tables over Arrow text columns.

A batch of texts is one byte buffer.  Words are byte ranges of that buffer,
and a prefix-sum polynomial hash modulo 2**64 gives the hash of any byte range
in constant time, so words, lines and word sequences of a whole batch are
hashed, compared and counted with a handful of numpy calls and no loop over
documents.  White space is space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_BYTES = np.arange(256)
WHITE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Everything but ASCII letters, digits and bytes of non-ASCII characters.
NOT_ALPHANUMERIC = ~(((_BYTES | 0x20) >= 97) & ((_BYTES | 0x20) <= 122) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 128))
AS_IS = _BYTES.astype(np.uint8)
LOWER_CASE = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``n`` positions."""
    if len(_powers[0]) < n:
        size = max(n, MAX_CHUNK_BYTES + 4096)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class Texts:
    """The texts of one chunk as bytes, each followed by a line break."""

    def __init__(self, column: pa.Array, fold: np.ndarray = AS_IS):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        joined = pc.binary_join_element_wise(column, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
        data = joined.buffers()[2]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.bounds = offsets - offsets[0] if len(joined) else np.zeros(1, np.int64)
        self.bytes = raw[offsets[0]:offsets[-1]] if len(joined) else raw[:0]
        self.count = len(joined)
        folded = (self.bytes if fold is AS_IS else fold[self.bytes]).astype(np.uint64)
        folded += np.uint64(1)
        folded *= _power_tables(len(folded))[0][:len(folded)]
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(folded, out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each byte range; equal ranges have equal hashes."""
        h = self._sums[end] - self._sums[start]
        h *= _power_tables(len(self._sums))[1][start]
        return mix(h)

    def ranges(self, separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of bytes that are no separators."""
        inside = np.zeros(len(self.bytes) + 2, bool)
        np.logical_not(separators[self.bytes], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each line."""
        end = np.flatnonzero(self.bytes == 10)
        start = np.empty_like(end)
        if len(end):
            start[0] = 0
            start[1:] = end[:-1] + 1
        return start, end

    def firsts(self, start: np.ndarray) -> np.ndarray:
        """For each text, the index of its first range; one more entry closes the last."""
        return np.searchsorted(start, self.bounds)

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte value over each text."""
        return sums_between(per_byte, self.bounds)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return np.diff(running[bounds])


def owners(firsts: np.ndarray) -> np.ndarray:
    """For each range, the index of the text it lies in."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, in order."""
    count = max(0, len(words) - n + 1)
    h = np.full(count, n, np.uint64)
    for i in range(n):
        h *= np.uint64(_BASE)
        h += words[i:i + count]
        h ^= h >> np.uint64(29)
    return mix(h)


def within(firsts: np.ndarray, total: int, n: int) -> np.ndarray:
    """Which runs of ``n`` words starting at each word end in the same text."""
    ends = np.repeat(firsts[1:], np.diff(firsts))[:max(0, total - n + 1)]
    return np.arange(len(ends)) + n <= ends


def chunks(batch: pa.RecordBatch, column: str, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch whose texts take about ``max_bytes``; a longer text has a slice of its own."""
    if batch.num_rows == 0:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
