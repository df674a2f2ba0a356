"""Vectorised text primitives over Arrow string buffers.

Tasks see a batch of documents as one byte buffer with offsets. Words, lines,
shingles and substrings are handled as positions in that buffer, and a
substring is named by a 64-bit polynomial hash that depends only on its bytes.
Batches are cut into slices of about ``SLICE_BYTES`` so that the working
arrays fit a processor's cache; one document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INV = pow(_BASE, -1, 1 << 64)
_MIX1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX2 = np.uint64(0xC4CEB9FE1A85EC53)
_S33, _S29 = np.uint64(33), np.uint64(29)

#: A random 64-bit value for each byte value.
BYTE_CODES = np.random.default_rng(20250101).integers(0, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = h ^ (h >> _S33)
    h *= _MIX1
    h ^= h >> _S29
    h *= _MIX2
    h ^= h >> _S33
    return h


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.up.size:
            size = max(n, 1 << 16)
            for name, base in (("up", _BASE), ("down", _BASE_INV)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class ByteHash:
    """Hashes of any substring of a byte buffer in constant time each."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _POWERS.upto(data.size + 1)
        self._sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[:-1], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each [start, end); equal bytes give equal hashes."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes, by start."""
        n = self._sums.size - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n] + np.uint64(width))


@dataclass
class Slice:
    """Consecutive documents of a batch: rows [first, last), their bytes and byte offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string or binary column into slices; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        own = offsets[first : last + 1]
        yield Slice(first, last, data[own[0] : own[-1]], own - own[0])
        first = last


#: ASCII white space: the characters that end a word.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, document) of the maximal runs of flagged bytes; none crosses documents."""
    if not inside.size:
        none = np.zeros(0, np.int64)
        return none, none, none
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < inside.size)]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def words(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, document) of the words: maximal runs without ASCII white space."""
    return runs(~SPACE[part.data], part.offsets)


def shingles(word_hash: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, document) of every run of ``width`` consecutive words of one document, by first word."""
    n = word_hash.size - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, doc.dtype)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total *= np.uint64(_BASE)
        total += word_hash[i : i + n]
    whole = doc[:n] == doc[width - 1 :]
    return mix(total[whole]), doc[:n][whole]
