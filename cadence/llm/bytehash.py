"""Vectorised hashing of byte ranges and words inside Arrow batches.

A range's hash comes from prefix sums of ``code(byte) * base ** position`` modulo 2**64, so
every range of a text costs two look-ups after one pass over it. The same content gives the
same hash at any position. Byte codes are random 64-bit numbers and results are mixed at the
end, which keeps accidental collisions as rare as for any 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverse
    if len(_powers) < n:
        size = max(1 << 16, 1 << int(n - 1).bit_length())
        steps = np.full((2, size), _BASE, dtype=np.uint64)
        steps[1] = pow(_BASE, -1, 2**64)
        steps[:, 0] = 1
        _powers, _inverse = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers, _inverse


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Ranges:
    """Hashes of arbitrary byte ranges of one array."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * powers[: len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def fixed(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from every position that has so many."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def text_chunks(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most`` bytes (one row at least).

    Yields the first row's index, the run's UTF-8 bytes and its row offsets; nulls are empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most, side="right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, A-Z lower-cased, and where each text's words begin.

    A word is a run of bytes other than space and the control characters 9 to 13; it never
    crosses from one text into the next.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Ranges(_LOWER[data]).hash(first, last), np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` words from every position; of the whole sequence if it is shorter."""
    width = min(width, len(words))
    total = np.zeros(max(0, len(words) - width + 1) if width else 0, dtype=np.uint64)
    for k in range(width):
        total = mix(total + words[k : k + len(total)] + np.uint64(k + 1))
    return total
