"""Array views of Arrow text columns: words, lines and hashes of slices.

Texts are handled as UTF-8 bytes. Words are maximal runs of characters other
than space, tab, line feed, vertical tab, form feed and carriage return; all of
these are single bytes, so bytes suffice to find them. A null text counts as
empty. Documents are taken in chunks of a few megabytes, which bounds the memory
of a task; a longer document is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal values stay equal and others look random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16) + 1, base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:n]


class Hasher:
    """Hashes of slices of a sequence of 64-bit codes, from one pass of prefix sums."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of every slice of ``size`` codes, by start."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:n]) * _power(_INVERSE, n))


@dataclass
class Texts:
    """Some documents' bytes, one after another; document i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray
    rows: slice

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs of True, cut where a document ends."""
        change = np.ones(len(inside) + 1, bool)
        np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
        change[self.bounds] = True
        at = np.flatnonzero(change)
        keep = inside[at[:-1]]
        return at[:-1][keep], at[1:][keep]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self._runs(~WHITE[self.data])

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Document i has the words word_bounds[i] to word_bounds[i + 1]."""
        return np.searchsorted(self.words[0], self.bounds)

    def word_codes(self, lower: bool) -> np.ndarray:
        codes = BYTE_CODES[LOWER[self.data] if lower else self.data]
        return Hasher(codes).of(*self.words)

    def total(self, counted: np.ndarray) -> np.ndarray:
        """Sum of a value per byte within each document."""
        sums = np.zeros(len(counted) + 1, np.int64)
        np.cumsum(counted, out=sums[1:])
        return np.diff(sums[self.bounds])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item of consecutive groups with these bounds, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column, a few megabytes at a time."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], slice(first, last))
        first = last


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether a window of ``size`` items that begins here stays within its group, for every item."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(bounds[-1]) + size <= ends


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in at least one of the given ranges."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
