"""Vectorised 64-bit hashes of words and of runs of words, straight from Arrow text columns."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.empty((2, size), np.uint64)
    both[:, 0] = 1
    both[0, 1:], both[1, 1:] = BASE, INVERSE
    np.multiply.accumulate(both, axis=1, out=both)
    return both[0], both[1]


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, equal for equal runs wherever they lie."""
    power, inverse = _powers(1 << int(len(values) + 1).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * np.uint64(BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # constants of the SplitMix64 finaliser
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words of a text column: where they lie in its bytes, and which belong to each row."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # row i has the words rows[i] to rows[i + 1]

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        """One hash for each word."""
        return self.prefix_hashes(1 << 62)

    def prefix_hashes(self, size: int) -> np.ndarray:
        """A hash of the first ``size`` bytes of each word, computed block by block so that memory stays bounded."""
        out, first = np.empty(len(self.starts), np.uint64), 0
        ends = self.ends if size > 1 << 40 else np.minimum(self.ends, self.starts + size)
        while first < len(out):
            low = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, low + BLOCK_BYTES)))
            values = self.data[low : self.ends[last - 1]].astype(np.uint64) + np.uint64(1)
            out[first:last] = hash_runs(values, self.starts[first:last] - low, ends[first:last] - low)
            first = last
        return out

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every run of ``size`` words inside one row, and the row of each."""
        counts = np.maximum(np.diff(self.rows) - size + 1, 0)
        row = np.repeat(np.arange(len(counts)), counts)
        return np.arange(len(row)) - (np.cumsum(counts) - counts)[row] + self.rows[row], row


def find_words(texts: pa.Array, normal: np.ndarray | None = None) -> Words:
    """The words of a string column; a null text has none. ``normal`` maps each byte to the one it counts as."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.empty(0, np.uint8)
    data = data if normal is None else normal[data]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    first, last = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
    # Texts follow each other without a gap: a word that reaches a border ends there, and another may begin.
    border = offsets[1:-1]
    border = border[(border > 0) & (border < len(data))]
    border = border[inside[border] & inside[border + 1]]
    first[border] = last[border] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
