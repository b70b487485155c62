"""Hashes of words and of runs of words, computed for whole Arrow columns at once.

A word is a maximal run of characters other than ASCII white space.  Hashes are 64-bit prefix sums
of byte codes, so a window of any width costs two look-ups, and nothing loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# codes hashed at a time
BLOCK = 1 << 20
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[0]))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n; only tables for a usual block are kept."""
    if base in _powers and len(_powers[base][0]) >= n:
        forward, back = _powers[base]
        return forward[:n], back[:n]
    made = []
    for factor in (base, pow(base, -1, 1 << 64)):
        table = np.full(max(n, BLOCK + 1), factor, np.uint64)
        table[0] = 1
        made.append(np.multiply.accumulate(table, out=table))
    if n <= BLOCK + 1:
        _powers[base] = tuple(made)
    return made[0][:n], made[1][:n]


def _hash_codes(codes: Callable[[int, int], np.ndarray], starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Position-independent hashes of the ranges of codes from ``starts`` to ``ends``, both ascending.

    ``codes`` gives the codes between two places.  They are taken block by block, to bound the arrays made of them.
    """
    found = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        first = int(starts[a])
        b = max(a + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        part = codes(first, int(ends[b - 1]))
        forward, back = _power_tables(base, len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * forward[:-1], out=sums[1:])
        begin = starts[a:b] - first
        found[a:b] = mix((sums[ends[a:b] - first] - sums[begin]) * back[begin])
        a = b
    return found


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges data[start:end], in ascending order; equal ranges have equal hashes wherever they stand."""
    return _hash_codes(lambda a, b: _BYTE_CODES[data[a:b]], starts, ends, _BASES[0])


@dataclass
class Words:
    """Hashes of the words of several texts; text i owns words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``width`` words that lie within one text."""
        lasts = np.repeat(self.first[1:], self.counts())
        starts = np.flatnonzero(np.arange(len(self.hashes)) + width <= lasts)
        return starts, _hash_codes(lambda a, b: self.hashes[a:b], starts, starts + width, _BASES[1])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """The words of every text in ``column``; ``lower`` reads A-Z as a-z."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_WHITE_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    codes = _LOWER_CODES if lower else _BYTE_CODES
    return Words(_hash_codes(lambda a, b: codes[data[a:b]], starts, ends, _BASES[0]), np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``most_bytes``, to bound the arrays made of them."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
