"""Word hashes of whole Arrow text columns, computed with NumPy.

Spark deals out the documents; inside a task these helpers hash every word of
a batch at once instead of looping over words in Python.  All hashes are 64
bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is scanned in slices of about this many bytes, which bounds the scratch
#: arrays; a single longer document makes a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def place_factors(size: int) -> np.ndarray:
    """An odd factor for each place of a run of words, so that their order counts."""
    return mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)


def whitespace_table() -> np.ndarray:
    """True for the bytes between words: space and the controls tab to carriage return."""
    table = np.zeros(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def punctuation_table() -> np.ndarray:
    """True for every ASCII byte that is neither a letter nor a digit."""
    table = np.ones(256, dtype=bool)
    table[0x80:] = False
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        table[ord(first) : ord(last) + 1] = False
    return table


def byte_values() -> np.ndarray:
    """A 64-bit value per byte, the same for A-Z as for a-z."""
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(folded + np.uint64(1))


class Words(NamedTuple):
    """Words of a run of documents; document i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of rows: (first row, end row, bytes, row offsets).

    Nulls count as empty texts.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class WordHasher:
    """Hashes the words of text slices; ``separators`` marks the bytes between words."""

    def __init__(self, separators: np.ndarray):
        self.separators = separators
        self.values = byte_values()
        self.values[separators] = 0
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            n = max(n, SLICE_BYTES)
            powers = np.full(n, _BASE, dtype=np.uint64)
            inverses = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
            powers[0] = inverses[0] = 1
            self.powers = np.multiply.accumulate(powers)
            self.inverses = np.multiply.accumulate(inverses)

    def digests(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of the pieces of ``data`` that begin at ``starts``, separators left out."""
        self._grow(len(data))
        return mix(np.add.reduceat(self.values[data] * self.powers[: len(data)], starts) * self.inverses[starts])

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = ~self.separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        closes[edges] = inside[edges]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        hashes = np.zeros(0, dtype=np.uint64)
        if len(starts):
            hashes = self.digests(data, starts)
        return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words: (hashes, first), as in :class:`Words`.

    A document with fewer words has one run, all of them; one without words has none.
    """
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    total = len(hashes)
    runs = np.zeros(total, dtype=np.uint64)
    factors = place_factors(size)
    for i in range(min(size, total)):
        runs[: total - i] += hashes[i:] * factors[i]
    keep = np.zeros(total, dtype=bool)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    spread = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(kept)[:-1])), kept) + np.arange(kept.sum())
    keep[spread] = True
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[first[row] : first[row + 1]]
        runs[first[row]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(runs[keep]), np.concatenate(([0], np.cumsum(kept)))
