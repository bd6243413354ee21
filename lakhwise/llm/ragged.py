"""Whole texts as flat byte arrays, so tasks scan words and lines with NumPy.

An Arrow string column already holds its texts back to back in one buffer. ``slabs``
cuts that buffer into pieces of half a megabyte (a longer text forms a piece of its
own), and ``runs`` and ``run_hashes`` find and hash all words or lines of a piece at
once. Memory is bounded by the piece, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 19
#: Powers that stay in memory; a longer piece gets its own for as long as it is hashed.
KEPT_POWERS = 1 << 20
NEWLINE = 0x0A
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Slab:
    """Texts ``first .. first + len(begin) - 1`` of a column, each followed by a newline."""

    first: int
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def __len__(self) -> int:
        return len(self.begin)


def slabs(column: pa.Array, max_bytes: int = SLAB_BYTES) -> Iterator[Slab]:
    """Cut a string column into pieces; a null counts as an empty text."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + max_bytes, "right")) - 1)
        cut = at[i:j + 1] - at[i]
        ends = cut[1:] + np.arange(j - i)
        yield Slab(i, np.insert(flat[at[i]:at[j]], cut[1:], NEWLINE),
                   np.concatenate([[0], ends[:-1] + 1]), ends)
        i = j


def byte_table(members: bytes) -> np.ndarray:
    """Lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE = byte_table(b" \t\n\x0b\x0c\r")
NOT_SPACE = ~SPACE
NOT_NEWLINE = ~byte_table(b"\n")
#: Digits, ASCII letters and every character outside ASCII.
ALNUM = byte_table(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


@dataclass
class Runs:
    """Maximal runs of member bytes; text ``d`` owns ``start[row[d]:row[d + 1]]``."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row) - 1), self.counts)


def runs(slab: Slab, members: np.ndarray) -> Runs:
    """All runs of bytes in ``members`` (which must exclude the newline)."""
    inside = members[slab.data]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    row = np.concatenate([np.searchsorted(start, slab.begin), [len(start)]])
    return Runs(start, end, row)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    step = np.full(n, base, np.uint64)
    step[0] = 1
    return np.multiply.accumulate(step)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def run_hashes(slab: Slab, found: Runs, fold_case: bool) -> np.ndarray:
    """64-bit hash of each run's bytes, with A-Z as a-z if ``fold_case``.

    A polynomial in an odd base: prefix sums give every run's value at once, and the
    base's inverse moves it to position 0.
    """
    base = int(_ODD)
    powers, size = _powers, KEPT_POWERS
    if len(slab.data) > size:
        powers, size = _powers.__wrapped__, len(slab.data)
    sums = np.zeros(len(slab.data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[slab.data] * powers(size, base)[:len(slab.data)], out=sums[1:])
    inverse = powers(size, pow(base, -1, 1 << 64))
    return mix((sums[found.end] - sums[found.start]) * inverse[found.start])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words; entry ``i`` starts at word ``i``."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _ODD + words[k:k + n]
    return mix(total)


def per_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sum of a run-level array for each text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[row[1:]] - sums[row[:-1]]


def ragged(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Flat values and row offsets as an Arrow list column."""
    flat = pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat)
