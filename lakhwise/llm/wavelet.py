"""Wavelet matrix: a sequence of whole numbers as bit-planes with rank and select.

Plane by plane, from the highest bit, the sequence is split into the numbers with a 0
there, then those with a 1, each in their old order. A position can be followed down
through the planes by counting bits (which yields its number), and up again by finding
the n-th bit (which yields every place of a number). The planes take as many bits as the
numbers do; the counts beside them are made when a matrix is loaded.
"""

from __future__ import annotations

import numpy as np


class BitPlane:
    """Bits in 64-bit words, with the number of ones before each word."""

    def __init__(self, packed: np.ndarray, length: int):
        self.length, self.packed = length, packed
        words = np.zeros(length // 64 + 1, ">u8")
        words.view(np.uint8)[:len(packed)] = packed
        self.words = words.astype(np.uint64)
        self.before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])
        self.zeros = length - int(self.before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.length).astype(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (63 - (at & 63)).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        head = self.words[at >> 6] >> np.uint64(1) >> (63 - (at & 63)).astype(np.uint64)
        return self.before[at >> 6] + np.bitwise_count(head)

    def select(self, nth: np.ndarray, one: bool) -> np.ndarray:
        """Position of the n-th (from 0) one or zero."""
        before = self.before if one else np.arange(len(self.before)) * 64 - self.before
        word = np.searchsorted(before, nth, "right") - 1
        held = self.words[word] if one else ~self.words[word]
        bits = np.unpackbits(held.astype(">u8").view(np.uint8)).reshape(-1, 64)
        inside = np.cumsum(bits, axis=1, dtype=np.int8) > (nth - before[word])[:, None]
        return word * 64 + inside.argmax(axis=1)


class WaveletMatrix:
    """Numbers below ``2 ** len(planes)``; positions count from 0."""

    def __init__(self, planes: list[BitPlane], length: int):
        self.planes, self.length = planes, length

    @classmethod
    def build(cls, numbers: np.ndarray, bits: int) -> WaveletMatrix:
        planes, numbers = [], numbers.astype(np.min_scalar_type((1 << bits) - 1))
        for shift in range(bits - 1, -1, -1):
            ones = numbers & numbers.dtype.type(1 << shift) != 0
            planes.append(BitPlane(np.packbits(ones), len(numbers)))
            # Taking by position is several times as fast as by a mask.
            numbers = np.concatenate([numbers.take(np.flatnonzero(~ones)), numbers.take(np.flatnonzero(ones))])
        return cls(planes, len(numbers))

    def numbers(self) -> np.ndarray:
        """The whole sequence, put together from the lowest plane upwards."""
        out = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            ones = plane.bits()
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[:plane.zeros]
            above[np.flatnonzero(ones)] = out[plane.zeros:] | out.dtype.type(1 << shift)
            out = above
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given positions."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane in self.planes:
            one, rank = plane.get(at), plane.rank(at)
            out = out << 1 | one
            at = np.where(one, plane.zeros + rank, at - rank)
        return out

    def _range(self, number: int, first: int, last: int) -> tuple[int, int]:
        """Where the number's occurrences from ``first`` up to ``last`` lie below the last plane."""
        if number >> len(self.planes) or number < 0:
            return 0, 0
        ends = np.array([first, last])
        for shift, plane in zip(range(len(self.planes) - 1, -1, -1), self.planes):
            rank = plane.rank(ends)
            ends = plane.zeros + rank if number >> shift & 1 else ends - rank
        return int(ends[0]), int(ends[1])

    def count(self, number: int, first: int = 0, last: int | None = None) -> int:
        """How often a number occurs from ``first`` up to, not including, ``last``."""
        low, high = self._range(number, first, self.length if last is None else last)
        return high - low

    def positions(self, number: int) -> np.ndarray:
        """Every position of a number, in ascending order."""
        at = np.arange(*self._range(number, 0, self.length))
        for shift, plane in enumerate(reversed(self.planes)):
            one = bool(number >> shift & 1)
            at = plane.select(at - plane.zeros if one else at, one)
        return at
