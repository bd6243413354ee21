"""A bit set of hashed keys, small enough to send to every task.

It lets rows without any wanted key pass by before they are shuffled. It never misses a
wanted key; the few others that it lets through are sorted out by the join behind it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key, from a set of 2 MB up to one of 32 MB. A fuller set only lets more rows through.
BITS_A_KEY = 16
MOST_BITS = 1 << 28
LEAST_BITS = 1 << 24


class BitSet:
    """Bits in bytes, lowest first; their number is a power of two."""

    def __init__(self, packed: np.ndarray):
        self.packed, self.mask = packed, np.uint64(8 * len(packed) - 1)

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> BitSet:
        """The set of the whole numbers in column ``key``, of which there are about ``count``."""
        size = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_A_KEY * count - 1).bit_length()))
        parts = (keys.select((F.col("key").bitwiseAND(F.lit(size - 1)) + 1).alias("bit"))
                 .groupBy(F.expr("bitmap_bucket_number(bit)").alias("part"))
                 .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")).collect())
        packed = np.zeros(size // 8, np.uint8)
        for part, bits in parts:
            packed[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
        return cls(packed)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key (unsigned 64-bit) may be in the set."""
        at = keys & self.mask
        return (self.packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
