"""Joins that stay balanced when one key holds a large share of the rows.

The large side gets a salt from a hash of a per-row column (deterministic, so a
retried task sees the same salt); the small side, one row per key, is repeated
once per salt value. Rows of a hot key then spread over ``salts`` tasks, whatever
join strategy the planner picks, and the small side grows only ``salts``-fold.
Where the small side may have about as many rows as the large one, a plain join is
better: Spark splits its skewed partitions without repeating any row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32


def salted_join(large: DataFrame, small: DataFrame, on: list[str] | list[Column],
                salt_from: str, salts: int = DEFAULT_SALTS, how: str = "inner",
                small_keys: list[str] | None = None) -> DataFrame:
    """Join ``large`` to ``small`` on ``on`` with ``salts`` salt values.

    ``on`` is a list of shared column names, or (with ``small_keys`` naming the
    small side's key columns) a list of join conditions. ``how`` is 'inner' or
    'left' (the large side is kept whole).
    """
    big = large.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)).cast("int"))
    # Not exploded: Spark takes an exploded table to be as small as before and may broadcast all its copies.
    rep = small.crossJoin(F.broadcast(small.sparkSession.range(salts).select(F.col("id").cast("int").alias("__salt"))))
    if all(isinstance(c, str) for c in on):
        return big.join(rep, [*on, "__salt"], how).drop("__salt")
    cond = [*on, big["__salt"] == rep["__salt"]]
    return big.join(rep, cond, how).drop(big["__salt"]).drop(rep["__salt"])
