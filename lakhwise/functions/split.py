"""Repeatable hold-out assignment from a hash of the seed and the row id.

``randomSplit`` depends on partitioning; this rule depends only on the row id,
so a rerun, a repartition or a different cluster puts every row on the same side.
h = integer value of the first 8 hex digits of md5('<seed>:<row_id>');
a row is a test row when h mod 100 < test_percent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakhwise.config import SPLIT_SEED, TEST_PERCENT


def split_hash(row_id: str | Column = "row_id", seed: int = SPLIT_SEED) -> Column:
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), rid.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_test(row_id: str | Column = "row_id", seed: int = SPLIT_SEED,
            test_percent: int = TEST_PERCENT) -> Column:
    return (split_hash(row_id, seed) % 100) < test_percent
