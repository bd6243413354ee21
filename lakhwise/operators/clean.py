"""Gap filling with whole-table statistics.

Fill values come from one aggregate (one row), cross-joined back as a broadcast
of exactly one row; the filled table is produced in the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.operators.profile import long_values
from lakhwise.operators.quantiles import grouped_quantiles


def medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: exact median (mean of the two middle values when even) per column."""
    q = grouped_quantiles(long_values(df, cols), ["name"], "value", [0.5])
    return q.agg(*[F.max(F.when(F.col("name") == c, F.col("q")[0])).alias(c) for c in cols])


def modes_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(name, fill, count): most frequent non-null value; the smallest wins a tie.

    Counting is a distributed grouped aggregate per (column, value); the choice
    per column is a ``min_by`` over (-count, value), merged map-side.
    """
    lv = long_values(df, cols, "string").filter(F.col("value").isNotNull())
    counts = lv.groupBy("name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = F.struct((-F.col("count")).alias("nc"), F.col("value").alias("v"))
    return counts.groupBy("name").agg(F.min_by("value", order).alias("fill"),
                                      F.max("count").cast("long").alias("count"))


def modes_row(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the mode of each column under the column's own name."""
    m = modes_long(df, cols)
    return m.agg(*[F.max(F.when(F.col("name") == c, F.col("fill"))).alias(c) for c in cols])


def fill_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Nulls in ``cols`` take the column's median; filled columns become DOUBLE."""
    m = medians(df, cols).select(*[F.col(c).alias(f"__m_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(m))
    return joined.select(*[F.coalesce(F.col(c).cast("double"), F.col(f"__m_{c}")).alias(c)
                           if c in cols else F.col(c) for c in df.columns])


def fill_mode(df: DataFrame, cols: list[str], fitted_on: DataFrame | None = None) -> DataFrame:
    """Nulls in ``cols`` take the column's most frequent value (in ``fitted_on``, if given);
    nothing is trimmed."""
    m = modes_row(df if fitted_on is None else fitted_on, cols).select(*[F.col(c).alias(f"__m_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(m))
    return joined.select(*[F.coalesce(F.col(c), F.col(f"__m_{c}")).alias(c)
                           if c in cols else F.col(c) for c in df.columns])
