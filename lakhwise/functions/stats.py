"""Aggregate expressions whose textbook definitions differ from Spark's defaults.

* Pearson correlation that skips nulls pair by pair and yields NULL (never an
  error) for fewer than two pairs or a constant side.
* Bias-corrected sample skewness (Spark's ``skewness`` is the population form).

A column is constant when its minimum equals its maximum. Its computed variance need not be
exactly 0: sums of 0.1, say, are rounded differently in every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Uses the co-moment aggregates, which already drop a pair when either side is
    null; a constant side gives NULL.
    The result is clamped to [-1, 1] against rounding.
    """
    a, b = _col(a), _col(b)
    r = F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))
    # least/greatest skip NULL, so clamp only a defined value.
    both = a.isNotNull() & b.isNotNull()
    varies = [F.min(F.when(both, x)) < F.max(F.when(both, x)) for x in (a, b)]
    return F.when(varies[0] & varies[1] & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pair_count(a: str | Column, b: str | Column) -> Column:
    """Number of rows where both sides are non-null."""
    return F.regr_count(_col(a), _col(b))


def unbiased_skewness(c: str | Column) -> Column:
    """Sample skewness with the bias correction ``sqrt(n(n-1)) / (n-2)``.

    NULL below three values; 0.0 for a constant column.
    """
    c = _col(c).cast("double")
    n = F.count(c)
    g1 = F.skewness(c)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.min(c) == F.max(c), F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def sample_std(c: str | Column) -> Column:
    """Sample standard deviation (divisor n-1); NULL below two values."""
    return F.stddev_samp(_col(c).cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def without_nan(df: DataFrame) -> DataFrame:
    """``df`` with NaN as null in every double column."""
    return df.withColumns({c: nan_to_null(c) for c, kind in df.dtypes if kind == "double"})
