"""Data-quality rules. They count and report; they never drop or change a row.

Rules that need a threshold learned from the data (upper outliers) compute it in
a one-row aggregate that is cross-joined back (one row: a proven broadcast size).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.config import REFERENCE_YEAR, ROW_ID, TARGET
from lakhwise.functions.stats import sample_std


def _or(conds):
    return reduce(lambda a, b: a | b, conds)


def _any_true(conds):
    # A null comparison breaks no rule.
    return _or([F.coalesce(c, F.lit(False)) for c in conds])


def check_negative(df: DataFrame, cols: list[str]) -> DataFrame:
    """(name, negatives, nulls) per column; nulls are never negative."""
    aggs = [F.struct(F.count_if(F.col(c) < 0).cast("long").alias("negatives"),
                     F.count_if(F.col(c).isNull()).cast("long").alias("nulls")).alias(c)
            for c in cols]
    return (df.agg(*aggs).unpivot([], cols, "name", "s")
            .select("name", "s.negatives", "s.nulls"))


def check_future_years(df: DataFrame, year_col: str = "Year",
                       ref_year: int = REFERENCE_YEAR) -> DataFrame:
    future = F.count_if(F.col(year_col) > ref_year).cast("long")
    return df.agg(future.alias("future_rows"), (future > 0).alias("any_future"),
                  F.max(year_col).cast("long").alias("max_year"))


def check_price_above(df: DataFrame, price: str = TARGET, showroom: str = "Present_Price") -> DataFrame:
    both = F.col(price).isNotNull() & F.col(showroom).isNotNull()
    return df.agg(F.count_if(both).cast("long").alias("compared"),
                  F.count_if(F.col(price) > F.col(showroom)).cast("long").alias("above"))


def outlier_thresholds(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """One row: mean, sample std and mean + k*std per column (``<c>__mean`` ...)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), sample_std(x).alias(f"{c}__std")]
    stats = df.agg(*aggs)
    return stats.select("*", *[(F.col(f"{c}__mean") + k * F.col(f"{c}__std")).alias(f"{c}__thr")
                               for c in cols])


def check_upper_outliers(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """(name, mean, std, threshold, outliers): values strictly above mean + k*std."""
    thr = outlier_thresholds(df, cols, k)
    counts = (df.select(*cols).crossJoin(F.broadcast(thr))
              .agg(*[F.count_if(F.col(c) > F.col(f"{c}__thr")).cast("long").alias(f"{c}__out")
                     for c in cols]))
    row = thr.crossJoin(counts)
    return (row.select(*[F.struct(F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                                  F.col(f"{c}__thr").alias("threshold"),
                                  F.col(f"{c}__out").alias("outliers")).alias(c) for c in cols])
            .unpivot([], cols, "name", "s")
            .select("name", "s.mean", "s.std", "s.threshold", "s.outliers"))


def quality_verdict(df: DataFrame, ref_year: int = REFERENCE_YEAR) -> DataFrame:
    """All rule counts in one row; only negatives and future years raise the flag."""
    neg = _any_true([F.col("Selling_Price") < 0, F.col("Present_Price") < 0,
                     F.col("Driven_kms") < 0])
    cols = ["Selling_Price", "Present_Price", "Driven_kms"]
    thr = outlier_thresholds(df, cols)
    counts = (df.crossJoin(F.broadcast(thr)).agg(
        F.count_if(neg).cast("long").alias("negative_values"),
        F.count_if(F.col("Year") > ref_year).cast("long").alias("future_rows"),
        F.count_if(F.col("Selling_Price") > F.col("Present_Price")).cast("long").alias("above_showroom"),
        reduce(lambda a, b: a + b, [F.count_if(F.col(c) > F.col(f"{c}__thr")) for c in cols])
        .cast("long").alias("outliers")))
    return counts.withColumn("unusual_found",
                             (F.col("negative_values") > 0) | (F.col("future_rows") > 0))


def null_cells(df: DataFrame) -> F.Column:
    """Aggregate: total null cells over all columns of ``df``."""
    return reduce(lambda a, b: a + b,
                  [F.count_if(F.col(c).isNull()) for c in df.columns]).cast("long")


def cleaning_summary(raw: DataFrame, ft: DataFrame) -> DataFrame:
    """Rows, columns and null cells before and after building the feature table."""
    before = raw.agg(F.count(F.lit(1)).cast("long").alias("rows_before"),
                     null_cells(raw).alias("missing_before"))
    after = ft.agg(F.count(F.lit(1)).cast("long").alias("rows_after"),
                   null_cells(ft).alias("missing_after"))
    return (before.crossJoin(after).select(
        "rows_before", F.lit(len(raw.columns)).cast("long").alias("columns_before"),
        "missing_before", (F.col("rows_before") - F.col("rows_after")).alias("repeats_removed"),
        "rows_after", F.lit(len(ft.columns)).cast("long").alias("columns_after"), "missing_after"))


def check_target_preserved(raw: DataFrame, kept: DataFrame, target: str = TARGET,
                           id_col: str = ROW_ID) -> DataFrame:
    """Each kept row's target equals the raw row with the same id (null matches null)."""
    r = raw.select(id_col, F.col(target).alias("__raw"))
    joined = kept.select(id_col, target).join(r, id_col, "left")
    matched = F.count_if(F.col(target).eqNullSafe(F.col("__raw"))).cast("long")
    return joined.agg(F.count(F.lit(1)).cast("long").alias("kept"), matched.alias("matched")) \
        .withColumn("preserved", F.col("kept") == F.col("matched"))
