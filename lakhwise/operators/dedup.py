"""Whole-row duplicates of a feed that carries an arrival id.

Two rows are copies when they are equal in every column except the id, nulls
equal to nulls and text compared exactly. Grouping on all value columns keeps
the plan to one hash aggregate: the partial (map-side) aggregate collapses
copies before the shuffle, so even a group holding a large share of the feed
sends one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.config import REFERENCE_YEAR, ROW_ID

# Salt values for joining copy groups back to the feed.
DUP_SALTS = 32


def value_columns(df: DataFrame, id_col: str = ROW_ID) -> list[str]:
    return [c for c in df.columns if c != id_col]


def dedup_keep_first(df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """One row per group of copies, keeping the smallest id; values unchanged."""
    cols = value_columns(df, id_col)
    kept = df.groupBy(*cols).agg(F.min(id_col).alias(id_col))
    return kept.select(*df.columns)


def add_age(df: DataFrame, year_col: str = "Year", ref_year: int = REFERENCE_YEAR,
            name: str = "Car_Age") -> DataFrame:
    """Vehicle age against a fixed reference year; NULL when the year is NULL."""
    return df.withColumn(name, (F.lit(ref_year) - F.col(year_col)).cast("long"))


def feature_table(listings: DataFrame, id_col: str = ROW_ID,
                  ref_year: int = REFERENCE_YEAR) -> DataFrame:
    """The feed without copies (first arrival kept) plus ``Car_Age``.

    Nothing is filled, trimmed or filtered.
    """
    return add_age(dedup_keep_first(listings, id_col), ref_year=ref_year)


def group_sizes(df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """Each distinct row with its number of copies and first id."""
    cols = value_columns(df, id_col)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("group_size"),
                                 F.min(id_col).alias("first_row_id"))


def duplicate_count(df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """rows, distinct_rows, repeats (= rows - distinct) and groups with copies."""
    g = group_sizes(df, id_col)
    return g.agg(
        F.coalesce(F.sum("group_size"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("group_size") - 1), F.lit(0)).cast("long").alias("repeats"),
        F.count_if(F.col("group_size") > 1).cast("long").alias("groups"),
    )


def duplicate_rows(df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """Every member of every group with two or more copies, with size and first id.

    The groups are found with a pre-aggregated hash aggregate and joined back on
    all value columns (null-safe) plus a salt: raw rows take a salt from their id
    and each group is repeated once per salt, so a group holding a large share of
    the feed is spread over many tasks. No window has to hold a hot group.
    """
    cols = value_columns(df, id_col)
    groups = group_sizes(df, id_col).filter(F.col("group_size") > 1)
    g = groups.select(*[F.col(c).alias(f"__g_{c}") for c in cols], "group_size", "first_row_id")
    big = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(id_col)), F.lit(DUP_SALTS)).cast("int"))
    rep = g.withColumn("__gsalt", F.explode(F.sequence(F.lit(0), F.lit(DUP_SALTS - 1))))
    cond = [big[c].eqNullSafe(rep[f"__g_{c}"]) for c in cols] + [big["__salt"] == rep["__gsalt"]]
    return big.join(rep, cond, "inner").select(*df.columns, "group_size", "first_row_id")
