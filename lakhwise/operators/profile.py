"""Profiling of a raw table: shape, schema, nulls, summaries, labels, ranges.

All column-wise measures are computed in one aggregate per job (one scan), and
long outputs come from ``unpivot`` of that one row or from a grouped aggregate
over an unpivoted table, never from a loop of separate jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakhwise.config import ROW_ID
from lakhwise.operators.quantiles import for_every_name, quantiles_of_counts
from lakhwise.session import written


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def numeric_columns(df: DataFrame) -> DataFrame:
    """(name, is_numeric) per column, from declared types only."""
    spark = df.sparkSession
    rows = [(f.name, is_numeric_type(f.dataType)) for f in df.schema.fields]
    return spark.createDataFrame(rows, "name string, is_numeric boolean")


def profile_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                  F.lit(len(df.columns)).cast("long").alias("columns"))


def _null_counts_row(df: DataFrame) -> DataFrame:
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])


def profile_nulls(df: DataFrame) -> DataFrame:
    """(name, nulls) per column plus the total as name '*'."""
    counts = _null_counts_row(df)
    counts = counts.withColumn("__total", reduce(lambda a, b: a + b, [F.col(c) for c in df.columns]))
    long = counts.unpivot([], [*df.columns, "__total"], "name", "nulls")
    return long.select(F.when(F.col("name") == "__total", F.lit("*")).otherwise(F.col("name")).alias("name"),
                       "nulls")


def profile_schema(df: DataFrame) -> DataFrame:
    """(position, name, type, non_null) per column in stored order."""
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, name string, type string")
    non_null = (df.agg(*[F.count(F.col(c)).cast("long").alias(c) for c in df.columns])
                .unpivot([], df.columns, "name", "non_null"))
    return (meta.join(F.broadcast(non_null), "name")
            .select("position", "name", "type", "non_null"))


def long_values(df: DataFrame, cols: list[str], value_type: str = "double",
                keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``cols`` into (name, value) rows, cast to one type."""
    keep = keep or []
    cast = df.select(*keep, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return cast.unpivot(keep, cols, "name", "value") if cols else cast


def value_summary(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """(``name``, ``count``, ``mean``, ``std``, ``min``, ``q``, ``max``) per column over its non-null values.

    Every figure follows from how often each value occurs, so the rows are read and shuffled once.
    """
    counts = written(long_values(df, cols).filter(F.col("value").isNotNull())
                     .groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    total = F.sum("n")
    stats = counts.groupBy("name").agg(
        total.alias("count"), (F.sum(F.col("n") * F.col("value")) / total).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max")).join(quantiles_of_counts(counts, ["name"], probs), "name")
    # One row per column.
    apart = F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("apart")
    spread = counts.join(F.broadcast(stats.select("name", "mean")), "name").groupBy("name").agg(apart)
    std = F.when(F.col("count") > 1, F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.sqrt(F.col("apart") / (F.col("count") - 1))))
    return for_every_name(stats.join(spread, "name").select("name", "count", "mean", std.alias("std"), "min", "q", "max"), cols, "count")


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles, max per column."""
    return value_summary(df, cols, [0.25, 0.5, 0.75]).select(
        "name", "count", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(name, value, count, share) for every non-null label of each column.

    The per-column totals are an aggregate of the same counts, so the shuffle that
    builds the counts is reused by the (broadcast, one row per column) totals.
    """
    lv = long_values(df, cols, "string").filter(F.col("value").isNotNull())
    counts = lv.groupBy("name", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))
    totals = counts.groupBy("name").agg(F.sum("count").alias("__total"))
    return (counts.join(F.broadcast(totals), "name")
            .select("name", "value", "count", (F.col("count") / F.col("__total")).alias("share")))


def distinct_values_first_seen(df: DataFrame, cols: list[str], id_col: str = ROW_ID) -> DataFrame:
    """Distinct non-null labels per column with first id and first-seen order."""
    lv = long_values(df, cols, "string", keep=[id_col]).filter(F.col("value").isNotNull())
    first = lv.groupBy("name", "value").agg(F.min(id_col).alias("first_row_id"))
    # A row holds one value per column, so first ids are unique within a column.
    ranked = position_by_id(first, "first_row_id", keys=["name"], name="__pos")
    return ranked.select("name", "value", "first_row_id", (F.col("__pos") + 1).alias("seen_order"))


def distinct_count(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column.

    Whole numbers set bits, in maps of 32,768 neighbouring values each: a column of row numbers
    shuffles a few maps instead of all its values. For other columns, one aggregate of
    ``count(DISTINCT c)`` each is planned as one ``Expand`` with a map-side de-duplication.
    """
    cols = cols or df.columns
    whole = [c for c in cols if isinstance(df.schema[c].dataType, T.IntegralType)]
    counts = []
    if whole:
        maps = (long_values(df, whole, "bigint").groupBy("name", F.bitmap_bucket_number("value").alias("at"))
                .agg(F.bitmap_count(F.bitmap_construct_agg(F.when(F.col("value").isNotNull(), F.bitmap_bit_position("value")))).alias("n")))
        counts.append(for_every_name(maps.groupBy("name").agg(F.sum("n").alias("distinct")), whole, "distinct"))
    if others := [c for c in cols if c not in whole]:
        row = df.agg(*[F.count_distinct(c).cast("long").alias(c) for c in others])
        counts.append(row.unpivot([], others, "name", "distinct"))
    return reduce(DataFrame.unionByName, counts)


def approx_distinct(df: DataFrame, cols: list[str], log_size: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column, from one scan.

    A theta sketch keeps ``2^log_size`` hashes: exact up to that many values, then within
    about 1.6 % (two standard errors at 14).
    """
    row = df.agg(*[F.theta_sketch_estimate(F.theta_sketch_agg(c, log_size)).cast("long").alias(c) for c in cols])
    return row.unpivot([], cols, "name", "approx_distinct")


def column_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """(name, min, max, mean) per numeric column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.min(x).alias("min"), F.max(x).alias("max"),
                             F.avg(x).alias("mean")).alias(c))
    return (df.agg(*aggs).unpivot([], cols, "name", "s")
            .select("name", "s.min", "s.max", "s.mean"))


def lookup(df: DataFrame, where: dict, value_col: str) -> DataFrame:
    """One value from the first row (by ``value_col``) that equals ``where`` on every key.

    For example the mean price of one label in the category table.
    """
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in where.items()])
    return df.filter(cond).select(value_col).orderBy(value_col).limit(1)


def first_rows(df: DataFrame, n: int = 10, id_col: str = ROW_ID) -> DataFrame:
    """The n rows with the smallest id (a top-k, not a full sort)."""
    return df.orderBy(id_col).limit(n)


def position_by_id(df: DataFrame, id_col: str = ROW_ID, keys: list[str] | None = None,
                   ids_per_bucket: int = 1 << 20, name: str = "position") -> DataFrame:
    """Adds ``name`` = number of rows of the same key with a smaller id (0-based).

    Ids must be unique within a key. No window ever holds a whole key: ids are
    cut into fixed-width ranges, rows are numbered within (key, range) and
    shifted by the running total of the sizes of earlier ranges of the same key.
    Those sizes are one row per occupied (key, range), so the offset table stays
    small; a range holds at most ``ids_per_bucket`` rows.
    """
    keys = keys or []
    with_b = df.withColumn("__b", F.floor(F.col(id_col) / F.lit(ids_per_bucket)).cast("long"))
    sizes = with_b.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__b", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__off"))
    numbered = with_b.withColumn("__rn", F.row_number().over(Window.partitionBy(*keys, "__b").orderBy(id_col)))
    return (numbered.join(offsets, [*keys, "__b"])
            .withColumn(name, (F.col("__off") + F.col("__rn") - 1).cast("long"))
            .drop("__b", "__rn", "__off"))


def renumber_rows(df: DataFrame, id_col: str = ROW_ID, ids_per_bucket: int = 1 << 20) -> DataFrame:
    """(id, position): 0..n-1 in id order with no gaps, without a global window."""
    return position_by_id(df.select(id_col), id_col, ids_per_bucket=ids_per_bucket)


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles within a rank error of 1/accuracy, from a mergeable sketch."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
                   for c in cols])
    long = row.unpivot([], cols, "name", "qs")
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("qs").alias("v"))
    return (long.select("name", F.explode(pairs).alias("z"))
            .select("name", F.col("z.p").alias("p"), F.col("z.v").alias("value")))
