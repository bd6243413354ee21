"""Exact interpolated quantiles, also of columns whose values are all different.

Rows are counted per distinct value first, with a map-side aggregate. Up to
``ONE_TASK_VALUES`` values are then sorted by one task per group. More are cut into ranges of
their order: the ranges' sizes tell which ones hold the wanted places, and only those are
sorted, each by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakhwise.session import written

#: Distinct values (of all groups together) that one task may hold.
ONE_TASK_VALUES = 1_000_000


def grouped_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """(keys..., ``q``): quantiles of the non-null values, interpolated at ``p * (n - 1)``."""
    counted = (values.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    return quantiles_of_counts(written(counted, "value-counts"), keys, probs)


def quantiles_of_counts(counted: DataFrame, keys: list[str], probs: list[float], one_task: int = ONE_TASK_VALUES) -> DataFrame:
    """The same from a stored table of the keys, each distinct ``value`` and its number ``n`` of rows."""
    if counted.count() <= one_task:
        return counted.groupBy(*keys).agg(F.percentile("value", probs, F.col("n")).alias("q"))
    # The ranges are sampled, so they are written down before anything counts on them.
    ranged = written(counted.repartitionByRange(*keys, "value").withColumn("__range", F.spark_partition_id()), "value-ranges")
    same = lambda *more: [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*keys, *more)]
    sizes = ranged.groupBy(*keys, "__range").agg(F.sum("n").alias("held"))
    group = Window.partitionBy(*keys)
    sizes = (sizes.withColumn("__upto", F.sum("held").over(group.orderBy("__range"))).withColumn("__all", F.sum("held").over(group)))
    # Places count from 0. A quantile lies between two neighbouring ones.
    at = lambda p: F.lit(p) * (F.col("__all") - 1)
    places = F.array(*[F.struct(F.lit(i).alias("i"), at(p).alias("at"), end(at(p)).cast("long").alias("place"))
                       for i, p in enumerate(probs) for end in (F.floor, F.ceil)])
    wanted = (sizes.select(*keys, "__range", (F.col("__upto") - F.col("held")).alias("__before"), "__upto", F.inline(places))
              .filter("__before <= place and place < __upto"))
    holding = ranged.alias("a").join(wanted.select(*keys, "__range").distinct().alias("b"), same("__range"), "left_semi")
    inside = holding.withColumn("__last", F.sum("n").over(Window.partitionBy(*keys, "__range").orderBy("value")))
    found = (inside.alias("a").join(wanted.alias("b"), [*same("__range"), F.expr(
        "place - __before < __last and place - __before >= __last - n")]).select("b.*", "a.value"))
    low, high = F.min_by("value", "place"), F.max_by("value", "place")
    # Written as Spark's own percentile does, so that both ways round alike.
    between = F.when(low == high, low).otherwise(
        (F.max("place") - F.first("at")) * low + (F.first("at") - F.min("place")) * high)
    return (found.groupBy(*keys, "i").agg(between.alias("quantile"))
            .groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "quantile"))), lambda q: q["quantile"]).alias("q")))


def for_every_name(stats: DataFrame, names: list[str], count_col: str) -> DataFrame:
    """One row per name, also where ``stats`` has none: its count is then 0, the rest null."""
    wanted = stats.sparkSession.createDataFrame([(n,) for n in names], "name string")
    return (wanted.join(stats, "name", "left").select(*stats.columns)
            .withColumn(count_col, F.coalesce(count_col, F.lit(0)).cast("long")))
