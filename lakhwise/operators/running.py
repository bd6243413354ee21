"""Running totals along an order, without a window over a whole key.

Rows are cut into ranges of the order first. Each range sums its own rows and starts at
the total of the ranges before it, so a key that holds a third of all rows spreads over
as many tasks as its rows fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakhwise.session import written


def running_totals(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """``df`` with each of ``cols`` replaced by its total over the rows of the same keys up to
    this one. Nulls add nothing; keys must not be null."""
    # The ranges are sampled, so they are written down before anything counts on them.
    ranged = written(df.repartitionByRange(*keys, *order).withColumn("__range", F.spark_partition_id()), "ordered")
    before = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    along = Window.partitionBy(*keys, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    starts = ranged.groupBy(*keys, "__range").agg(*[F.sum(c).alias(c) for c in cols]).select(
        *keys, "__range", *[F.sum(c).over(before).alias(f"__before_{c}") for c in cols])
    zero = F.lit(0)
    return (ranged.withColumns({c: F.sum(c).over(along) for c in cols}).join(starts, [*keys, "__range"])
            .withColumns({c: F.coalesce(c, zero) + F.coalesce(f"__before_{c}", zero) for c in cols})
            .select(*df.columns))


def totals_up_to(points: DataFrame, cells: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """``points`` with the totals of ``cols`` over the cells of the same keys whose ``value`` is
    below the point's ``value``, or equal to it where the point is ``inclusive``."""
    events = points.withColumn("__turn", F.when(F.col("inclusive"), 2).otherwise(0)).unionByName(
        cells.select(*keys, "value", *cols, F.lit(1).alias("__turn")), allowMissingColumns=True)
    return running_totals(events, keys, ["value", "__turn"], cols).filter("__turn != 1").drop("__turn")
