"""Connected components of an edge table, on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.llm.shared import written


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours onto the smallest node around it.

    With ``larger_only`` the neighbours above the node move, else those below it and the
    node itself. Both keep every component connected.
    """
    if larger_only:
        around = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    smallest = around.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
    moved = around.join(smallest, "node")
    if larger_only:
        moved = moved.filter("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (columns ``a`` and ``b``, long),
    where ``root`` is the smallest node of its component.

    Alternates two local steps until nothing moves; the number of turns grows with the
    logarithm of the longest chain. Edges never leave the cluster: only a count and a
    checksum do.
    """
    edges = written(edges.filter("a != b").select("a", "b").distinct(), "edges")
    seen = None
    while True:
        edges = written(_to_smallest(_to_smallest(edges, True), False), "edges")
        mark = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == seen:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select("b", "b").distinct())
        seen = mark
