"""Exact quantiles by ranges, against Spark's own percentile over all values of a group."""

import random

from pyspark.sql import functions as F

from lakhwise.operators.profile import value_summary
from lakhwise.operators.quantiles import grouped_quantiles, quantiles_of_counts

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_ranges_find_the_quantiles_of_distinct_values(spark):
    rng = random.Random(5)
    rows = [("wide", rng.lognormvariate(0, 9)) for _ in range(3001)] + [("narrow", 1.7e9 + i / 1024) for i in range(2000)]
    rows += [("tied", float(i % 3)) for i in range(1000)] + [("one", -2.5), (None, 4.0), (None, 7.5), ("wide", None), ("empty", None)]
    values = spark.createDataFrame(rows, "k string, v double")
    counted = values.dropna(subset=["v"]).groupBy("k", F.col("v").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    plain = {r.k: r.q for r in values.dropna(subset=["v"]).groupBy("k").agg(F.percentile("v", PROBS).alias("q")).collect()}
    by_ranges = quantiles_of_counts(counted, ["k"], PROBS, one_task=0)
    assert {r.k: r.q for r in by_ranges.collect()} == plain and len(plain) == 5
    assert {r.k: r.q for r in grouped_quantiles(values, ["k"], "v", PROBS).collect()} == plain
    whole = quantiles_of_counts(counted.groupBy("value").agg(F.sum("n").alias("n")), [], [0.5], one_task=0).first().q
    assert whole == values.agg(F.percentile("v", [0.5]).alias("q")).first().q


def test_no_values_have_no_quantiles(spark):
    none = spark.createDataFrame([], "k string, value double, n long")
    assert quantiles_of_counts(none, ["k"], PROBS).count() == 0
    summary = value_summary(spark.createDataFrame([(None,)], "x double"), ["x"], [0.5]).collect()
    assert [(r.name, r["count"], r.q) for r in summary] == [("x", 0, None)]
