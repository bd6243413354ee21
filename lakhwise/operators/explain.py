"""Explaining runs: readable names, coefficient directions and importances.

Linear importance is |coefficient| x the input's sample spread over the whole
feature table (1.0 for one-hot terms). The spreads are one aggregate over the
feature table (four numbers), joined to the terms as a four-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakhwise.config import NUMERIC_INPUTS
from lakhwise.functions.names import display_name
from lakhwise.functions.stats import sample_std
from lakhwise.operators.selection import select_best


def display_names(terms: DataFrame) -> DataFrame:
    d = terms.select("Feature").distinct()
    return d.select(F.col("Feature").alias("raw_name"), display_name("Feature").alias("name"))


def coefficient_table(terms: DataFrame) -> DataFrame:
    t = terms.filter(F.col("Coefficient").isNotNull() & (F.col("Feature") != "intercept"))
    return t.select("run_id", display_name("Feature").alias("Feature"), "Coefficient",
                    F.when(F.col("Coefficient") >= 0, "raises price").otherwise("lowers price")
                    .alias("Direction"))


def _rank_within_run(df: DataFrame, value: str) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy(F.desc_nulls_last(value))
    return df.withColumn("rank", F.rank().over(w).cast("int"))


def tree_importance(terms: DataFrame) -> DataFrame:
    t = terms.filter(F.col("Importance").isNotNull()).select(
        "run_id", display_name("Feature").alias("Feature"), "Importance")
    return _rank_within_run(t, "Importance")


def spreads(ft: DataFrame, cols: list[str] = NUMERIC_INPUTS) -> DataFrame:
    """(Feature, Std): sample spread of each numeric input over the feature table."""
    row = ft.agg(*[sample_std(c).alias(c) for c in cols])
    return row.unpivot([], cols, "Feature", "Std")


def linear_importance(terms: DataFrame, ft: DataFrame) -> DataFrame:
    t = terms.filter(F.col("Coefficient").isNotNull() & (F.col("Feature") != "intercept")).select(
        "run_id", display_name("Feature").alias("Feature"), "Coefficient")
    j = t.join(F.broadcast(spreads(ft)), "Feature", "left")
    std = F.coalesce(F.col("Std"), F.lit(1.0))
    return j.select("run_id", "Feature", "Coefficient", std.alias("Std"),
                    (F.abs("Coefficient") * std).alias("Importance"))


def term_importance(terms: DataFrame, ft: DataFrame) -> DataFrame:
    """(run_id, Feature, importance): stored importance, else scaled |coefficient|."""
    t = terms.filter(F.col("Feature") != "intercept").select(
        "run_id", display_name("Feature").alias("Feature"), "Coefficient", "Importance")
    j = t.join(F.broadcast(spreads(ft)), "Feature", "left")
    scaled = F.abs("Coefficient") * F.coalesce(F.col("Std"), F.lit(1.0))
    return j.select("run_id", "Feature", F.coalesce(F.col("Importance"), scaled).alias("importance"))


def top_features(terms: DataFrame, ft: DataFrame, k: int = 10) -> DataFrame:
    ti = term_importance(terms, ft).withColumn("importance", F.round("importance", 6))
    w = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("importance"), F.asc("Feature"))
    return (ti.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("run_id", F.col("rank").cast("int"), "Feature", "importance"))


def explain_best_runs(runs: DataFrame, terms: DataFrame, ft: DataFrame) -> DataFrame:
    """Per experiment, the best run's terms ranked by importance chosen by model type."""
    best = select_best(runs).select("experiment_id", "run_id", "Model")
    t = terms.filter(F.col("Feature") != "intercept").join(best, "run_id")
    t = t.select("experiment_id", "run_id", "Model", display_name("Feature").alias("Feature"),
                 "Coefficient", "Importance")
    j = t.join(F.broadcast(spreads(ft)), "Feature", "left")
    linear = F.col("Model") == "Linear Regression"
    imp = F.when(linear, F.abs("Coefficient") * F.coalesce(F.col("Std"), F.lit(1.0))) \
        .otherwise(F.col("Importance"))
    out = j.select("experiment_id", "run_id", "Model", "Feature", imp.alias("Importance"))
    return _rank_within_run(out, "Importance").select(
        "experiment_id", "run_id", "Model", "Feature", "Importance", "rank")
