"""Composite jobs: the whole valuation chain in one run, and the report facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakhwise.config import CATEGORY_DIMENSIONS, TARGET
from lakhwise.operators import evaluation, explain, reports, scoring, selection, stats
from lakhwise.operators.dedup import feature_table
from lakhwise.operators.profile import lookup
from lakhwise.plans.model_jobs import DEFAULT_FITTERS, compare_models
from lakhwise.plans.common import listings, materialized_features
from lakhwise.session import result_path, written
from lakhwise.sources.tables import read_table

FACT_SCHEMA = "section string, metric string, subject string, value double"


def _facts(df: DataFrame, section: str | Column, metric: str | Column, subject: str | Column, value: Column) -> DataFrame:
    names = {"section": section, "metric": metric, "subject": subject}
    return df.select(*[(F.lit(v) if isinstance(v, str) else v).cast("string").alias(k) for k, v in names.items()],
                     value.cast("double").alias("value"))


def end_to_end_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed -> feature table -> three models compared -> best saved ->
    explanation, category summary and scored requests, all written.

    Returns the run's facts as (section, metric, subject, value).
    """
    def out(name: str) -> str:
        return result_path(spark, data_dir, "end_to_end", name)

    ft_path = out("feature_table")
    feature_table(listings(spark, data_dir)).write.mode("overwrite").parquet(ft_path)
    ft = spark.read.parquet(ft_path)  # lineage cut: later stages read the written table
    metrics, fitted = compare_models(ft, DEFAULT_FITTERS)
    metrics.write.mode("overwrite").parquet(out("model_comparison"))
    metrics = spark.read.parquet(out("model_comparison"))
    best_name = metrics.filter("is_best").select("Model").collect()[0]["Model"]
    best = fitted[best_name]
    best.model.write().overwrite().save(out("model"))
    terms = spark.createDataFrame([(0, n, c, i) for n, c, i in best.terms()],
                                  "run_id long, Feature string, Coefficient double, Importance double")
    importance = explain.top_features(terms, ft, 10)
    importance.write.mode("overwrite").parquet(out("feature_importance"))
    summary = stats.category_summary(ft, CATEGORY_DIMENSIONS, TARGET)
    summary.write.mode("overwrite").parquet(out("category_summary"))
    requests = scoring.with_defaults(scoring.distinct_requests(read_table(spark, data_dir, "score_requests")))
    valid = scoring.reasons().isNull()
    scored = best.transform(requests).select(
        "request_id", valid.alias("valid"), scoring.reasons().alias("reasons"),
        F.when(valid, F.col("prediction")).alias("prediction"))
    scored.write.mode("overwrite").parquet(out("scored_requests"))
    scored = spark.read.parquet(out("scored_requests"))
    parts = [
        _facts(ft.agg(F.count(F.lit(1)).alias("n")), "feature_table", "rows", "", F.col("n")),
        metrics.unpivot(["Model"], ["n", "MAE", "RMSE", "R2", "rank"], "m", "v")
        .select(F.lit("comparison").alias("section"), F.col("m").alias("metric"),
                F.col("Model").alias("subject"), F.col("v").cast("double").alias("value")),
        _facts(importance, "importance", "importance", F.col("Feature"),
               F.col("importance")),
        summary.select(F.lit("category").alias("section"), F.col("Variable").alias("metric"),
                       F.col("Category").alias("subject"),
                       F.col("Average_Selling_Price").cast("double").alias("value")),
        _facts(scored.agg(F.count(F.lit(1)).alias("n"), F.count_if("valid").alias("v"),
                          F.avg("prediction").alias("m")), "requests", "scored", "", F.col("n")),
    ]
    return reduce(DataFrame.unionByName, parts)


def report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind the written reports as (section, metric, subject, value).

    The best registered run that has logged predictions (R2, then RMSE, then model order):
    its metrics beside those of its experiment's other models, split sizes, strongest inputs
    with their direction, and logged errors. Then the market report's figures, the listings
    per label, those of the two scarce labels that the reports warn of, and the price's skewness.
    """
    runs = read_table(spark, data_dir, "model_runs")
    log = read_table(spark, data_dir, "price_predictions")
    ft = materialized_features(spark, data_dir)
    best = (runs.join(log.select("run_id").distinct(), "run_id", "left_semi")
            .orderBy(*selection.run_order()).limit(1))
    best_id = best.select("run_id")
    rivals = runs.join(best.select("experiment_id"), "experiment_id")
    terms = read_table(spark, data_dir, "model_terms").join(best_id, "run_id")
    best_log = log.join(best_id, "run_id")
    top = explain.top_features(terms, ft, 5)
    market = written(reports.market_report(ft), "market-report")
    labels = market.filter(F.col("section").isin(CATEGORY_DIMENSIONS))

    def metrics(of: DataFrame, section: str, names: list[str]) -> DataFrame:
        long = of.unpivot(["Model"], names, "metric", "v")
        return _facts(long, section, F.col("metric"), F.col("Model"), F.col("v"))

    def scarce(variable: str, label: str) -> DataFrame:
        return _facts(lookup(labels, {"section": variable, "subject": label}, "n"), "scarce_label", variable, label, F.col("n"))

    place = F.concat(F.lit("rank_"), F.col("rank"))
    return reduce(DataFrame.unionByName, [
        metrics(best, "best_model", ["MAE", "RMSE", "R2"]),
        metrics(rivals, "experiment_models", ["MAE", "RMSE", "R2"]),
        metrics(best, "split", ["train_rows", "test_rows"]),
        _facts(top, "top_features", place, F.col("Feature"), F.col("importance")),
        _facts(explain.coefficient_table(terms).join(top.select("Feature"), "Feature"),
               "top_feature_direction", F.col("Direction"), F.col("Feature"), F.col("Coefficient")),
        _facts(evaluation.top_errors(best_log, 5), "largest_errors", place, F.col("pred_id"), F.col("abs_error")),
        _facts(evaluation.residual_summary(best_log), "logged_error", "mean_abs_error", "", F.col("mean_abs_error")),
        _facts(market.filter(~F.col("section").isin(CATEGORY_DIMENSIONS)), F.col("section"), F.col("subject"),
               F.coalesce("car_name", F.lit("")), F.col("value")),
        _facts(labels, "category_mean", F.col("section"), F.col("subject"), F.col("value")),
        _facts(labels, "category_count", F.col("section"), F.col("subject"), F.col("n")),
        scarce("Transmission", "Automatic"), scarce("Fuel_Type", "CNG"),
        _facts(stats.skewness(ft, TARGET), "target", "skewness", TARGET, F.col("skewness"))])
