"""Evaluation of a prediction log: metrics, residuals, error charts, flags.

The log is de-duplicated on its entry id (re-delivered entries repeat the whole
row). Per-run results are grouped aggregates (map-side combined, so a run that
holds a third of the log costs one partial row per partition); per-run scalars
needed on every row (axis limits, histogram ranges) are one row per run joined
back through a salted join, so the hot run spreads over many tasks. Top-k per run uses a ranking window
with a limit, which Spark evaluates as a partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakhwise.functions.stats import nan_to_null
from lakhwise.operators.joins import salted_join
from lakhwise.operators.models import regression_metrics
from lakhwise.operators.stats import histogram

ACTUAL, PREDICTED = "Actual_Selling_Price", "Predicted_Selling_Price"


def distinct_log(log: DataFrame, key: str = "pred_id") -> DataFrame:
    """One row per log entry (copies share the entry id)."""
    return log.dropDuplicates([key])


def clean_log(log: DataFrame) -> DataFrame:
    """Distinct entries with NaN prices turned into NULL."""
    d = distinct_log(log)
    return d.withColumn(ACTUAL, nan_to_null(ACTUAL)).withColumn(PREDICTED, nan_to_null(PREDICTED))


def pairs(log: DataFrame) -> DataFrame:
    """(pred_id, run_id, actual, predicted) for entries with both prices."""
    c = clean_log(log)
    return (c.filter(F.col(ACTUAL).isNotNull() & F.col(PREDICTED).isNotNull())
            .select("pred_id", "run_id", F.col(ACTUAL).alias("actual"),
                    F.col(PREDICTED).alias("predicted")))


def run_metrics(log: DataFrame) -> DataFrame:
    """(run_id, n, MAE, RMSE, R2) per run present in the log."""
    return regression_metrics(clean_log(log), ACTUAL, PREDICTED, keys=["run_id"])


def prediction_sanity(log: DataFrame) -> DataFrame:
    d = distinct_log(log)
    p = F.col(PREDICTED)
    valid = p.isNotNull() & ~F.isnan(p)
    nan = F.count_if(F.isnan(p)).cast("long")
    return d.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        nan.alias("nan_predictions"),
        F.count_if(p.isNull()).cast("long").alias("null_predictions"),
        (nan > 0).alias("any_nan"),
        F.count_if(valid & (p < 0)).cast("long").alias("negatives"),
        F.min(F.when(valid, p)).alias("min_prediction"),
        F.max(F.when(valid, p)).alias("max_prediction"))


def residuals(log: DataFrame) -> DataFrame:
    """Error = actual - predicted (positive when priced too low) and its size."""
    e = F.col("actual") - F.col("predicted")
    return pairs(log).select("pred_id", "run_id", "actual", "predicted",
                             e.alias("error"), F.abs(e).alias("abs_error"))


def residual_summary(log: DataFrame) -> DataFrame:
    r = residuals(log)
    return r.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("abs_error").alias("mean_abs_error"), F.max("abs_error").alias("max_abs_error"),
        F.min("actual").alias("min_actual"), F.max("actual").alias("max_actual"),
        F.min("predicted").alias("min_predicted"), F.max("predicted").alias("max_predicted"))


def residual_histogram(log: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(residuals(log), "error", bins, keys=["run_id"], salt_from="pred_id")


def parity_series(log: DataFrame, margin: float = 1.05) -> DataFrame:
    """Points per run with a shared axis limit: margin x the larger maximum."""
    p = pairs(log)
    lim = p.groupBy("run_id").agg(
        (F.greatest(F.max("actual"), F.max("predicted")) * margin).alias("axis_limit"))
    return salted_join(p, lim, ["run_id"], salt_from="pred_id").select("pred_id", "run_id", "actual", "predicted", "axis_limit")


def top_errors(log: DataFrame, k: int = 5) -> DataFrame:
    r = residuals(log)
    w = Window.partitionBy("run_id").orderBy(F.desc("abs_error"), F.asc("pred_id"))
    return (r.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("run_id", F.col("rank").cast("int"), "pred_id", "actual", "predicted",
                    "error", "abs_error"))


def flag_negative(log: DataFrame) -> DataFrame:
    c = clean_log(log).filter(F.col(PREDICTED).isNotNull())
    return c.select("pred_id", "run_id", F.col(PREDICTED).alias("predicted"),
                    (F.col(PREDICTED) < 0).alias("negative"))


def band_columns(pred, mae):
    """(band_low, band_high): prediction -/+ MAE floored at 0; NULL when the
    prediction is null or negative or the MAE is null or 0."""
    ok = pred.isNotNull() & (pred >= 0) & mae.isNotNull() & (mae != 0)
    return (F.when(ok, F.greatest(pred - mae, F.lit(0.0))),
            F.when(ok, pred + mae))


def prediction_band(log: DataFrame, runs: DataFrame) -> DataFrame:
    c = clean_log(log)
    mae = runs.select("run_id", F.col("MAE").alias("mae"))
    j = salted_join(c, mae, ["run_id"], salt_from="pred_id", how="left")
    lo, hi = band_columns(F.col(PREDICTED), F.col("mae"))
    return j.select("pred_id", F.col(PREDICTED).alias("predicted"), "mae",
                    lo.alias("band_low"), hi.alias("band_high"))
