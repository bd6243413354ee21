"""Jobs over the model registry (runs and terms) and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakhwise.config import CATEGORY_DIMENSIONS
from lakhwise.functions.stats import nan_to_null
from lakhwise.operators import evaluation, explain, selection
from lakhwise.operators.linear_run import LinearRun
from lakhwise.plans.common import FEATURE_TABLE_CTE, features
from lakhwise.plans.stats_jobs import histogram_sql
from lakhwise.session import result_path
from lakhwise.sources.tables import read_table


def _log(spark, d):
    return read_table(spark, d, "price_predictions")


def _runs(spark, d):
    return read_table(spark, d, "model_runs")


def _terms(spark, d):
    return read_table(spark, d, "model_terms")


# Distinct log entries with NaN read as NULL.
LOG_CTE = """log AS (
  SELECT pred_id, any_value(run_id) AS run_id,
         any_value(CASE WHEN isnan(Actual_Selling_Price) THEN NULL ELSE Actual_Selling_Price END) AS a,
         any_value(CASE WHEN isnan(Predicted_Selling_Price) THEN NULL ELSE Predicted_Selling_Price END) AS p
  FROM price_predictions GROUP BY pred_id)"""

# Model declaration order for tie-breaking.
MODEL_RANK_SQL = ("CASE Model WHEN 'Linear Regression' THEN 0 WHEN 'Random Forest' THEN 1 "
                  "WHEN 'Gradient Boosting' THEN 2 ELSE 3 END")
DISPLAY_NAME_SQL = ("CASE WHEN strpos(Feature, '__') > 0 THEN substr(Feature, strpos(Feature, '__') + 2) "
                    "ELSE Feature END")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.run_metrics(_log(spark, data_dir))


RUN_METRICS_SQL = f"""
WITH {LOG_CTE}, q AS (SELECT run_id, CASE WHEN a IS NOT NULL AND p IS NOT NULL THEN a END AS a,
                             CASE WHEN a IS NOT NULL AND p IS NOT NULL THEN a - p END AS e FROM log)
SELECT run_id, count(e) AS n, avg(abs(e)) AS MAE, sqrt(avg(e * e)) AS RMSE,
       CASE WHEN var_pop(a) * count(e) = 0 THEN NULL ELSE 1 - sum(e * e) / (var_pop(a) * count(e)) END AS R2
FROM q GROUP BY run_id
"""


def prediction_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_sanity(_log(spark, data_dir))


PREDICTION_SANITY_SQL = """
WITH d AS (SELECT pred_id, any_value(run_id) AS run_id, any_value(Predicted_Selling_Price) AS p
           FROM price_predictions GROUP BY pred_id)
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE isnan(p)) AS nan_predictions,
       count(*) FILTER (WHERE p IS NULL) AS null_predictions, count(*) FILTER (WHERE isnan(p)) > 0 AS any_nan,
       count(*) FILTER (WHERE NOT isnan(p) AND p < 0) AS negatives,
       min(p) FILTER (WHERE NOT isnan(p)) AS min_prediction,
       max(p) FILTER (WHERE NOT isnan(p)) AS max_prediction
FROM d GROUP BY run_id
"""


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.residuals(_log(spark, data_dir))


RESIDUALS_SQL = f"""
WITH {LOG_CTE}
SELECT pred_id, run_id, a AS actual, p AS predicted, a - p AS error, abs(a - p) AS abs_error
FROM log WHERE a IS NOT NULL AND p IS NOT NULL
"""


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.residual_summary(_log(spark, data_dir))


RESIDUAL_SUMMARY_SQL = f"""
WITH {LOG_CTE}
SELECT run_id, count(*) AS n, avg(abs(a - p)) AS mean_abs_error, max(abs(a - p)) AS max_abs_error,
       min(a) AS min_actual, max(a) AS max_actual, min(p) AS min_predicted, max(p) AS max_predicted
FROM log WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY run_id
"""


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.residual_histogram(_log(spark, data_dir), 20)


RESIDUAL_HISTOGRAM_SQL = f"""
WITH {LOG_CTE},
{histogram_sql("SELECT run_id, a - p AS x FROM log WHERE a IS NOT NULL AND p IS NOT NULL", 20, "run_id")}
"""


def parity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.parity_series(_log(spark, data_dir))


PARITY_SERIES_SQL = f"""
WITH {LOG_CTE}, x AS (SELECT * FROM log WHERE a IS NOT NULL AND p IS NOT NULL)
SELECT pred_id, run_id, a AS actual, p AS predicted,
       greatest(max(a) OVER (PARTITION BY run_id), max(p) OVER (PARTITION BY run_id)) * 1.05 AS axis_limit
FROM x
"""


def top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.top_errors(_log(spark, data_dir), 5)


TOP_ERRORS_SQL = f"""
WITH {LOG_CTE}, x AS (SELECT pred_id, run_id, a, p, a - p AS e FROM log WHERE a IS NOT NULL AND p IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs(e) DESC, pred_id) AS rank FROM x)
SELECT run_id, CAST(rank AS INTEGER) AS rank, pred_id, a AS actual, p AS predicted, e AS error,
       abs(e) AS abs_error FROM r WHERE rank <= 5
"""


def flag_negative_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.flag_negative(_log(spark, data_dir))


FLAG_NEGATIVE_PREDICTION_SQL = f"""
WITH {LOG_CTE}
SELECT pred_id, run_id, p AS predicted, p < 0 AS negative FROM log WHERE p IS NOT NULL
"""


def prediction_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_band(_log(spark, data_dir), _runs(spark, data_dir))


PREDICTION_BAND_SQL = f"""
WITH {LOG_CTE}, j AS (SELECT log.pred_id, log.p, r.MAE AS mae FROM log LEFT JOIN model_runs r USING (run_id)),
k AS (SELECT *, p IS NOT NULL AND p >= 0 AND mae IS NOT NULL AND mae <> 0 AS ok FROM j)
SELECT pred_id, p AS predicted, mae,
       CASE WHEN ok THEN greatest(p - mae, 0.0) END AS band_low,
       CASE WHEN ok THEN p + mae END AS band_high
FROM k
"""


def flag_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.flag_best(_runs(spark, data_dir))


FLAG_BEST_RUNS_SQL = """
SELECT run_id, experiment_id, Model, R2,
       coalesce(R2 = max(R2) OVER (PARTITION BY experiment_id), false) AS is_best
FROM model_runs
"""


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_best(_runs(spark, data_dir))


SELECT_BEST_MODEL_SQL = f"""
SELECT experiment_id, run_id, Model, MAE, RMSE, R2 FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id
     ORDER BY R2 DESC NULLS LAST, RMSE ASC NULLS LAST, {MODEL_RANK_SQL}, Model, run_id) AS pos
  FROM model_runs) WHERE pos = 1
"""


def select_best_near_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_best_near_tie(_runs(spark, data_dir))


SELECT_BEST_NEAR_TIE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id
     ORDER BY R2 DESC NULLS LAST, RMSE ASC NULLS LAST, {MODEL_RANK_SQL}, Model, run_id) AS pos
  FROM model_runs),
p AS (SELECT a.experiment_id, a.run_id AS ar, a.Model AS am, a.R2 AS a2, a.RMSE AS ae,
             b.run_id AS br, b.Model AS bm, b.R2 AS b2, b.RMSE AS be,
             coalesce(a.R2 - b.R2 < 0.01, false) AS near_tie
      FROM r a LEFT JOIN r b ON a.experiment_id = b.experiment_id AND b.pos = 2 WHERE a.pos = 1),
w AS (SELECT *, near_tie AND ae IS NOT NULL AND be IS NOT NULL AND be < ae AS second FROM p)
SELECT experiment_id, CASE WHEN second THEN br ELSE ar END AS run_id,
       CASE WHEN second THEN bm ELSE am END AS Model, CASE WHEN second THEN b2 ELSE a2 END AS R2,
       CASE WHEN second THEN be ELSE ae END AS RMSE, near_tie
FROM w
"""


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most important inputs per run; writes the importance table (overwrite)."""
    out = explain.top_features(_terms(spark, data_dir), features(spark, data_dir), 10)
    path = result_path(spark, data_dir, "feature_importance")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SPREADS_SQL = f"""{FEATURE_TABLE_CTE},
sd AS (SELECT 'Present_Price' AS name, stddev_samp(Present_Price) AS s FROM ft UNION ALL
       SELECT 'Driven_kms', stddev_samp(Driven_kms) FROM ft UNION ALL
       SELECT 'Owner', stddev_samp(Owner) FROM ft UNION ALL
       SELECT 'Car_Age', stddev_samp(Car_Age) FROM ft)"""

TOP_FEATURES_SQL = f"""
WITH {SPREADS_SQL},
t AS (SELECT run_id, {DISPLAY_NAME_SQL} AS Feature, Coefficient, Importance FROM model_terms
      WHERE Feature <> 'intercept'),
i AS (SELECT run_id, Feature,
             round(coalesce(Importance, abs(Coefficient) * coalesce(sd.s, 1.0)), 6) AS importance
      FROM t LEFT JOIN sd ON sd.name = t.Feature),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY importance DESC NULLS LAST, Feature) AS rank
      FROM i)
SELECT run_id, CAST(rank AS INTEGER) AS rank, Feature, importance FROM r WHERE rank <= 10
"""


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.tree_importance(_terms(spark, data_dir))


TREE_IMPORTANCE_SQL = f"""
WITH t AS (SELECT run_id, {DISPLAY_NAME_SQL} AS Feature, Importance FROM model_terms
           WHERE Importance IS NOT NULL)
SELECT run_id, Feature, Importance,
       CAST(rank() OVER (PARTITION BY run_id ORDER BY Importance DESC) AS INTEGER) AS rank FROM t
"""


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.coefficient_table(_terms(spark, data_dir))


COEFFICIENT_TABLE_SQL = f"""
SELECT run_id, {DISPLAY_NAME_SQL} AS Feature, Coefficient,
       CASE WHEN Coefficient >= 0 THEN 'raises price' ELSE 'lowers price' END AS Direction
FROM model_terms WHERE Coefficient IS NOT NULL AND Feature <> 'intercept'
"""


def linear_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.linear_importance(_terms(spark, data_dir), features(spark, data_dir))


LINEAR_IMPORTANCE_SQL = f"""
WITH {SPREADS_SQL},
t AS (SELECT run_id, {DISPLAY_NAME_SQL} AS Feature, Coefficient FROM model_terms
      WHERE Coefficient IS NOT NULL AND Feature <> 'intercept')
SELECT run_id, Feature, Coefficient, coalesce(sd.s, 1.0) AS Std,
       abs(Coefficient) * coalesce(sd.s, 1.0) AS Importance
FROM t LEFT JOIN sd ON sd.name = t.Feature
"""


def feature_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.display_names(_terms(spark, data_dir))


FEATURE_DISPLAY_NAMES_SQL = f"""
SELECT DISTINCT Feature AS raw_name, {DISPLAY_NAME_SQL} AS name FROM model_terms
"""


def explain_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best run per experiment with its inputs ranked by importance; writes the
    importance table (overwrite)."""
    out = explain.explain_best_runs(_runs(spark, data_dir), _terms(spark, data_dir),
                                    features(spark, data_dir))
    path = result_path(spark, data_dir, "best_run_importance")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


EXPLAIN_BEST_RUNS_SQL = f"""
WITH {SPREADS_SQL},
b AS (SELECT experiment_id, run_id, Model FROM (
        SELECT *, row_number() OVER (PARTITION BY experiment_id
          ORDER BY R2 DESC NULLS LAST, RMSE ASC NULLS LAST, {MODEL_RANK_SQL}, Model, run_id) AS pos
        FROM model_runs) WHERE pos = 1),
t AS (SELECT b.experiment_id, b.run_id, b.Model, {DISPLAY_NAME_SQL} AS Feature, Coefficient, Importance
      FROM model_terms JOIN b USING (run_id) WHERE Feature <> 'intercept'),
i AS (SELECT experiment_id, run_id, Model, Feature,
             CASE WHEN Model = 'Linear Regression' THEN abs(Coefficient) * coalesce(sd.s, 1.0)
                  ELSE Importance END AS Importance
      FROM t LEFT JOIN sd ON sd.name = t.Feature)
SELECT *, CAST(rank() OVER (PARTITION BY run_id ORDER BY Importance DESC NULLS LAST) AS INTEGER) AS rank
FROM i
"""


def live_best_model_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registered runs by their accuracy on the prediction log; best per experiment."""
    live = evaluation.run_metrics(_log(spark, data_dir)).filter(F.col("n") > 0) \
        .select("run_id", "n", "RMSE", "R2")
    runs = _runs(spark, data_dir).select("run_id", "experiment_id", "Model")
    j = live.join(runs, "run_id")
    best = selection.rank_runs(j).filter(F.col("__pos") == 1)
    return best.select("experiment_id", "run_id", "Model", "n", "RMSE", "R2")


LIVE_BEST_MODEL_PER_EXPERIMENT_SQL = f"""
WITH {LOG_CTE}, x AS (SELECT * FROM log WHERE a IS NOT NULL AND p IS NOT NULL),
m AS (SELECT run_id, count(*) AS n, sqrt(avg((a - p) * (a - p))) AS RMSE,
             CASE WHEN var_pop(a) = 0 THEN NULL ELSE 1 - sum((a - p) * (a - p)) / (var_pop(a) * count(*)) END AS R2
      FROM x GROUP BY run_id),
j AS (SELECT r.experiment_id, m.run_id, r.Model, m.n, m.RMSE, m.R2 FROM m JOIN model_runs r USING (run_id))
SELECT experiment_id, run_id, Model, n, RMSE, R2 FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id
    ORDER BY R2 DESC NULLS LAST, RMSE ASC NULLS LAST, {MODEL_RANK_SQL}, Model, run_id) AS pos FROM j)
WHERE pos = 1
"""


def batch_predict_listings(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """Score every feature-table listing with a stored linear run; writes the scored table."""
    run = LinearRun.from_terms(_terms(spark, data_dir), run_id)
    ft = features(spark, data_dir)
    scored = ft.select("row_id", run.predict().alias("prediction"))
    path = result_path(spark, data_dir, "scored_listings", f"run-{run_id}")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _terms_score_sql(source: str, run_id: int = 1) -> str:
    """SQL scoring of a stored run's terms over ``source`` rows."""
    return f"""
SELECT s.*, (
   coalesce((SELECT Coefficient FROM model_terms WHERE run_id = {run_id} AND Feature = 'intercept'), 0)
 + CAST(s.Present_Price AS DOUBLE) * coalesce((SELECT Coefficient FROM model_terms WHERE run_id = {run_id} AND Feature = 'num__Present_Price'), 0)
 + CAST(s.Driven_kms AS DOUBLE) * coalesce((SELECT Coefficient FROM model_terms WHERE run_id = {run_id} AND Feature = 'num__Driven_kms'), 0)
 + CAST(s.Owner AS DOUBLE) * coalesce((SELECT Coefficient FROM model_terms WHERE run_id = {run_id} AND Feature = 'num__Owner'), 0)
 + CAST(s.Car_Age AS DOUBLE) * coalesce((SELECT Coefficient FROM model_terms WHERE run_id = {run_id} AND Feature = 'num__Car_Age'), 0)
 + coalesce((SELECT Coefficient FROM model_terms WHERE run_id = {run_id} AND Feature = 'cat__Fuel_Type_' || s.Fuel_Type), 0)
 + coalesce((SELECT Coefficient FROM model_terms WHERE run_id = {run_id} AND Feature = 'cat__Selling_type_' || s.Selling_type), 0)
 + coalesce((SELECT Coefficient FROM model_terms WHERE run_id = {run_id} AND Feature = 'cat__Transmission_' || s.Transmission), 0)
) AS prediction
FROM {source} s"""


BATCH_PREDICT_LISTINGS_SQL = f"""
WITH {FEATURE_TABLE_CTE}, s AS ({_terms_score_sql('ft')})
SELECT row_id, prediction FROM s
"""




def residual_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's logged error per label of fuel type, seller type and transmission.

    Distinct log entries with both prices join the listing feed on ``row_id``
    (only the id and the three labels are read from the feed). The join key is
    the listing, not the run, so the run holding a third of the log does not
    skew it; ad-hoc entries (no listing) drop out. Per (run, variable, label):
    n, MAE and bias = mean(actual - predicted).
    """
    log = evaluation.clean_log(_log(spark, data_dir))
    errors = (log.filter(F.col(evaluation.ACTUAL).isNotNull() & F.col(evaluation.PREDICTED).isNotNull()
                         & F.col("row_id").isNotNull())
              .select("run_id", "row_id",
                      (F.col(evaluation.ACTUAL) - F.col(evaluation.PREDICTED)).alias("error")))
    feed = read_table(spark, data_dir, "car_listings").select("row_id", *CATEGORY_DIMENSIONS)
    j = errors.join(feed, "row_id")
    lv = (j.select("run_id", "error", *CATEGORY_DIMENSIONS)
          .unpivot(["run_id", "error"], CATEGORY_DIMENSIONS, "variable", "label")
          .filter(F.col("label").isNotNull()))
    return lv.groupBy("run_id", "variable", "label").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs("error")).alias("MAE"),
        F.avg("error").alias("bias"))


RESIDUAL_BY_CATEGORY_SQL = """
WITH log AS (
  SELECT pred_id, any_value(run_id) AS run_id, any_value(row_id) AS row_id,
         any_value(CASE WHEN isnan(Actual_Selling_Price) THEN NULL ELSE Actual_Selling_Price END) AS a,
         any_value(CASE WHEN isnan(Predicted_Selling_Price) THEN NULL ELSE Predicted_Selling_Price END) AS p
  FROM price_predictions GROUP BY pred_id),
e AS (SELECT run_id, row_id, a - p AS error FROM log WHERE a IS NOT NULL AND p IS NOT NULL AND row_id IS NOT NULL),
j AS (SELECT e.run_id, e.error, l.Fuel_Type, l.Selling_type, l.Transmission FROM e JOIN car_listings l USING (row_id)),
u AS (SELECT run_id, error, 'Fuel_Type' AS variable, Fuel_Type AS label FROM j UNION ALL
      SELECT run_id, error, 'Selling_type', Selling_type FROM j UNION ALL
      SELECT run_id, error, 'Transmission', Transmission FROM j)
SELECT run_id, variable, label, count(*) AS n, avg(abs(error)) AS MAE, avg(error) AS bias
FROM u WHERE label IS NOT NULL GROUP BY run_id, variable, label
"""


def monitor_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's error on realised prices by month, against its registered error.

    ``degraded`` is the signal to retrain: the month's MAE exceeds the run's MAE at
    registration. Runs that are not registered stay, without that signal.
    """
    a, p = nan_to_null(evaluation.ACTUAL), nan_to_null(evaluation.PREDICTED)
    pairs = (_log(spark, data_dir).dropDuplicates(["pred_id"])
             .select("run_id", F.trunc("scored_at", "month").alias("month"), (a - p).alias("error"))
             .filter(F.col("error").isNotNull()))
    monthly = pairs.groupBy("run_id", "month").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs("error")).alias("MAE"), F.avg("error").alias("bias"))
    registered = _runs(spark, data_dir).select("run_id", F.col("MAE").alias("registered_MAE"))
    return monthly.join(registered, "run_id", "left").select(
        "run_id", "month", "n", "MAE", "bias", "registered_MAE",
        (F.col("MAE") > F.col("registered_MAE")).alias("degraded"))


MONITOR_MODEL_ACCURACY_SQL = f"""
WITH {LOG_CTE}, t AS (SELECT DISTINCT pred_id, CAST(date_trunc('month', scored_at) AS DATE) AS month FROM price_predictions),
m AS (SELECT run_id, month, count(*) AS n, avg(abs(a - p)) AS MAE, avg(a - p) AS bias
      FROM log JOIN t USING (pred_id) WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY run_id, month)
SELECT m.run_id, month, n, m.MAE, bias, r.MAE AS registered_MAE, m.MAE > r.MAE AS degraded
FROM m LEFT JOIN model_runs r USING (run_id)
"""
