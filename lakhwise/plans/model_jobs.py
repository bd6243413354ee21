"""Jobs that prepare model inputs and fit, compare, save and reload models."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakhwise.config import CATEGORICAL_INPUTS, NUMERIC_INPUTS, SPLIT_SEED, TARGET
from lakhwise.functions.split import is_test
from lakhwise.functions.stats import without_nan
from lakhwise.operators import features as feat
from lakhwise.operators import models, retraining, tuning
from lakhwise.operators.dedup import dedup_keep_first
from lakhwise.operators.features import FeatureSpec, Preprocessing
from lakhwise.operators.products import score_groups
from lakhwise.operators.selection import model_rank
from lakhwise.operators.trees import BoostedTreesRegressor, ForestRegressor
from lakhwise.plans.common import (FEATURE_TABLE_CTE, TRAIN_FILTER, features, listings,
                                   materialized_features)
from lakhwise.session import result_path, written

SPEC = FeatureSpec()
MODEL_COLUMNS = [SPEC.id_col, *SPEC.inputs, SPEC.target]


def _train(spark, data_dir, reuse: bool = True):
    """Ids, inputs and target of all rows and of the training rows; written down when the job
    reads them more than once."""
    ft = materialized_features(spark, data_dir, MODEL_COLUMNS) if reuse else features(spark, data_dir)
    return ft, feat.training_rows(ft)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = dedup_keep_first(listings(spark, data_dir))
    return ft.select("row_id", is_test("row_id").alias("is_test"))


TRAIN_TEST_SPLIT_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT row_id, NOT {TRAIN_FILTER} AS is_test FROM ft
"""


def impute_numeric_train(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train = _train(spark, data_dir, reuse=False)
    return feat.numeric_fills(train, NUMERIC_INPUTS).select("name", "n", "fill")


IMPUTE_NUMERIC_TRAIN_SQL = f"""
WITH {FEATURE_TABLE_CTE}, t AS (SELECT * FROM ft WHERE {TRAIN_FILTER}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS name, CAST({c} AS DOUBLE) AS v FROM t" for c in NUMERIC_INPUTS)})
SELECT name, count(v) AS n, median(v) AS fill FROM l GROUP BY name
"""


def impute_categorical_train(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train = _train(spark, data_dir, reuse=False)
    return feat.categorical_fills(train, CATEGORICAL_INPUTS)


IMPUTE_CATEGORICAL_TRAIN_SQL = f"""
WITH {FEATURE_TABLE_CTE}, t AS (SELECT * FROM ft WHERE {TRAIN_FILTER}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS name, {c} AS v FROM t" for c in CATEGORICAL_INPUTS)}),
c AS (SELECT name, v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY name, v),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY n DESC, v) AS pos FROM c)
SELECT name, v AS fill, n AS count FROM r WHERE pos = 1
"""


def _prep(spark, data_dir):
    ft, train = _train(spark, data_dir)
    return ft, train, Preprocessing.fit(train, SPEC)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    ft, train = _train(spark, data_dir)
    return feat.one_hot_long(ft, train, SPEC.categorical)


ONE_HOT_ENCODE_SQL = f"""
WITH {FEATURE_TABLE_CTE}, t AS (SELECT * FROM ft WHERE {TRAIN_FILTER}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS name, {c} AS v FROM t" for c in CATEGORICAL_INPUTS)}),
c AS (SELECT name, v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY name, v),
m AS (SELECT name, v AS mode FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY n DESC, v) AS pos
                                   FROM c) WHERE pos = 1),
a AS ({" UNION ALL ".join(f"SELECT row_id, '{c}' AS name, {c} AS v FROM ft" for c in CATEGORICAL_INPUTS)})
SELECT a.row_id, a.name, c.v AS label,
       CAST(coalesce(a.v, m.mode) = c.v AS INTEGER) AS value
FROM a JOIN m USING (name) JOIN c ON c.name = a.name
"""


def model_input_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.project_inputs(features(spark, data_dir), SPEC)


MODEL_INPUT_PROJECTION_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT row_id, Present_Price, Driven_kms, Owner, Car_Age, Fuel_Type, Selling_type, Transmission,
       Selling_Price FROM ft
"""


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train = _train(spark, data_dir, reuse=False)
    labels = Preprocessing.fit(train, FeatureSpec(numeric=[])).feature_names()
    names = [f"num__{c}" for c in SPEC.numeric] + labels
    rows = [(i + 1, n, n.split("__", 1)[1]) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, raw_name string, name string")


FEATURE_NAMES_SQL = f"""
WITH {FEATURE_TABLE_CTE}, t AS (SELECT * FROM ft WHERE {TRAIN_FILTER}),
n AS (SELECT 1 AS grp, 1 AS pos, 'num__Present_Price' AS raw_name UNION ALL
      SELECT 1, 2, 'num__Driven_kms' UNION ALL SELECT 1, 3, 'num__Owner' UNION ALL
      SELECT 1, 4, 'num__Car_Age' UNION ALL
      {" UNION ALL ".join(f"SELECT DISTINCT {2 + i}, 0, 'cat__{c}_' || {c} FROM t WHERE {c} IS NOT NULL"
                          for i, c in enumerate(CATEGORICAL_INPUTS))})
SELECT CAST(row_number() OVER (ORDER BY grp, pos, raw_name) AS INTEGER) AS position, raw_name,
       substr(raw_name, strpos(raw_name, '__') + 2) AS name
FROM n
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ft, _, prep = _prep(spark, data_dir)
    return ft.select("row_id", prep.feature_array().alias("features"),
                     F.col(TARGET).alias("label"), is_test("row_id").alias("is_test"))


def fit_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on training rows, save it with its preprocessing, report the terms."""
    _, train, prep = _prep(spark, data_dir)
    fitted = models.fit_linear(train, SPEC, prep)
    fitted.model.write().overwrite().save(result_path(spark, data_dir, "models", "linear_regression"))
    return spark.createDataFrame([(n, c) for n, c in fitted.linear.terms()],
                                 "term string, coefficient double")


def _score_test(ft, fitted):
    test = ft.filter(is_test("row_id"))
    return fitted.transform(test).select("row_id", F.col(TARGET).alias("actual"),
                                         F.col("prediction").alias("predicted"))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (bootstrap rows, all inputs per split, seed 42); test rows scored.

    Uses ``models.FOREST_PRESET``; ``models.FULL_DEPTH_FOREST`` holds the 300-tree,
    full-depth settings for clusters sized for them.
    """
    ft, train, prep = _prep(spark, data_dir)
    fitted = models.fit_forest(train, SPEC, prep)
    fitted.model.write().overwrite().save(result_path(spark, data_dir, "models", "random_forest"))
    return _score_test(ft, fitted)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 stages, depth 3, rate 0.1, squared loss, seed 42; test rows scored."""
    ft, train, prep = _prep(spark, data_dir)
    fitted = models.fit_boosting(train, SPEC, prep)
    fitted.model.write().overwrite().save(result_path(spark, data_dir, "models", "gradient_boosting"))
    return _score_test(ft, fitted)


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model with its preprocessing, reload it, and score the same rows with both."""
    ft, train, prep = _prep(spark, data_dir)
    fitted = models.fit_linear(train, SPEC, prep)
    path = result_path(spark, data_dir, "models", "save_reload_linear")
    fitted.model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    test = ft.filter(is_test("row_id"))
    before = fitted.transform(test).select(*test.columns, F.col("prediction").alias("before"))
    return (reloaded.transform(before).withColumnRenamed("prediction", "after")
            .select("row_id", "before", "after", F.col("before").eqNullSafe(F.col("after")).alias("same")))


def compare_models(ft: DataFrame, fitters: dict) -> tuple[DataFrame, dict]:
    """Fit every named model on one split and score the shared hold-out.

    Returns the metrics table (Model, n, MAE, RMSE, R2, rank, is_best) and the
    fitted models by name.
    """
    # The fits read the split many times and hashing every id costs more than reading the row.
    split = written(feat.with_split(ft.select(*MODEL_COLUMNS)), "split")
    train, test = split.filter(~F.col("is_test")), split.filter("is_test")
    prep = Preprocessing.fit(train, SPEC)
    fitted = {name: fit(train, SPEC, prep) for name, fit in fitters.items()}
    scored = reduce(DataFrame.unionByName, [
        m.transform(test).select(F.lit(name).alias("Model"), F.col(TARGET).alias("label"),
                                 F.col("prediction").cast("double").alias("prediction"))
        for name, m in fitted.items()])
    metrics = models.regression_metrics(scored, "label", "prediction", keys=["Model"])
    # One row per model: an unpartitioned window over a handful of rows.
    w = Window.orderBy(F.desc_nulls_last("R2"), F.asc_nulls_last("RMSE"), model_rank().asc())
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("is_best", F.col("rank") == 1), fitted


DEFAULT_FITTERS = {
    "Linear Regression": models.fit_linear,
    "Random Forest": models.fit_forest,
    "Gradient Boosting": models.fit_boosting,
}


def train_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three models on the 80/20 split, rank them on the hold-out and
    save the best one with its preprocessing."""
    metrics, fitted = compare_models(features(spark, data_dir), DEFAULT_FITTERS)
    path = result_path(spark, data_dir, "model_comparison")
    metrics.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    best = result.filter("is_best").select("Model").collect()[0]["Model"]
    fitted[best].model.write().overwrite().save(result_path(spark, data_dir, "models", "best"))
    return result


def retrain_price_model_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's listings priced by a model of all earlier ones; saves every month's model
    with its preprocessing."""
    priced = without_nan(features(spark, data_dir)).filter(F.col(TARGET).isNotNull())
    months = written(priced.select(F.trunc("listed_at", "month").alias("month"), *SPEC.inputs, TARGET), "monthly-listings")
    fitted = retraining.fit_months(months)
    for m in fitted:
        m.run.pipeline_model(m.medians, m.modes).write().overwrite().save(
            result_path(spark, data_dir, "models", "monthly", f"{m.key:%Y-%m}"))
    return score_groups(months, fitted, "month")


def measure_split_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the linear model's hold-out metrics depend on the split: refitted on twenty splits."""
    priced = without_nan(features(spark, data_dir)).filter(F.col(TARGET).isNotNull())
    return retraining.score_splits(priced.select(*MODEL_COLUMNS), list(range(1, 21)))


#: Settings that ``tune_price_models`` tries, and its number of folds.
PENALTIES = [0.0, 0.001, 0.01, 0.1]
FOREST_GRID = [{"maxDepth": 6}, {"maxDepth": 10}]
BOOSTING_GRID = [{"maxDepth": 3}, {"maxDepth": 5}]
FOLDS = 3


def tune_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of all three models by cross-validation on the training rows; the winner is refitted
    on all of them, saved, and scored once on the hold-out.

    One row per setting tried: ``Model``, ``settings``, ``cv_RMSE`` and ``is_best``; only the winner has the
    hold-out figures ``test_rows``, ``MAE``, ``RMSE`` and ``R2``.
    """
    priced = without_nan(features(spark, data_dir)).filter(F.col(TARGET).isNotNull())
    ft = written(priced.select(*MODEL_COLUMNS), "priced")
    train = written(feat.training_rows(ft).withColumn("fold", tuning.fold_of(FOLDS)), "folds")
    forest = ForestRegressor(numTrees=20, featureSubsetStrategy="all", maxBins=128, seed=SPLIT_SEED)
    boosting = BoostedTreesRegressor(maxIter=20, stepSize=0.2, maxBins=128, seed=SPLIT_SEED)
    tried = [*tuning.tune_linear(train, PENALTIES, FOLDS),
             *tuning.tune_trees(train, "Random Forest", forest, FOREST_GRID, FOLDS, SPEC),
             *tuning.tune_trees(train, "Gradient Boosting", boosting, BOOSTING_GRID, FOLDS, SPEC)]
    best = min(tried, key=lambda t: t.rmse)
    best.model.write().overwrite().save(result_path(spark, data_dir, "models", "tuned"))
    scored = models.regression_metrics(best.model.transform(ft.filter(is_test("row_id"))), TARGET)
    table = spark.createDataFrame([(t.name, json.dumps(t.settings), t.rmse, t is best) for t in tried],
                                  "Model string, settings string, cv_RMSE double, is_best boolean")
    return table.join(F.broadcast(scored.withColumnRenamed("n", "test_rows")), F.col("is_best"), "left")
