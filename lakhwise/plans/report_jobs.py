"""Jobs that write the reports; a rerun replaces what an earlier one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakhwise.config import CATEGORY_DIMENSIONS, NUMERIC_INPUTS
from lakhwise.operators import reports
from lakhwise.plans.common import FEATURE_TABLE_CTE, features, materialized_features
from lakhwise.plans.run_jobs import DISPLAY_NAME_SQL, MODEL_RANK_SQL
from lakhwise.session import result_path
from lakhwise.sources.tables import read_table


def _replace(report: DataFrame, data_dir: str, name: str) -> DataFrame:
    path = result_path(report.sparkSession, data_dir, name)
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def write_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market report of the feature table."""
    return _replace(reports.market_report(materialized_features(spark, data_dir)), data_dir, "market_report")


WRITE_MARKET_REPORT_SQL = f"""
WITH {FEATURE_TABLE_CTE},
f AS (SELECT 'size' AS section, 'listings' AS subject, count(*)::DOUBLE AS value, count(*) AS n, NULL AS car_name FROM ft
UNION ALL SELECT 'price', 'mean', avg(Selling_Price), count(Selling_Price), NULL FROM ft
UNION ALL SELECT 'price', 'median', median(Selling_Price), count(Selling_Price), NULL FROM ft
{" ".join(f"UNION ALL SELECT 'correlation', '{c}', corr({c}, Selling_Price), regr_count({c}, Selling_Price), NULL FROM ft" for c in NUMERIC_INPUTS)}
{" ".join(f"UNION ALL SELECT '{c}', {c}, avg(Selling_Price), count(*), NULL FROM ft WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORY_DIMENSIONS)}
{" ".join(f"UNION ALL SELECT 'highest', '{c}', max({c}), count({c}), (SELECT Car_Name FROM ft WHERE {c} IS NOT NULL ORDER BY {c} DESC, row_id LIMIT 1) FROM ft" for c in ("Driven_kms", "Selling_Price", "Present_Price"))})
SELECT *, CASE WHEN value IS NULL THEN NULL WHEN section = 'correlation' THEN printf('%+.3f', value)
               WHEN section = 'size' OR subject = 'Driven_kms' THEN printf('%.0f', value) ELSE printf('%.2f L', value) END AS text
FROM f
"""


def write_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model report of every experiment."""
    report = reports.model_reports(read_table(spark, data_dir, "model_runs"), read_table(spark, data_dir, "model_terms"),
                                   features(spark, data_dir))
    return _replace(report, data_dir, "model_reports")


WRITE_MODEL_REPORTS_SQL = f"""
WITH {FEATURE_TABLE_CTE},
s AS ({" UNION ALL ".join(f"SELECT '{c}' AS name, stddev_samp({c}) AS std FROM ft" for c in NUMERIC_INPUTS)}),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id
        ORDER BY R2 DESC NULLS LAST, RMSE ASC NULLS LAST, {MODEL_RANK_SQL}, Model, run_id) AS pos FROM model_runs),
heads AS (SELECT experiment_id, arg_min(run_id, pos) AS run_id, arg_min(Model, pos) AS Model,
                 string_agg(Model || ': R2 ' || coalesce(printf('%.4f', R2), 'n/a') || ', MAE ' || coalesce(printf('%.4f', MAE), 'n/a')
                            || ', RMSE ' || coalesce(printf('%.4f', RMSE), 'n/a'), chr(10) ORDER BY pos) AS models
          FROM r GROUP BY experiment_id),
t AS (SELECT run_id, {DISPLAY_NAME_SQL} AS name, Coefficient AS c, Importance AS i FROM model_terms WHERE Feature <> 'intercept'),
w AS (SELECT run_id, name, c, coalesce(i, abs(c) * coalesce(std, 1)) AS i FROM t LEFT JOIN s USING (name)),
k AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY i DESC, name) AS pos FROM w WHERE i IS NOT NULL),
tops AS (SELECT run_id, string_agg(name || ' (' || printf('%.4f', i) || CASE WHEN c >= 0 THEN ', raises price' WHEN c < 0 THEN ', lowers price' ELSE '' END
                                   || ')', chr(10) ORDER BY pos) AS inputs FROM k WHERE pos <= 5 GROUP BY run_id)
SELECT experiment_id, run_id, Model, concat_ws(chr(10), models, inputs) AS report FROM heads LEFT JOIN tops USING (run_id)
"""
