"""Jobs over valuation requests: defaults, validation, domain checks, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakhwise.operators import scoring
from lakhwise.operators.features import training_rows
from lakhwise.operators.linear_run import LinearRun
from lakhwise.plans.common import FEATURE_TABLE_CTE, TRAIN_FILTER, features
from lakhwise.plans.run_jobs import _terms_score_sql
from lakhwise.plans.stats_jobs import INDIAN_DIGITS_SQL, PRICE_LABEL_SQL
from lakhwise.session import result_path
from lakhwise.sources.tables import read_table

DEFAULT_RUN = 1


def _requests(spark, d):
    return read_table(spark, d, "score_requests")


def load_run(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN,
             with_mae: bool = False) -> LinearRun:
    """Load a stored linear run once per job; fails when it does not exist."""
    runs = read_table(spark, data_dir, "model_runs") if with_mae else None
    return LinearRun.from_terms(read_table(spark, data_dir, "model_terms"), run_id, runs)


# Distinct requests with the form defaults for unanswered fields.
REQUESTS_CTE = """req AS (
  SELECT request_id,
         coalesce(any_value(Present_Price), 6.0) AS Present_Price,
         coalesce(any_value(Driven_kms), 30000) AS Driven_kms,
         coalesce(any_value(Owner), 0) AS Owner, coalesce(any_value(Car_Age), 5) AS Car_Age,
         coalesce(any_value(Fuel_Type), 'Petrol') AS Fuel_Type,
         coalesce(any_value(Selling_type), 'Dealer') AS Selling_type,
         coalesce(any_value(Transmission), 'Manual') AS Transmission,
         any_value(asking_price) AS asking_price
  FROM score_requests GROUP BY request_id)"""
REASONS_SQL = ("nullif(concat_ws(',', CASE WHEN Present_Price <= 0 THEN 'price' END, "
               "CASE WHEN Driven_kms < 0 OR Car_Age < 0 OR Owner < 0 THEN 'negative' END), '')")


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_defaults(scoring.distinct_requests(_requests(spark, data_dir))).select(
        "request_id", *scoring.REQUEST_INPUTS, "defaulted")


REQUEST_DEFAULTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_requests)
SELECT request_id, coalesce(Present_Price, 6.0) AS Present_Price, coalesce(Driven_kms, 30000) AS Driven_kms,
       coalesce(Owner, 0) AS Owner, coalesce(Car_Age, 5) AS Car_Age,
       coalesce(Fuel_Type, 'Petrol') AS Fuel_Type, coalesce(Selling_type, 'Dealer') AS Selling_type,
       coalesce(Transmission, 'Manual') AS Transmission,
       CAST((Present_Price IS NULL)::INT + (Driven_kms IS NULL)::INT + (Owner IS NULL)::INT
            + (Car_Age IS NULL)::INT + (Fuel_Type IS NULL)::INT + (Selling_type IS NULL)::INT
            + (Transmission IS NULL)::INT AS INTEGER) AS defaulted
FROM d
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.validate(_requests(spark, data_dir))


VALIDATE_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, {REASONS_SQL} IS NULL AS valid, {REASONS_SQL} AS reasons FROM req
"""


def check_input_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.input_domain(_requests(spark, data_dir))


CHECK_INPUT_DOMAIN_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_requests),
f AS (SELECT request_id, Present_Price BETWEEN 0.5 AND 300 AS price_ok,
             Driven_kms BETWEEN 0 AND 300000 AS kms_ok, Owner IN (0, 1, 2, 3) AS owner_ok,
             Car_Age BETWEEN 0 AND 30 AS age_ok, Fuel_Type IN ('Petrol', 'Diesel', 'CNG') AS fuel_ok,
             Selling_type IN ('Dealer', 'Individual') AS seller_ok,
             Transmission IN ('Manual', 'Automatic') AS transmission_ok FROM d)
SELECT *, coalesce(price_ok AND kms_ok AND owner_ok AND age_ok AND fuel_ok AND seller_ok
                   AND transmission_ok, false) AS in_domain FROM f
"""


def flag_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(features(spark, data_dir))
    return scoring.extrapolation_flags(_requests(spark, data_dir), train)


FLAG_EXTRAPOLATION_SQL = f"""
WITH {FEATURE_TABLE_CTE}, t AS (SELECT * FROM ft WHERE {TRAIN_FILTER}),
b AS (SELECT 'Present_Price' AS name, min(Present_Price)::DOUBLE AS lo, max(Present_Price)::DOUBLE AS hi FROM t
      UNION ALL SELECT 'Driven_kms', min(Driven_kms), max(Driven_kms) FROM t
      UNION ALL SELECT 'Owner', min(Owner), max(Owner) FROM t
      UNION ALL SELECT 'Car_Age', min(Car_Age), max(Car_Age) FROM t),
d AS (SELECT DISTINCT * FROM score_requests),
l AS (SELECT request_id, 'Present_Price' AS name, Present_Price::DOUBLE AS value FROM d
      UNION ALL SELECT request_id, 'Driven_kms', Driven_kms FROM d
      UNION ALL SELECT request_id, 'Owner', Owner FROM d
      UNION ALL SELECT request_id, 'Car_Age', Car_Age FROM d)
SELECT request_id, l.name, value, lo AS train_min, hi AS train_max, value > hi AS above, value < lo AS below
FROM l JOIN b USING (name)
"""


def score_request_table(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Price every request with a stored linear run; writes the scored table."""
    run = load_run(spark, data_dir, run_id, with_mae=True)
    scored = scoring.score_table(_requests(spark, data_dir), run)
    path = result_path(spark, data_dir, "scored_requests", f"run-{run_id}")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SCORE_REQUEST_TABLE_SQL = f"""
WITH {REQUESTS_CTE}, s AS ({_terms_score_sql('req')}),
v AS (SELECT request_id, {REASONS_SQL} AS reasons, Present_Price,
             CASE WHEN {REASONS_SQL} IS NULL THEN prediction END AS prediction FROM s),
m AS (SELECT MAE AS mae FROM model_runs WHERE run_id = 1),
k AS (SELECT v.*, m.mae, prediction IS NOT NULL AND prediction >= 0 AND m.mae IS NOT NULL
             AND m.mae <> 0 AS ok FROM v LEFT JOIN m ON true)
SELECT request_id, reasons IS NULL AS valid, reasons, prediction, prediction < 0 AS negative,
       CASE WHEN ok THEN greatest(prediction - mae, 0.0) END AS band_low,
       CASE WHEN ok THEN prediction + mae END AS band_high,
       Present_Price > 92.6 AS extrapolation
FROM k
"""


def smoke_score_check(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    return scoring.smoke_cases(spark, load_run(spark, data_dir, run_id))


SMOKE_SCORE_CHECK_SQL = f"""
WITH c AS (SELECT * FROM (VALUES ('default', 6.0, 30000, 0, 5, 'Petrol', 'Dealer', 'Manual'),
                                 ('dearer', 25.0, 30000, 0, 5, 'Diesel', 'Dealer', 'Automatic'))
           t(case_name, Present_Price, Driven_kms, Owner, Car_Age, Fuel_Type, Selling_type, Transmission)),
s AS ({_terms_score_sql('c')}),
b AS (SELECT prediction AS base FROM s WHERE case_name = 'default')
SELECT case_name AS "case", prediction, CAST(round_even(prediction * 100000, 0) AS BIGINT) AS rupees,
       CASE WHEN case_name = 'dearer' THEN prediction > base END AS higher
FROM s, b
WHERE EXISTS (SELECT 1 FROM model_terms WHERE run_id = 1 AND Feature = 'intercept')
"""


def what_if_rescore(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    return scoring.what_if(_requests(spark, data_dir), load_run(spark, data_dir, run_id))


WHAT_IF_RESCORE_SQL = f"""
WITH {REQUESTS_CTE}, v AS (SELECT * FROM req WHERE {REASONS_SQL} IS NULL),
b AS ({_terms_score_sql('v')}),
w AS (SELECT request_id, 25.0 AS Present_Price, Driven_kms, Owner, Car_Age, 'Diesel' AS Fuel_Type,
             Selling_type, 'Automatic' AS Transmission FROM v),
a AS ({_terms_score_sql('w')})
SELECT b.request_id, b.prediction AS base, a.prediction AS what_if, a.prediction > b.prediction AS rose
FROM b JOIN a USING (request_id)
"""


def flag_mispriced(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    return scoring.mispriced(_requests(spark, data_dir), load_run(spark, data_dir, run_id, with_mae=True))


FLAG_MISPRICED_SQL = f"""
WITH {REQUESTS_CTE}, v AS (SELECT * FROM req WHERE {REASONS_SQL} IS NULL AND asking_price IS NOT NULL),
s AS ({_terms_score_sql('v')}), m AS (SELECT MAE AS mae FROM model_runs WHERE run_id = 1)
SELECT request_id, asking_price, prediction,
       CASE WHEN asking_price - prediction > mae THEN 'over'
            WHEN prediction - asking_price > mae THEN 'under' ELSE 'fair' END AS verdict
FROM s LEFT JOIN m ON true
"""


def format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.summary_labels(_requests(spark, data_dir))


FORMAT_SUMMARY_SQL = f"""
WITH {REQUESTS_CTE},
d AS (SELECT *, CAST(abs(CAST(round_even(Present_Price * 100000, 0) AS BIGINT)) AS VARCHAR) AS d,
             CAST(round_even(Present_Price * 100000, 0) AS BIGINT) AS rupees,
             {PRICE_LABEL_SQL.format(x='Present_Price')} AS price_label FROM req)
SELECT request_id, format('{{:,}}', Driven_kms) || ' km' AS kms_label,
       CAST(Car_Age AS VARCHAR) || ' years' AS age_label, price_label,
       'You selected ' || price_label || ' (₹' || CASE WHEN rupees < 0 THEN '-' ELSE '' END
         || ({INDIAN_DIGITS_SQL}) || ') · you can go up to ₹3.00 Crore' AS caption
FROM d
"""

STREAM_SCORE_REQUESTS_SQL = f"""
SELECT request_id, valid, reasons, prediction, band_low, band_high FROM ({SCORE_REQUEST_TABLE_SQL})
"""
