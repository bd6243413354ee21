"""Jobs that watch the price model in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakhwise.config import CATEGORICAL_INPUTS, NUMERIC_INPUTS, ROW_ID
from lakhwise.operators import monitoring
from lakhwise.operators.features import training_rows
from lakhwise.plans.common import FEATURE_TABLE_CTE, TRAIN_FILTER, features, materialized_features
from lakhwise.plans.run_jobs import LOG_CTE
from lakhwise.sources.tables import read_table


def calibrate_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often realised prices fall inside each run's error band, by tenth of its estimates."""
    return monitoring.price_band_coverage(read_table(spark, data_dir, "price_predictions"),
                                          read_table(spark, data_dir, "model_runs"))


CALIBRATE_PRICE_BANDS_SQL = f"""
WITH {LOG_CTE},
x AS (SELECT run_id, pred_id, a, p, abs(a - p) AS e, MAE AS m FROM log JOIN model_runs USING (run_id)
      WHERE a IS NOT NULL AND p >= 0 AND MAE > 0 AND NOT isnan(MAE)),
o AS (SELECT *, CAST(ceil(10 * row_number() OVER (PARTITION BY run_id ORDER BY p, pred_id)
                          / count(*) OVER (PARTITION BY run_id)) AS INTEGER) AS segment FROM x)
SELECT run_id, segment, count(*) AS n, min(p) AS low, max(p) AS high, avg(e) AS MAE,
       count(*) FILTER (WHERE a BETWEEN greatest(p - m, 0) AND p + m) AS covered, quantile_disc(e, 0.9) AS width_90
FROM o GROUP BY run_id, segment
"""


def backtest_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's 90 % error band, recalibrated every month on the months before, tried on the month itself."""
    return monitoring.backtest_bands(read_table(spark, data_dir, "price_predictions"))


BACKTEST_PRICE_BANDS_SQL = f"""
WITH {LOG_CTE}, t AS (SELECT DISTINCT pred_id, CAST(date_trunc('month', scored_at) AS DATE) AS month FROM price_predictions),
x AS (SELECT run_id, month, abs(a - p) AS e FROM log JOIN t USING (pred_id) WHERE a IS NOT NULL AND p >= 0),
m AS (SELECT run_id, month, count(*) AS n FROM x GROUP BY run_id, month),
h AS (SELECT m.run_id, m.month, e, count(*) OVER (PARTITION BY m.run_id, m.month) AS history,
             row_number() OVER (PARTITION BY m.run_id, m.month ORDER BY e) AS place
      FROM m JOIN x ON x.run_id = m.run_id AND x.month < m.month),
w AS (SELECT run_id, month, history, e AS width FROM h WHERE place = (9 * history + 9) // 10),
c AS (SELECT run_id, month, count(*) FILTER (WHERE e <= width) AS covered FROM x JOIN w USING (run_id, month) GROUP BY run_id, month)
SELECT run_id, month, n, coalesce(history, 0) AS history, width, covered
FROM m LEFT JOIN w USING (run_id, month) LEFT JOIN c USING (run_id, month)
"""


def estimate_from_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """What comparable listings ask, as a benchmark for every request."""
    return monitoring.comparable_listings(read_table(spark, data_dir, "score_requests"), features(spark, data_dir))


ESTIMATE_FROM_COMPARABLES_SQL = f"""
WITH {FEATURE_TABLE_CTE},
r AS (SELECT request_id, coalesce(any_value(Present_Price), 6.0) AS price, coalesce(any_value(Car_Age), 5) AS Car_Age,
             coalesce(any_value(Fuel_Type), 'Petrol') AS Fuel_Type, coalesce(any_value(Selling_type), 'Dealer') AS Selling_type,
             coalesce(any_value(Transmission), 'Manual') AS Transmission, any_value(asking_price) AS asking_price
      FROM score_requests GROUP BY request_id)
SELECT request_id, count(ft.row_id) AS comparables, avg(ft.Selling_Price) AS average_price, any_value(asking_price) AS asking_price
FROM r LEFT JOIN ft ON ft.Car_Age = r.Car_Age AND ft.Fuel_Type = r.Fuel_Type AND ft.Selling_type = r.Selling_type
  AND ft.Transmission = r.Transmission AND ft.Selling_Price IS NOT NULL AND price > 0
  AND ft.Present_Price BETWEEN 0.9::DOUBLE * price AND 1.1::DOUBLE * price
GROUP BY request_id
"""


def monitor_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's requests have moved from the training listings, input by input."""
    ft = materialized_features(spark, data_dir, [ROW_ID, *NUMERIC_INPUTS, *CATEGORICAL_INPUTS])
    return monitoring.input_drift(read_table(spark, data_dir, "score_requests"), training_rows(ft))


def _long_sql(source: str, cols: list[str], kind: str, keep: str = "") -> str:
    return " UNION ALL ".join(f"SELECT {keep}'{c}' AS input, CAST({c} AS {kind}) AS v FROM {source}" for c in cols)


MONITOR_INPUT_DRIFT_SQL = f"""
WITH {FEATURE_TABLE_CTE}, t AS (SELECT * FROM ft WHERE {TRAIN_FILTER}),
q AS (SELECT DISTINCT * REPLACE (CAST(date_trunc('month', requested_at) AS DATE) AS requested_at) FROM score_requests),
months AS (SELECT DISTINCT requested_at AS month FROM q),
sizes AS (SELECT month, input, count(*) AS n, count(*) - count(v) AS nulls
          FROM ({_long_sql("q", NUMERIC_INPUTS + CATEGORICAL_INPUTS, "VARCHAR", "requested_at AS month, ")}) GROUP BY month, input),
numbers AS (SELECT month, input, v, 1 AS r, 0 AS b FROM ({_long_sql("q", NUMERIC_INPUTS, "DOUBLE", "requested_at AS month, ")})
            WHERE v IS NOT NULL UNION ALL
            SELECT month, input, v, 0, 1 FROM ({_long_sql("t", NUMERIC_INPUTS, "DOUBLE")}), months WHERE v IS NOT NULL),
shares AS (SELECT month, input, sum(r) OVER upto / nullif(sum(r) OVER whole, 0) - sum(b) OVER upto / nullif(sum(b) OVER whole, 0) AS gap
           FROM numbers WINDOW whole AS (PARTITION BY month, input),
             upto AS (PARTITION BY month, input ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
labels AS (SELECT month, input, v, 1 AS r, 0 AS b FROM ({_long_sql("q", CATEGORICAL_INPUTS, "VARCHAR", "requested_at AS month, ")})
           WHERE v IS NOT NULL UNION ALL
           SELECT month, input, v, 0, 1 FROM ({_long_sql("t", CATEGORICAL_INPUTS, "VARCHAR")}), months WHERE v IS NOT NULL),
parts AS (SELECT month, input, sum(r) / nullif(sum(sum(r)) OVER (PARTITION BY month, input), 0)
                 - sum(b) / nullif(sum(sum(b)) OVER (PARTITION BY month, input), 0) AS gap FROM labels GROUP BY month, input, v),
d AS (SELECT month, input, max(abs(gap)) AS distance FROM shares GROUP BY month, input UNION ALL
      SELECT month, input, sum(abs(gap)) / 2 FROM parts GROUP BY month, input)
SELECT month, input, n, nulls, distance FROM sizes LEFT JOIN d USING (month, input)
"""
