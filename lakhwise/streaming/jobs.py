"""Streaming jobs.

* ``stream_score_requests``: requests are scored as they arrive and appended to
  a parquet table by the exactly-once file sink; retried requests are dropped by
  streaming de-duplication on the request id.
* ``stream_listing_quality``: running data-quality counts over the feed. Totals
  are a global streaming aggregate; repeats come from a second query that
  de-duplicates rows (state keyed by the row's values) and counts distinct rows.
* ``stream_category_summary``: the category summary over de-duplicated rows.

Each trigger publishes the full current summary (complete output mode into a
``foreachBatch`` overwrite, which is idempotent on replay). Progress and state
live in checkpoints; a restart resumes without losing or double-counting rows.
De-duplication keeps every key seen (no watermark), because a late copy must
never be counted; use the RocksDB state store provider for large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakhwise.config import CATEGORY_DIMENSIONS, REFERENCE_YEAR, TARGET
from lakhwise.functions.stats import nan_to_null
from lakhwise.operators.evaluation import ACTUAL, PREDICTED
from lakhwise.operators.models import regression_metrics
from lakhwise.operators import scoring
from lakhwise.operators.dedup import value_columns
from lakhwise.operators.quality import null_cells
from lakhwise.plans.request_jobs import DEFAULT_RUN, load_run
from lakhwise.streaming.common import run_available, stream_dirs, stream_table


def _published(spark: SparkSession, path: str, schema) -> DataFrame:
    """The latest published summary; empty when no trigger has had input yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _publisher(path: str):
    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return publish


def stream_score_requests(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    run = load_run(spark, data_dir, run_id, with_mae=True)
    ckpt, out = stream_dirs(spark, f"score_requests-run-{run_id}", data_dir)
    src = stream_table(spark, data_dir, "score_requests")
    scored = scoring.score_table(src, run).drop("negative", "extrapolation")
    q = (scored.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    run_available(q)
    return spark.read.schema(scored.schema).parquet(out)


def _quality_totals(src: DataFrame) -> DataFrame:
    neg = (F.coalesce(F.col("Selling_Price") < 0, F.lit(False))
           | F.coalesce(F.col("Present_Price") < 0, F.lit(False))
           | F.coalesce(F.col("Driven_kms") < 0, F.lit(False)))
    return src.groupBy().agg(
        F.count(F.lit(1)).cast("long").alias("rows"), null_cells(src).alias("null_cells"),
        F.count_if(neg).cast("long").alias("negative_values"),
        F.count_if(F.col("Year") > REFERENCE_YEAR).cast("long").alias("future_rows"),
        F.count_if(F.col("Selling_Price") > F.col("Present_Price")).cast("long").alias("above_showroom"))


def stream_listing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "car_listings")
    ckpt_t, out_t = stream_dirs(spark, "listing_quality_totals", data_dir)
    ckpt_d, out_d = stream_dirs(spark, "listing_quality_distinct", data_dir)
    totals = (_quality_totals(src).writeStream.outputMode("complete")
              .option("checkpointLocation", ckpt_t).foreachBatch(_publisher(out_t))
              .trigger(availableNow=True).start())
    distinct = (src.dropDuplicates(value_columns(src)).groupBy()
                .agg(F.count(F.lit(1)).cast("long").alias("distinct_rows"))
                .writeStream.outputMode("complete").option("checkpointLocation", ckpt_d)
                .foreachBatch(_publisher(out_d)).trigger(availableNow=True).start())
    run_available(totals)
    run_available(distinct)
    zero_t = spark.createDataFrame([(0, 0, 0, 0, 0)], "rows long, null_cells long, negative_values long, "
                                   "future_rows long, above_showroom long")
    t = _published(spark, out_t, zero_t.schema).unionByName(zero_t).agg(
        *[F.max(c).alias(c) for c in zero_t.columns])
    d = _published(spark, out_d, "distinct_rows long").agg(
        F.coalesce(F.max("distinct_rows"), F.lit(0)).alias("distinct_rows"))
    return t.crossJoin(d).select(
        "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeats"), "null_cells",
        "negative_values", "future_rows", "above_showroom",
        ((F.col("negative_values") > 0) | (F.col("future_rows") > 0)).alias("unusual_found"))


def stream_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "car_listings")
    ckpt, out = stream_dirs(spark, "category_summary", data_dir)
    kept = src.dropDuplicates(value_columns(src))
    y = F.col(TARGET)
    labelled = (kept.select(y, *CATEGORY_DIMENSIONS)
                .unpivot([TARGET], CATEGORY_DIMENSIONS, "Variable", "Category")
                .filter(F.col("Category").isNotNull()))
    agg = labelled.groupBy("Variable", "Category").agg(
        F.sum(y).alias("__sum"), F.count(y).alias("__n"), F.count(F.lit(1)).cast("long").alias("Count"))
    q = (agg.writeStream.outputMode("complete").option("checkpointLocation", ckpt)
         .foreachBatch(_publisher(out)).trigger(availableNow=True).start())
    run_available(q)
    pub = _published(spark, out, agg.schema)
    return pub.select("Variable", "Category",
                      F.try_divide(F.col("__sum"), F.col("__n")).alias("Average_Selling_Price"), "Count")


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running MAE, RMSE and R2 per run over the prediction log as it streams in.

    Re-delivered entries are dropped by de-duplication on the entry id; NaN prices count as
    missing. The figures are those of the batch job, kept up to date by the stream.
    """
    src = stream_table(spark, data_dir, "price_predictions").dropDuplicates(["pred_id"])
    metrics = regression_metrics(src, ACTUAL, PREDICTED, ["run_id"])
    ckpt, out = stream_dirs(spark, "run_metrics", data_dir)
    q = (metrics.writeStream.outputMode("complete").option("checkpointLocation", ckpt)
         .foreachBatch(_publisher(out)).trigger(availableNow=True).start())
    run_available(q)
    return _published(spark, out, metrics.schema)


def stream_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean asking price per fuel type and listing month, to watch prices move.

    Repeated deliveries count once and a late listing changes its own month, so every key is
    kept. NaN is missing; listings without a fuel type are left out.
    """
    src = stream_table(spark, data_dir, "car_listings")
    src = src.withColumns({c: nan_to_null(c) for c, kind in src.dtypes if kind == "double"})
    ckpt, out = stream_dirs(spark, "price_drift", data_dir)
    means = (src.dropDuplicates(value_columns(src)).filter(F.col("Fuel_Type").isNotNull())
             .groupBy("Fuel_Type", F.trunc("listed_at", "month").alias("month"))
             .agg(F.count(F.lit(1)).cast("long").alias("listings"), F.avg(TARGET).alias("average_price")))
    q = (means.writeStream.outputMode("complete").option("checkpointLocation", ckpt)
         .foreachBatch(_publisher(out)).trigger(availableNow=True).start())
    run_available(q)
    return _published(spark, out, means.schema)


PRICE_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (row_id) REPLACE (
    CASE WHEN isnan(Selling_Price) THEN NULL ELSE Selling_Price END AS Selling_Price,
    CASE WHEN isnan(Present_Price) THEN NULL ELSE Present_Price END AS Present_Price) FROM car_listings)
SELECT Fuel_Type, CAST(date_trunc('month', listed_at) AS DATE) AS month, count(*) AS listings,
       avg(Selling_Price) AS average_price
FROM d WHERE Fuel_Type IS NOT NULL GROUP BY ALL
"""
