"""Pricing valuation requests with a linear run, as a table job.

A request table of any size flows through: collapse retried requests, give
unanswered fields the form's defaults, validate (invalid rows stay, with their
reasons and no price), score, flag negative and extrapolated cases, and add an
error band of plus or minus the run's MAE. The run itself is model-sized and
is loaded once per job; every step after that is a projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakhwise.config import (FORM_AGE_RANGE, FORM_DEFAULTS, FORM_FUEL_LABELS, FORM_KMS_RANGE,
                             FORM_OWNER_VALUES, FORM_PRICE_RANGE, FORM_SELLER_LABELS,
                             FORM_TRANSMISSION_LABELS, NUMERIC_INPUTS, TRAINING_MAX_PRESENT_PRICE,
                             WHAT_IF_OVERRIDES)
from lakhwise.functions import formats
from lakhwise.operators.evaluation import band_columns
from lakhwise.operators.linear_run import LinearRun
from lakhwise.sources.requests import requests_from_records

REQUEST_INPUTS = ["Present_Price", "Driven_kms", "Owner", "Car_Age",
                  "Fuel_Type", "Selling_type", "Transmission"]


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request; a retried request repeats the whole row."""
    return requests.dropDuplicates([key])


def with_defaults(requests: DataFrame, defaults: dict = FORM_DEFAULTS) -> DataFrame:
    """Unanswered fields take the form's defaults; adds ``defaulted`` (0-7)."""
    missing = reduce(lambda a, b: a + b,
                     [F.col(c).isNull().cast("int") for c in defaults]).alias("defaulted")
    filled = [F.coalesce(F.col(c), F.lit(defaults[c])).cast(requests.schema[c].dataType).alias(c)
              if c in defaults else F.col(c) for c in requests.columns]
    return requests.select(*filled, missing)


def reasons(price: Column | None = None) -> Column:
    """'price' for a non-positive showroom price, 'negative' for negative km, age
    or owners, joined by ','; NULL when the request is valid."""
    price = price if price is not None else F.col("Present_Price")
    bad_price = F.when(price <= 0, F.lit("price"))
    neg = (F.col("Driven_kms") < 0) | (F.col("Car_Age") < 0) | (F.col("Owner") < 0)
    bad_neg = F.when(neg, F.lit("negative"))
    joined = F.concat_ws(",", bad_price, bad_neg)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def validate(requests: DataFrame) -> DataFrame:
    d = with_defaults(distinct_requests(requests))
    r = reasons()
    return d.select("request_id", r.isNull().alias("valid"), r.alias("reasons"))


def input_domain(requests: DataFrame) -> DataFrame:
    """Per request, whether each field lies in the form's domain (NULL for a null field)."""
    d = distinct_requests(requests)
    flags = {
        "price_ok": F.col("Present_Price").between(*FORM_PRICE_RANGE),
        "kms_ok": F.col("Driven_kms").between(*FORM_KMS_RANGE),
        "owner_ok": F.col("Owner").isin(FORM_OWNER_VALUES),
        "age_ok": F.col("Car_Age").between(*FORM_AGE_RANGE),
        "fuel_ok": F.col("Fuel_Type").isin(FORM_FUEL_LABELS),
        "seller_ok": F.col("Selling_type").isin(FORM_SELLER_LABELS),
        "transmission_ok": F.col("Transmission").isin(FORM_TRANSMISSION_LABELS),
    }
    all_ok = reduce(lambda a, b: a & b, [F.coalesce(v, F.lit(False)) for v in flags.values()])
    return d.select("request_id", *[v.alias(k) for k, v in flags.items()], all_ok.alias("in_domain"))


def extrapolation_flags(requests: DataFrame, train_ft: DataFrame,
                        cols: list[str] = NUMERIC_INPUTS) -> DataFrame:
    """Per request and numeric input: value outside the training range?"""
    bounds = train_ft.agg(*[F.struct(F.min(F.col(c).cast("double")).alias("train_min"),
                                     F.max(F.col(c).cast("double")).alias("train_max")).alias(c)
                            for c in cols]).unpivot([], cols, "name", "b") \
        .select("name", "b.train_min", "b.train_max")
    d = distinct_requests(requests).select("request_id", *[F.col(c).cast("double") for c in cols])
    lv = d.unpivot(["request_id"], cols, "name", "value")
    j = lv.join(F.broadcast(bounds), "name")
    return j.select("request_id", "name", "value", "train_min", "train_max",
                    (F.col("value") > F.col("train_max")).alias("above"),
                    (F.col("value") < F.col("train_min")).alias("below"))


def score_table(requests: DataFrame, run: LinearRun) -> DataFrame:
    """The full scoring pass; one row per distinct request."""
    d = with_defaults(distinct_requests(requests))
    r = reasons()
    pred = F.when(r.isNull(), run.predict())
    mae = F.lit(run.mae).cast("double")
    lo, hi = band_columns(F.col("prediction"), mae)
    scored = d.select("request_id", r.isNull().alias("valid"), r.alias("reasons"),
                      pred.alias("prediction"),
                      (F.col("Present_Price") > TRAINING_MAX_PRESENT_PRICE).alias("extrapolation"))
    return scored.select("request_id", "valid", "reasons", "prediction",
                         (F.col("prediction") < 0).alias("negative"),
                         lo.alias("band_low"), hi.alias("band_high"), "extrapolation")


def valid_with_defaults(requests: DataFrame) -> DataFrame:
    return with_defaults(distinct_requests(requests)).filter(reasons().isNull())


def what_if(requests: DataFrame, run: LinearRun, overrides: dict = WHAT_IF_OVERRIDES) -> DataFrame:
    d = valid_with_defaults(requests)
    base = run.predict()
    alt = run.predict(values={k: F.lit(v) for k, v in overrides.items()})
    return d.select("request_id", base.alias("base"), alt.alias("what_if")) \
        .withColumn("rose", F.col("what_if") > F.col("base"))


def mispriced(requests: DataFrame, run: LinearRun) -> DataFrame:
    d = valid_with_defaults(requests).filter(F.col("asking_price").isNotNull())
    mae = F.lit(run.mae).cast("double")
    s = d.select("request_id", "asking_price", run.predict().alias("prediction"))
    gap = F.col("asking_price") - F.col("prediction")
    return s.withColumn("verdict", F.when(gap > mae, "over").when(-gap > mae, "under")
                        .otherwise("fair"))


def smoke_cases(spark, run: LinearRun) -> DataFrame:
    """The default request and the dearer diesel automatic, scored and compared."""
    default = dict(FORM_DEFAULTS)
    dearer = {**default, **WHAT_IF_OVERRIDES}
    cases = requests_from_records(spark, [default, dearer]).select(
        F.when(F.col("request_id") == 1, "default").otherwise("dearer").alias("case"), *REQUEST_INPUTS)
    if run.intercept is None:
        return cases.select("case", F.lit(None).cast("double").alias("prediction"),
                            F.lit(None).cast("long").alias("rupees"),
                            F.lit(None).cast("boolean").alias("higher")).limit(0)
    scored = cases.select("case", run.predict().alias("prediction"))
    base = scored.filter(F.col("case") == "default").select(F.col("prediction").alias("__base"))
    return scored.crossJoin(base).select(
        "case", "prediction", formats.lakh_to_rupees("prediction").alias("rupees"),
        F.when(F.col("case") == "dearer", F.col("prediction") > F.col("__base")).alias("higher"))


def summary_labels(requests: DataFrame) -> DataFrame:
    d = with_defaults(distinct_requests(requests))
    return d.select("request_id", formats.kms_label("Driven_kms").alias("kms_label"),
                    formats.age_label("Car_Age").alias("age_label"),
                    formats.price_label("Present_Price").alias("price_label"),
                    formats.price_caption("Present_Price").alias("caption"))
