"""Refit the linear price model again and again: month by month, or on many random splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.config import CATEGORICAL_INPUTS, NUMERIC_INPUTS, ROW_ID
from lakhwise.functions.split import is_test
from lakhwise.operators.products import (ProductFit, input_labels, medians, modes, score_groups, summed_products,
                                         value_counts)
from lakhwise.operators.profile import long_values
from lakhwise.session import written


def fit_months(listings: DataFrame) -> list[ProductFit]:
    """One model for each month that has earlier listings. ``listings`` has ``month``, the
    inputs and a price in every row."""
    later = F.broadcast(listings.select(F.col("month").alias("until")).distinct())
    before = lambda cols, kind: value_counts(listings, cols, kind, "month").join(later, F.col("month") < F.col("until"))
    labels = input_labels(listings)
    median, mode = medians(before(NUMERIC_INPUTS, "double"), "until"), modes(before(CATEGORICAL_INPUTS, "string"), "until")
    models, total = [], None
    for month, products in summed_products(listings, labels, "month").items():
        if total is not None:
            models.append(ProductFit.fit(month, total, labels, median.get(month, {}), mode.get(month, {})))
        total = products if total is None else total + products
    return models


def score_splits(listings: DataFrame, seeds: list[int]) -> DataFrame:
    """(``seed``, ``train_rows``, ``test_rows``, ``MAE``, ``RMSE``, ``R2``): the model refitted on the training rows
    of each seed's split and scored on its test rows. ``listings`` has a price in every row."""
    tests = F.array_remove(F.array(*[F.when(is_test(ROW_ID, s), F.lit(s)).otherwise(0) for s in seeds]), 0)
    # The hashes of all splits are dear, so they are computed once.
    rows = written(listings.withColumn("tests", tests), "splits")

    def training_counts(cols: list[str], kind: str) -> DataFrame:
        tested = [F.count_if(F.array_contains("tests", s)).alias(f"s{s}") for s in seeds]
        counts = (long_values(rows, cols, kind, ["tests"]).dropna(subset=["value"])
                  .groupBy("name", "value").agg(F.count(F.lit(1)).alias("all"), *tested))
        trained = F.explode(F.array(*[F.struct(F.lit(s).alias("seed"), (F.col("all") - F.col(f"s{s}")).alias("n")) for s in seeds]))
        return counts.select("name", "value", trained.alias("t")).select("name", "value", "t.*").filter("n > 0")

    labels = input_labels(listings)
    median, mode = medians(training_counts(NUMERIC_INPUTS, "double"), "seed"), modes(training_counts(CATEGORICAL_INPUTS, "string"), "seed")
    # Seed 0 stands for all rows; a split's training rows are those without its test rows.
    products = summed_products(rows.withColumn("seed", F.concat(F.array(F.lit(0)), "tests")), labels, "seed")
    fits = [ProductFit.fit(s, products[0] - products.get(s, 0), labels, median.get(s, {}), mode.get(s, {}))
            for s in seeds if 0 in products and s in median]
    return score_groups(rows.withColumn("seed", F.explode("tests")), fits, "seed")
