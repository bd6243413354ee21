"""Watching a price model in use: how well its error bands hold, how far its inputs have
moved, and what comparable listings ask."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakhwise.config import CATEGORICAL_INPUTS, NUMERIC_INPUTS, TARGET
from lakhwise.functions.stats import nan_to_null, without_nan
from lakhwise.operators.evaluation import ACTUAL, PREDICTED, clean_log, pairs
from lakhwise.operators.joins import salted_join
from lakhwise.operators.profile import long_values
from lakhwise.operators.running import running_totals, totals_up_to
from lakhwise.operators.scoring import distinct_requests, with_defaults
from lakhwise.session import written

COMPARED = ["Car_Age", *CATEGORICAL_INPUTS]


def price_band_coverage(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and tenth of its estimates, from cheap to dear: how many realised prices lie
    within the run's registered error, and the error that 90 % of them do not exceed."""
    registered = runs.select("run_id", nan_to_null("MAE").alias("registered")).filter("registered > 0")
    priced = salted_join(pairs(log).filter("predicted >= 0"), registered, ["run_id"], salt_from="pred_id")
    ordered = running_totals(priced.withColumns({"error": F.abs(F.col("actual") - F.col("predicted")), "place": F.lit(1)}),
                             ["run_id"], ["predicted", "pred_id"], ["place"])
    total = ordered.groupBy("run_id").agg(F.max("place").alias("total"))
    segment = F.expr("CAST((10 * place + total - 1) DIV total AS INT)")
    tenths = salted_join(ordered, total, ["run_id"], salt_from="pred_id").withColumns({"segment": segment, "rank": F.lit(1)})
    ranked = running_totals(tenths, ["run_id", "segment"], ["error", "pred_id"], ["rank"])
    size = F.expr("segment * total DIV 10 - (segment - 1) * total DIV 10")
    inside = F.col("actual").between(F.greatest(F.col("predicted") - F.col("registered"), F.lit(0.0)),
                                     F.col("predicted") + F.col("registered"))
    return ranked.groupBy("run_id", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.min("predicted").alias("low"), F.max("predicted").alias("high"),
        F.avg("error").alias("MAE"), F.count_if(inside).alias("covered"),
        F.min(F.when(10 * F.col("rank") >= 9 * size, F.col("error"))).alias("width_90"))


def _wanted_errors(counts: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    """The errors at the ``wanted`` places of a run's part of one range; a place counts only earlier months."""
    counts = counts.sort_values(["run_id", "error"])
    runs, errors, months, n = (counts[c].to_numpy() for c in ("run_id", "error", "month", "n"))
    starts, ends = (np.searchsorted(runs, wanted["run"], side) for side in ("left", "right"))
    width = [errors[start + np.searchsorted(np.cumsum(np.where(months[start:end] < until, n[start:end], 0)), place)]
             for start, end, until, place in zip(starts, ends, wanted["until"], wanted["place"])]
    return pd.DataFrame({"run_id": wanted["run"], "month": wanted["until"], "width": width})


def backtest_bands(log: DataFrame) -> DataFrame:
    """Per run and month of its realised prices: the half-width of the 90 % band that all earlier
    months suggest, and how many of the month's own prices it covers.

    Errors are counted by value and cut into ranges of their order. From the ranges' sizes follows
    which one holds each month's wanted error, and only that one is searched. The search reads a
    range once for all months, so no error is repeated for each later month.
    """
    error = F.abs(F.col(ACTUAL) - F.col(PREDICTED)).alias("error")
    month = (12 * F.year("scored_at") + F.month("scored_at") - 1).alias("month")
    counts = (clean_log(log).filter((F.col(PREDICTED) >= 0) & F.col(ACTUAL).isNotNull())
              .select("run_id", month, error).groupBy("run_id", "month", "error").agg(F.count(F.lit(1)).alias("n")))
    counts = written(counts.repartitionByRange("run_id", "error").withColumn("range", F.spark_partition_id()), "errors")
    upto = lambda order, *keys: Window.partitionBy("run_id", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    months = counts.groupBy("run_id", "month").agg(F.sum("n").alias("n")).withColumn(
        "history", F.sum("n").over(upto("month")) - F.col("n"))
    wanted = months.filter("history > 0").select("run_id", F.col("month").alias("until"), F.expr("(9 * history + 9) DIV 10").alias("place"))
    sizes = counts.groupBy("run_id", "range", "month").agg(F.sum("n").alias("held"))
    reached = (sizes.join(wanted, "run_id").filter("month < until").groupBy("run_id", "until", "place", "range")
               .agg(F.sum("held").alias("held")).withColumn("last", F.sum("held").over(upto("range", "until")))
               .filter("last - held < place and place <= last").selectExpr("run_id AS run", "range AS part", "until", "place - last + held AS place"))
    widths = (counts.dropna(subset=["run_id"]).groupBy("range").cogroup(reached.groupBy("part"))
              .applyInPandas(_wanted_errors, "run_id long, month int, width double"))
    covered = counts.join(widths, ["run_id", "month"]).groupBy("run_id", "month", "width").agg(
        F.sum(F.when(F.col("error") <= F.col("width"), F.col("n")).otherwise(0)).alias("covered"))
    first_day = F.expr("make_date(CAST(month DIV 12 AS INT), month % 12 + 1, 1)").alias("month")
    return months.join(covered, ["run_id", "month"], "left").select("run_id", first_day, "n", "history", "width", "covered")


def comparable_listings(requests: DataFrame, ft: DataFrame, margin: float = 0.1) -> DataFrame:
    """Per request, the number and mean asking price of the listings with the same age and
    labels whose showroom price lies within ``margin`` of the request's.

    Equal requests are looked up once. A lookup takes the difference of two running totals
    over the listings' prices, so no pair of request and listing is formed.
    """
    asked = with_defaults(without_nan(distinct_requests(requests)))
    cells = (without_nan(ft).filter(F.col(TARGET).isNotNull() & F.col("Present_Price").isNotNull())
             .dropna(subset=COMPARED).groupBy(*COMPARED, F.col("Present_Price").alias("value"))
             # Decimal sums, so that the difference of two large totals is exact.
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(TARGET).cast("decimal(28,12)")).alias("price")))
    bounds = F.array(F.struct((F.lit(1 - margin) * F.col("Present_Price")).alias("value"), F.lit(False).alias("inclusive")),
                     F.struct((F.lit(1 + margin) * F.col("Present_Price")).alias("value"), F.lit(True).alias("inclusive")))
    points = (asked.filter("Present_Price > 0").select(*COMPARED, "Present_Price").distinct()
              .select("*", F.inline(bounds)))
    part = lambda c: F.sum(F.when(F.col("inclusive"), F.col(c)).otherwise(-F.col(c)))
    found = totals_up_to(points, cells, COMPARED, ["n", "price"]).groupBy(*COMPARED, "Present_Price").agg(
        part("n").alias("comparables"), part("price").cast("double").alias("total"))
    # Nearly every request may ask for something else, so ``found`` is not repeated for hot keys.
    return asked.join(found, [*COMPARED, "Present_Price"], "left").select(
        "request_id", F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
        F.when(F.col("comparables") > 0, F.col("total") / F.col("comparables")).alias("average_price"), "asking_price")


def _number_distances(counts: DataFrame, base: DataFrame) -> DataFrame:
    """Largest gap between the two cumulative distributions (month, name, distance).

    The gap is largest at a request's value or just below one, so only those are compared.
    """
    points = counts.select("name", "value").distinct().select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("inclusive"))
    known = totals_up_to(points, base, ["name"], ["n"]).groupBy("name", "value").agg(
        F.max(F.when(F.col("inclusive"), F.col("n"))).alias("upto"), F.max(F.when(~F.col("inclusive"), F.col("n"))).alias("below"))
    along = running_totals(counts.withColumn("seen", F.col("n")), ["month", "name"], ["value"], ["seen"])
    sizes = counts.groupBy("month", "name").agg(F.sum("n").alias("requests"))
    totals = base.groupBy("name").agg(F.sum("n").alias("listings"))
    gap = lambda seen, listed: F.abs(seen / F.col("requests") - F.col(listed) / F.col("listings"))
    return (along.join(known, ["name", "value"]).join(sizes, ["month", "name"]).join(totals, "name")
            .groupBy("month", "name").agg(F.max(F.greatest(
                gap(F.col("seen"), "upto"), gap(F.col("seen") - F.col("n"), "below"))).alias("distance")))


def _label_distances(counts: DataFrame, base: DataFrame) -> DataFrame:
    """Half the summed differences of the labels' shares (month, name, distance)."""
    sizes = counts.groupBy("month", "name").agg(F.sum("n").alias("requests"))
    totals = base.groupBy("name").agg(F.sum("n").alias("listings"))
    here, there = F.col("n") / F.col("requests"), F.coalesce("listed", F.lit(0)) / F.col("listings")
    # Labels that a month lacks differ by their whole share among the listings.
    return (counts.join(base.withColumnRenamed("n", "listed"), ["name", "value"], "left")
            .join(sizes, ["month", "name"]).join(totals, "name").groupBy("month", "name")
            .agg(((F.sum(F.abs(here - there)) + 1 - F.sum(there)) / 2).alias("distance")))


def input_drift(requests: DataFrame, trained_on: DataFrame) -> DataFrame:
    """Per month and model input, the distance (0 to 1) between the values that requests
    hold and those of the listings a model was trained on."""
    asked = without_nan(distinct_requests(requests)).withColumn("month", F.trunc("requested_at", "month"))
    inputs = [*NUMERIC_INPUTS, *CATEGORICAL_INPUTS]
    sizes = (asked.groupBy("month").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in inputs])
             .unpivot(["month", "n"], inputs, "name", "nulls"))
    distances = []
    for cols, kind, distance in ((NUMERIC_INPUTS, "double", _number_distances), (CATEGORICAL_INPUTS, "string", _label_distances)):
        counts = long_values(asked, cols, kind, ["month"]).dropna(subset=["value"]).groupBy("month", "name", "value").agg(F.count(F.lit(1)).alias("n"))
        base = long_values(without_nan(trained_on), cols, kind).dropna(subset=["value"]).groupBy("name", "value").agg(
            F.count(F.lit(1)).alias("n"))
        distances.append(distance(written(counts, "request-values"), written(base, "listing-values")))
    return (sizes.join(distances[0].unionByName(distances[1]), ["month", "name"], "left")
            .select("month", F.col("name").alias("input"), "n", "nulls", "distance"))
