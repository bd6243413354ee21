"""The written reports: the market as the feature table shows it, and each experiment's models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakhwise.config import CATEGORY_DIMENSIONS, NUMERIC_INPUTS, ROW_ID, TARGET
from lakhwise.functions.formats import signed3, two_decimals
from lakhwise.functions.names import display_name
from lakhwise.functions.stats import pair_count, pearson, without_nan
from lakhwise.operators import selection, stats
from lakhwise.operators.explain import spreads

PRICES = [TARGET, "Present_Price"]


def _fact(section: str, subject: str, value: Column, n: Column, car_name: Column | None = None) -> Column:
    car_name = F.lit(None) if car_name is None else car_name
    return F.struct(F.lit(section).alias("section"), F.lit(subject).alias("subject"), value.cast("double").alias("value"),
                    n.cast("long").alias("n"), car_name.cast("string").alias("car_name"))


def market_report(ft: DataFrame) -> DataFrame:
    """(section, subject, value, n, car_name, text): size, typical price, correlations with the
    price, mean price per label, and the vehicles that hold a record. ``n`` counts the rows
    behind a value, ``text`` is the value for readers."""
    ft = without_nan(ft)
    rows = F.count(F.lit(1))
    holder = lambda c: F.when(F.max(c).isNotNull(), F.max_by("Car_Name", F.struct(F.col(c), -F.col(ROW_ID))))
    facts = ft.agg(F.array(
        _fact("size", "listings", rows, rows),
        *[_fact("correlation", c, pearson(c, TARGET), pair_count(c, TARGET)) for c in NUMERIC_INPUTS],
        *[_fact("highest", c, F.max(c), F.count(c), holder(c)) for c in ("Driven_kms", *PRICES)]).alias("f"))
    typical = stats.center_and_spread(ft, [TARGET]).select(F.array(
        *[_fact("price", m, F.col(m), F.col("n")) for m in ("mean", "median")]).alias("f"))
    labels = stats.category_summary(ft, CATEGORY_DIMENSIONS, TARGET).select(
        F.col("Variable").alias("section"), F.col("Category").alias("subject"), F.col("Average_Selling_Price").alias("value"),
        F.col("Count").alias("n"), F.lit(None).cast("string").alias("car_name"))
    is_price = F.col("section").isin("price", *CATEGORY_DIMENSIONS) | (
        (F.col("section") == "highest") & F.col("subject").isin(PRICES))
    return facts.unionByName(typical).select(F.inline("f")).unionByName(labels).withColumn(
        "text", F.when(F.col("section") == "correlation", signed3("value"))
        .when(is_price, F.concat(two_decimals("value"), F.lit(" L")))
        .otherwise(F.call_function("format_number", "value", F.lit("0"))))


def _four(c: str) -> Column:
    return F.call_function("format_number", F.col(c), F.lit("0.0000"))


def model_reports(runs: DataFrame, terms: DataFrame, ft: DataFrame, inputs: int = 5) -> DataFrame:
    """(experiment_id, run_id, Model, report): the metrics of an experiment's models, the best
    first, then the inputs that move the best one's price most, with their direction."""
    ranked = selection.rank_runs(without_nan(runs))
    metrics = F.concat("Model", *[x for m in ("R2", "MAE", "RMSE")
                                  for x in (F.lit(": " if m == "R2" else ", "), F.lit(f"{m} "), F.coalesce(_four(m), F.lit("n/a")))])
    listed = lambda place, line: F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct(F.col(place), line.alias("line")))), lambda s: s["line"]), "\n")
    heads = ranked.groupBy("experiment_id").agg(
        F.min_by("run_id", "__pos").alias("run_id"), F.min_by("Model", "__pos").alias("Model"), listed("__pos", metrics).alias("models"))

    named = without_nan(terms).filter("Feature != 'intercept'").withColumn("Feature", display_name("Feature"))
    scaled = F.abs("Coefficient") * F.coalesce("Std", F.lit(1.0))
    weighed = (named.join(heads.select("run_id"), "run_id").join(F.broadcast(spreads(without_nan(ft))), "Feature", "left")
               .withColumn("importance", F.coalesce("Importance", scaled)).filter("importance IS NOT NULL"))
    order = Window.partitionBy("run_id").orderBy(F.desc("importance"), "Feature")
    effect = F.when(F.col("Coefficient") >= 0, ", raises price").when(F.col("Coefficient") < 0, ", lowers price").otherwise("")
    line = F.concat("Feature", F.lit(" ("), _four("importance"), effect, F.lit(")"))
    tops = (weighed.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= inputs)
            .groupBy("run_id").agg(listed("place", line).alias("inputs")))
    return heads.join(tops, "run_id", "left").select(
        "experiment_id", "run_id", "Model", F.concat_ws("\n", "models", "inputs").alias("report"))
