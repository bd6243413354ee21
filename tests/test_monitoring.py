"""Running totals, monthly refits and the reports against plain definitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakhwise.config import CATEGORICAL_INPUTS, NUMERIC_INPUTS, TARGET
from lakhwise.functions.split import is_test
from lakhwise.operators import monitoring
from lakhwise.operators.encoding import encode_labels
from lakhwise.operators.running import running_totals, totals_up_to
from lakhwise.plans import model_jobs, pipeline_jobs
from lakhwise.plans.common import features
from lakhwise.session import result_path
from lakhwise.sources.tables import read_table


def test_running_totals_of_a_dominant_key(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", (i * 7919) % 1000, i, i % 5 or None) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, at long, id long, n long").repartition(16)
    got = {r["id"]: r["n"] for r in running_totals(df, ["key"], ["at", "id"], ["n"]).collect()}
    table = pd.DataFrame(rows, columns=["key", "at", "id", "n"]).fillna(0).sort_values(["at", "id"])
    assert got == dict(zip(table["id"], table.groupby("key")["n"].cumsum()))


def test_totals_up_to_a_value_with_and_without_it(spark):
    cells = spark.createDataFrame([("a", 1.0, 5), ("a", 2.0, 7), ("b", 2.0, 100)], "key string, value double, n long")
    asked = [("a", 0.5, True), ("a", 2.0, False), ("a", 2.0, True), ("a", 9.0, False), ("c", 9.0, True)]
    got = totals_up_to(spark.createDataFrame(asked, "key string, value double, inclusive boolean"), cells, ["key"], ["n"])
    assert {tuple(r)[:3]: r["n"] for r in got.select("key", "value", "inclusive", "n").collect()} == dict(zip(asked, [0, 5, 12, 12, 0]))


def test_label_codes_join_without_copies_of_the_dictionary(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "x"), (4, "b")], "id long, Fuel_Type string")
    codes = spark.createDataFrame([("Fuel_Type", "a", 0), ("Fuel_Type", "b", 1), ("Car_Name", "x", 0)], "name string, label string, code long")
    got = encode_labels(rows, ["Fuel_Type"], codes)
    assert {tuple(r) for r in got.collect()} == {(1, 0), (2, -1), (3, -1), (4, 1)}
    got.explain()
    assert "salt" not in capsys.readouterr().out


def test_comparable_prices_join_without_copies(spark, small_dir, capsys):
    requests = read_table(spark, small_dir, "score_requests")
    monitoring.comparable_listings(requests, features(spark, small_dir)).explain()
    assert "salt" not in capsys.readouterr().out


def test_wanted_errors_count_only_earlier_months():
    counts = pd.DataFrame([(7, 2, 0.5, 3), (7, 1, 0.9, 1), (7, 1, 0.1, 2), (8, 1, 0.2, 9)], columns=["run_id", "month", "error", "n"])
    wanted = pd.DataFrame([(7, 2, 2), (7, 2, 3), (7, 3, 3), (7, 3, 6), (8, 5, 9)], columns=["run", "until", "place"])
    assert monitoring._wanted_errors(counts, wanted)["width"].tolist() == [0.1, 0.9, 0.5, 0.9, 0.2]


def _price_month(earlier, month):
    """One month priced by NumPy's least squares on the filled, centred design of earlier months."""
    labels = [(c, v) for c in CATEGORICAL_INPUTS for v in sorted(earlier[c].dropna().unique())]
    modes = {c: min(earlier[c].mode()) for c in CATEGORICAL_INPUTS}

    def design(rows):
        numbers = rows[NUMERIC_INPUTS].astype(float).fillna(earlier[NUMERIC_INPUTS].astype(float).median())
        return np.column_stack([numbers, *[rows[c].fillna(modes[c]) == v for c, v in labels]]).astype(float)

    x, y = design(earlier), earlier[TARGET].to_numpy()
    weights = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-12)[0]
    return y.mean() + (design(month) - x.mean(0)) @ weights


def test_every_month_is_priced_by_all_earlier_ones(spark, odd_dir):
    got = {r["month"]: r for r in model_jobs.retrain_price_model_monthly(spark, odd_dir).collect()}
    rows = (features(spark, odd_dir).filter(F.col(TARGET).isNotNull() & ~F.isnan(TARGET))
            .withColumn("month", F.trunc("listed_at", "month")).toPandas())
    months = sorted(rows["month"].unique())
    assert sorted(got) == months[1:]
    for m in months[1:]:
        month, earlier = rows[rows["month"] == m], rows[rows["month"] < m]
        error = month[TARGET] - _price_month(earlier, month)
        assert (got[m]["train_rows"], got[m]["test_rows"]) == (len(earlier), len(month))
        assert got[m]["MAE"] == pytest.approx(error.abs().mean(), rel=1e-6)
        assert got[m]["RMSE"] == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-6)

    last = months[-1]
    saved = PipelineModel.load(result_path(spark, odd_dir, "models", "monthly", f"{last:%Y-%m}"))
    priced = saved.transform(features(spark, odd_dir).filter(F.trunc("listed_at", "month") == F.lit(last)))
    mae = priced.filter(~F.isnan(TARGET)).agg(F.avg(F.abs(F.col(TARGET) - F.col("prediction")))).first()[0]
    assert mae == pytest.approx(got[last]["MAE"], rel=1e-6)


def test_report_facts_equal_the_feature_table(spark, small_dir):
    facts = {(r["section"], r["metric"], r["subject"]): r["value"] for r in pipeline_jobs.report_facts(spark, small_dir).collect()}
    ft = features(spark, small_dir).toPandas()
    assert facts["size", "listings", ""] == len(ft)
    assert facts["price", "median", ""] == pytest.approx(ft[TARGET].median())
    dearest = ft.sort_values([TARGET, "row_id"], ascending=[False, True]).iloc[0]
    assert facts["highest", TARGET, dearest["Car_Name"]] == dearest[TARGET]
    cng = ft[ft["Fuel_Type"] == "CNG"]
    assert facts["category_count", "Fuel_Type", "CNG"] == facts["scarce_label", "Fuel_Type", "CNG"] == len(cng)
    assert facts["category_mean", "Fuel_Type", "CNG"] == pytest.approx(cng[TARGET].mean())
    sections = {s for s, _, _ in facts}
    assert {"experiment_models", "top_feature_direction", "logged_error", "correlation"} <= sections


def test_every_split_is_scored_by_its_own_training_rows(spark, odd_dir):
    got = {r["seed"]: r for r in model_jobs.measure_split_sensitivity(spark, odd_dir).collect()}
    assert sorted(got) == list(range(1, 21))
    rows = features(spark, odd_dir).filter(F.col(TARGET).isNotNull() & ~F.isnan(TARGET))
    for seed in (1, 20):
        table = rows.withColumn("test", is_test("row_id", seed)).toPandas()
        train, test = table[~table["test"]], table[table["test"]]
        error = test[TARGET] - _price_month(train, test)
        assert (got[seed]["train_rows"], got[seed]["test_rows"]) == (len(train), len(test))
        assert got[seed]["MAE"] == pytest.approx(error.abs().mean(), rel=1e-6)
        assert got[seed]["R2"] == pytest.approx(1 - (error ** 2).sum() / ((test[TARGET] - test[TARGET].mean()) ** 2).sum(), rel=1e-6)


def test_tuned_model_is_chosen_on_training_rows_and_scored_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr(model_jobs, "BOOSTING_GRID", [{"maxDepth": 2, "maxIter": 3}])
    monkeypatch.setattr(model_jobs, "FOREST_GRID", [{"maxDepth": 2, "numTrees": 3}, {"maxDepth": 6, "numTrees": 3}])
    tried = model_jobs.tune_price_models(spark, small_dir).collect()
    assert {r["Model"] for r in tried} == {"Linear Regression", "Random Forest", "Gradient Boosting"}
    best = min(tried, key=lambda r: r["cv_RMSE"])
    assert [r for r in tried if r["is_best"]] == [best] == [r for r in tried if r["RMSE"] is not None]
    saved = PipelineModel.load(result_path(spark, small_dir, "models", "tuned"))
    test = features(spark, small_dir).filter(F.col(TARGET).isNotNull() & is_test("row_id"))
    rmse = saved.transform(test).agg(F.sqrt(F.avg((F.col(TARGET) - F.col("prediction")) ** 2))).first()[0]
    assert rmse == pytest.approx(best["RMSE"], rel=1e-9)
