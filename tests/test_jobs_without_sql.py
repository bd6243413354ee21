"""Jobs whose result SQL cannot state exactly: checked against brute force,
stated error bounds, the schema, or held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakhwise.config import LISTING_TEXT
from lakhwise.operators.dedup import dedup_keep_first
from lakhwise.plans import listing_jobs as L
from lakhwise.plans import model_jobs as M
from lakhwise.plans import pipeline_jobs as P
from lakhwise.plans import stats_jobs as S
from lakhwise.plans.common import features, listings
from lakhwise.session import result_path
from lakhwise.sources.tables import read_table


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_approx_distinct_within_stated_error(spark, data_dir):
    raw = listings(spark, data_dir)
    got = {r["name"]: r["approx_distinct"] for r in L.approx_distinct_names(spark, data_dir).collect()}
    for c in LISTING_TEXT:
        exact = raw.select(c).filter(F.col(c).isNotNull()).distinct().count()
        if exact < 100:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_approx_quantiles_within_rank_error(spark, data_dir):
    ft = dedup_keep_first(listings(spark, data_dir))
    got = L.approx_price_quantiles(spark, data_dir).collect()
    assert len(got) == 10
    for r in got:
        vals = np.sort(np.array([x[0] for x in ft.select(r["name"]).dropna().collect()]))
        n = len(vals)
        lo = np.searchsorted(vals, r["value"], side="left") + 1
        hi = np.searchsorted(vals, r["value"], side="right")
        assert r["value"] in vals
        assert lo - 0.005 * n - 1 <= r["p"] * n <= hi + 0.005 * n + 1


def test_schema_jobs_follow_declared_types(spark, small_dir):
    raw = read_table(spark, small_dir, "car_listings")
    sch = L.profile_schema(spark, small_dir).orderBy("position").collect()
    assert [r["name"] for r in sch] == raw.columns
    assert [r["type"] for r in sch] == [f.dataType.simpleString() for f in raw.schema.fields]
    assert [r["non_null"] for r in sch] == [raw.filter(F.col(c).isNotNull()).count() for c in raw.columns]
    num = {r["name"]: r["is_numeric"] for r in L.numeric_columns(spark, small_dir).collect()}
    assert {c for c, v in num.items() if v} == {"row_id", "Year", "Selling_Price", "Present_Price",
                                                "Driven_kms", "Owner"}


def test_assembled_vectors_match_brute_force(spark, data_dir):
    import hashlib
    out = {r["row_id"]: r for r in M.assemble_features(spark, data_dir).collect()}
    names = [r["raw_name"] for r in M.feature_names(spark, data_dir).orderBy("position").collect()]
    ft = features(spark, data_dir).toPandas()
    train = ft[[int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 >= 20 for i in ft["row_id"]]]
    fills = {c: train[c].dropna().median() for c in ["Present_Price", "Driven_kms", "Owner", "Car_Age"]}
    modes = {}
    for c in ["Fuel_Type", "Selling_type", "Transmission"]:
        counts = train[c].dropna().value_counts()
        top = counts.max()
        modes[c] = min(v for v, k in counts.items() if k == top)
    for _, row in ft.sample(n=min(300, len(ft)), random_state=1).iterrows():
        want = []
        for n in names:
            if n.startswith("num__"):
                c = n[5:]
                v = row[c]
                want.append(float(fills[c] if v is None or (isinstance(v, float) and math.isnan(v)) else v))
            else:
                c = next(c for c in modes if n.startswith(f"cat__{c}_"))
                v = row[c] if isinstance(row[c], str) else modes[c]
                want.append(1.0 if n == f"cat__{c}_{v}" else 0.0)
        got = out[row["row_id"]]
        assert got["features"] == pytest.approx(want, rel=1e-12)


def test_end_to_end_saves_a_model_that_scores(spark, small_dir):
    facts = P.end_to_end_valuation(spark, small_dir)
    sections = {r["section"] for r in facts.collect()}
    assert {"feature_table", "comparison", "importance", "category", "requests"} <= sections
    model = PipelineModel.load(result_path(spark, small_dir, "end_to_end", "model"))
    scored = model.transform(features(spark, small_dir).limit(50)).select("prediction").collect()
    assert len(scored) == 50


def test_report_facts_describe_the_best_logged_run(spark, small_dir):
    facts = P.report_facts(spark, small_dir).collect()
    runs = read_table(spark, small_dir, "model_runs").toPandas()
    logged = set(read_table(spark, small_dir, "price_predictions").toPandas()["run_id"])
    cand = runs[runs["run_id"].isin(logged)].sort_values(["R2", "RMSE"], ascending=[False, True])
    best = cand.iloc[0]
    r2 = [r for r in facts if r["section"] == "best_model" and r["metric"] == "R2"]
    assert r2 and r2[0]["subject"] == best["Model"] and r2[0]["value"] == pytest.approx(best["R2"])
    errors = [r for r in facts if r["section"] == "largest_errors"]
    assert 0 < len(errors) <= 5


def test_exploration_pieces_are_consistent(spark, small_dir):
    out = S.explore_feature_table(spark, small_dir)
    n = features(spark, small_dir).filter(F.col("Selling_Price").isNotNull()).count()
    hist = out.filter(F.col("chart") == "price_histogram").agg(F.sum("value")).collect()[0][0]
    assert hist == n
    dens = out.filter(F.col("chart") == "price_kde").count()
    assert dens == 200
