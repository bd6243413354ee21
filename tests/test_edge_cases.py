"""Hand-built inputs for the places where the obvious Spark call gives another answer."""

import math

import pytest
from pyspark.sql import functions as F

from lakhwise.functions import formats
from lakhwise.functions.names import display_name
from lakhwise.functions.split import is_test, split_hash
from lakhwise.functions.stats import pearson, unbiased_skewness
from lakhwise.operators import clean, dedup, evaluation, profile, stats
from lakhwise.operators.features import FeatureSpec, Preprocessing, one_hot_long
from lakhwise.sources.csv import read_csv, write_csv


def values(spark, xs, name="x", typ="double"):
    return spark.createDataFrame([(i + 1, x) for i, x in enumerate(xs)], f"row_id long, {name} {typ}")


def test_median_and_quartiles_interpolate(spark):
    df = values(spark, [1.0, 2.0, 4.0, 10.0])
    r = profile.describe_numeric(df, ["x"]).collect()[0]
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 3.0, 5.5)
    assert clean.medians(df, ["x"]).collect()[0]["x"] == 3.0


def test_skewness_is_bias_corrected(spark):
    r = values(spark, [1.0, 2.0, 4.0, 10.0]).agg(unbiased_skewness("x").alias("s")).collect()[0]
    assert r["s"] == pytest.approx(1.469334548, rel=1e-9)
    const = values(spark, [1.0, 1.0, 1.0]).agg(unbiased_skewness("x").alias("s")).collect()[0]
    assert const["s"] == 0.0
    two = values(spark, [1.0, 2.0]).agg(unbiased_skewness("x").alias("s")).collect()[0]
    assert two["s"] is None


def test_mode_tie_goes_to_smallest(spark):
    df = values(spark, ["b", "a", "b", "a", None, None, None], typ="string")
    assert clean.modes_row(df, ["x"]).collect()[0]["x"] == "a"
    filled = clean.fill_mode(df, ["x"]).orderBy("row_id").collect()
    assert [r["x"] for r in filled] == ["b", "a", "b", "a", "a", "a", "a"]


def test_correlation_skips_null_pairs_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (None, 9.0), (4.0, 4.0)], "a double, b double")
    assert df.agg(pearson("a", "b").alias("r")).collect()[0]["r"] == pytest.approx(0.928571429, rel=1e-8)
    c = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert c.agg(pearson("a", "b").alias("r")).collect()[0]["r"] is None


def test_histogram_puts_maximum_in_last_bin_and_keeps_empty_bins(spark):
    df = values(spark, [0.0, 1.0, 10.0, 10.0])
    h = {r["bin"]: r["count"] for r in stats.histogram(df, "x", 5).collect()}
    assert h == {1: 2, 2: 0, 3: 0, 4: 0, 5: 2}
    same = {r["bin"]: (r["lower"], r["count"]) for r in stats.histogram(values(spark, [3.0]), "x", 2).collect()}
    assert same == {1: (2.5, 0), 2: (3.0, 1)}


def test_one_hot_unseen_label_is_all_zeros(spark):
    train = spark.createDataFrame([(1, "a"), (2, "b")], "row_id long, c string")
    spec = FeatureSpec(numeric=[], categorical=["c"], target="y")
    prep = Preprocessing.fit(train, spec)
    assert prep.labels == {"c": ["a", "b"]}
    score = spark.createDataFrame([(3, "z")], "row_id long, c string")
    out = {(r["label"], r["value"]) for r in one_hot_long(score, train, ["c"]).collect()}
    assert out == {("a", 0), ("b", 0)}


def test_argmax_tie_takes_first_arrival(spark):
    df = spark.createDataFrame([(2, 5.0), (1, 5.0), (3, 1.0), (4, None)], "row_id long, p double")
    assert stats.argmax_row(df, "p").collect()[0]["row_id"] == 1


def test_price_band(spark):
    df = spark.createDataFrame([(1.0, 1.5), (-0.5, 1.5), (2.0, 0.0)], "p double, mae double")
    lo, hi = evaluation.band_columns(F.col("p"), F.col("mae"))
    got = [(r[0], r[1]) for r in df.select(lo, hi).collect()]
    assert got == [(0.0, 2.5), (None, None), (None, None)]


def test_indian_grouping_and_labels(spark):
    df = spark.createDataFrame([(999,), (1000,), (123456,), (12500000,), (-12345,), (0,)], "r long")
    txt = [r[0] for r in df.select(formats.rupee_text("r")).collect()]
    assert txt == ["₹999", "₹1,000", "₹1,23,456", "₹1,25,00,000", "₹-12,345", "₹0"]
    p = spark.createDataFrame([(99.99,), (100.0,), (125.0,), (2.675,), (0.125,), (-4.99,)], "x double")
    labels = [r[0] for r in p.select(formats.price_label("x")).collect()]
    assert labels == ["₹99.99 Lakh", "₹1.00 Crore", "₹1.25 Crore", "₹2.67 Lakh", "₹0.12 Lakh",
                      "₹-4.99 Lakh"]


def test_lakh_to_rupees_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.000025,), (0.000035,), (6.39356,), (None,)], "x double")
    got = [r[0] for r in df.select(formats.lakh_to_rupees("x")).collect()]
    assert got == [round(0.000025 * 100000), round(0.000035 * 100000), 639356, None]


def test_summary_labels(spark):
    df = spark.createDataFrame([(30000, 5, 6.0), (-1200, 1, 125.0)], "k long, a long, p double")
    rows = df.select(formats.kms_label("k"), formats.age_label("a"), formats.price_caption("p")).collect()
    assert tuple(rows[0]) == ("30,000 km", "5 years",
                              "You selected ₹6.00 Lakh (₹6,00,000) · you can go up to ₹3.00 Crore")
    assert rows[1][0] == "-1,200 km" and rows[1][1] == "1 years"


def test_display_name(spark):
    df = spark.createDataFrame([("cat__Fuel_Type_Bi__Fuel",), ("intercept",), ("num__Owner",)], "f string")
    assert [r[0] for r in df.select(display_name("f")).collect()] == ["Fuel_Type_Bi__Fuel", "intercept", "Owner"]


def test_split_hash_matches_md5_rule(spark):
    import hashlib
    df = spark.range(1, 200).withColumnRenamed("id", "row_id")
    got = {r["row_id"]: (r["h"], r["t"]) for r in
           df.select("row_id", split_hash("row_id").alias("h"), is_test("row_id").alias("t")).collect()}
    for rid, (h, t) in got.items():
        want = int(hashlib.md5(f"42:{rid}".encode()).hexdigest()[:8], 16)
        assert h == want and t == (want % 100 < 20)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(1, 5000).withColumnRenamed("id", "row_id")
    a = {r[0] for r in df.filter(is_test("row_id")).collect()}
    b = {r[0] for r in df.repartition(7).filter(is_test("row_id")).collect()}
    assert a == b and 0 < len(a) < 5000


def test_dedup_is_idempotent_and_keeps_first(spark):
    rows = [(3, "a", 1.0), (1, "a", 1.0), (2, None, None), (4, None, None), (5, "a", 2.0)]
    df = spark.createDataFrame(rows, "row_id long, s string, v double")
    once = dedup.dedup_keep_first(df)
    assert sorted(r["row_id"] for r in once.collect()) == [1, 2, 5]
    twice = dedup.dedup_keep_first(once)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_renumber_has_no_gaps_across_buckets(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 + 3).alias("row_id")).repartition(5)
    got = profile.renumber_rows(df, ids_per_bucket=100).collect()
    pos = {r["row_id"]: r["position"] for r in got}
    assert sorted(pos.values()) == list(range(1000))
    assert all(pos[i * 7 + 3] == i for i in range(1000))


def test_kde_against_direct_sum(spark):
    xs = [1.0, 2.0, 2.0, 3.5, 7.25, 10.0]
    out = stats.kde(values(spark, xs), "x", points=5, hist_bins=25).orderBy("point").collect()
    n = len(xs)
    mean = sum(xs) / n
    s = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    h = s * n ** -0.2
    for r in out:
        x = 1.0 + (r["point"] - 1) * 9.0 / 4
        dens = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in xs) / (n * h * math.sqrt(2 * math.pi))
        assert r["x"] == pytest.approx(x) and r["density"] == pytest.approx(dens, rel=1e-9)
        assert r["scaled"] == pytest.approx(dens * n * 9.0 / 25, rel=1e-9)


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up rows with awkward text for the round trip.
    rows = [(1, "pad ", 3.0), (2, "NA", None), (3, None, 1.5), (4, "", 2.0),
            (5, 'say "hi", ok', 0.1), (6, "two\nlines", 2.5), (7, " ünï  cödé ", 4.0)]
    df = spark.createDataFrame(rows, "id long, s string, v double")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_requests_from_records_fill_the_typed_columns(spark):
    from lakhwise.sources.requests import requests_from_records
    df = requests_from_records(spark, [{"Fuel_Type": "Diesel", "Present_Price": 6}, {"Owner": 1}])
    rows = df.orderBy("request_id").collect()
    assert rows[0]["request_id"] == 1 and rows[0]["Present_Price"] == 6.0 and rows[0]["Owner"] is None
    assert rows[1]["Owner"] == 1 and rows[1]["Fuel_Type"] is None
    with pytest.raises(ValueError):
        requests_from_records(spark, [{"colour": "red"}])


def test_lookup_takes_one_matching_value(spark):
    df = spark.createDataFrame([("Fuel_Type", "CNG", 4.2), ("Fuel_Type", "Petrol", 2.7)],
                               "Variable string, Category string, m double")
    got = profile.lookup(df, {"Variable": "Fuel_Type", "Category": "CNG"}, "m").collect()
    assert [r["m"] for r in got] == [4.2]


def test_first_seen_order_across_id_ranges(spark):
    rows = [(i, f"v{i % 7}" if i % 3 else None) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "row_id long, c string")
    got = {r["value"]: (r["first_row_id"], r["seen_order"]) for r in
           profile.position_by_id(
               df.filter("c IS NOT NULL").groupBy(F.lit("c").alias("name"), F.col("c").alias("value"))
               .agg(F.min("row_id").alias("first_row_id")), "first_row_id", keys=["name"],
               ids_per_bucket=16, name="p").withColumn("seen_order", F.col("p") + 1).collect()}
    firsts = sorted(v[0] for v in got.values())
    assert all(got[k][1] == firsts.index(got[k][0]) + 1 for k in got)


def test_salted_join_matches_plain_join_with_a_hot_key(spark):
    from lakhwise.operators.joins import salted_join
    big = spark.range(0, 3000).select(F.col("id").alias("pred_id"),
                                      F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50)
                                      .alias("run_id"))
    small = spark.range(0, 40).select(F.col("id").alias("run_id"), (F.col("id") * 1.5).alias("mae"))
    for how in ["inner", "left"]:
        want = sorted(big.join(small, "run_id", how).select("pred_id", "run_id", "mae").collect())
        got = sorted(salted_join(big, small, ["run_id"], salt_from="pred_id", salts=8, how=how)
                     .select("pred_id", "run_id", "mae").collect())
        assert got == want


def test_salted_join_does_not_broadcast_all_copies_of_a_table(spark, capsys):
    from lakhwise.operators.joins import salted_join
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # the table has 48 KB, its copies 1.5 MB
    try:
        big = spark.range(5000).select(F.col("id").alias("pred_id"), (F.col("id") % 2000).alias("run_id"))
        small = spark.range(2000).select(F.col("id").alias("run_id"), (F.col("id") * 1.5).alias("mae"))
        salted_join(big, small, ["run_id"], salt_from="pred_id", how="left").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in capsys.readouterr().out


def test_duplicate_rows_with_one_dominant_group(spark):
    rows = [(i, "same", 1.0) for i in range(1, 500)] + [(1000 + i, f"u{i}", float(i)) for i in range(50)]
    rows += [(2000, None, None), (2001, None, None)]
    df = spark.createDataFrame(rows, "row_id long, s string, v double")
    out = dedup.duplicate_rows(df).collect()
    assert len(out) == 499 + 2
    big = [r for r in out if r["s"] == "same"]
    assert all(r["group_size"] == 499 and r["first_row_id"] == 1 for r in big)
    nulls = [r for r in out if r["s"] is None]
    assert all(r["group_size"] == 2 and r["first_row_id"] == 2000 for r in nulls)


def test_quantiles_equal_the_plain_percentile(spark):
    from lakhwise.operators.quantiles import grouped_quantiles
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.when(F.col("id") % 7 > 0, F.col("id") * F.col("id") % 50).alias("v"))
    probs = [0.0, 0.25, 0.5, 0.9]
    plain = df.groupBy("k").agg(F.percentile("v", probs).alias("q"))
    assert sorted(grouped_quantiles(df, ["k"], "v", probs).collect()) == sorted(plain.collect())


def test_empty_feed_has_a_row_per_column(spark):
    from lakhwise.operators import features, profile, stats
    df = spark.createDataFrame([], "a double, b long")
    for job, n in ((profile.describe_numeric, "count"), (stats.center_and_spread, "n"), (features.numeric_fills, "n")):
        assert sorted((r["name"], r[n]) for r in job(df, ["a", "b"]).collect()) == [("a", 0), ("b", 0)]


def test_cleaning_report_without_any_price(spark, small_dir, tmp_path):
    from lakhwise.plans import listing_jobs
    raw = spark.read.parquet(f"{small_dir}/car_listings.parquet")
    raw.withColumn("Selling_Price", F.lit(None).cast("double")).write.parquet(f"{tmp_path}/car_listings.parquet")
    assert listing_jobs.clean_listings_report(spark, str(tmp_path)).first()["target_preserved"] is False


def test_distinct_whole_numbers_on_both_sides_of_a_map_border(spark):
    values = [0, -1, -1, -32768, -32767, 32768, 32767, 2 ** 62, None]
    df = spark.createDataFrame([(v, None, str(v)) for v in values], "a long, b int, c string")
    assert {r["name"]: r["distinct"] for r in profile.distinct_count(df).collect()} == {"a": 7, "b": 0, "c": 8}
