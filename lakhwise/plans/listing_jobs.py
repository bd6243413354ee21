"""Jobs over the raw listing feed: profiling, quality rules, cleaning, feature table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakhwise.config import LISTING_NUMERIC, LISTING_TEXT, REFERENCE_YEAR, TARGET
from lakhwise.operators import clean, dedup, profile, quality
from lakhwise.operators.dedup import dedup_keep_first
from lakhwise.plans.common import FEATURE_TABLE_CTE, features, listings
from lakhwise.session import result_path
from lakhwise.sources.csv import read_csv, write_csv
from lakhwise.sources.tables import SCHEMAS, read_as_stored


def inspect_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw feed as (metric, subject, value) facts; nothing is changed."""
    raw = listings(spark, data_dir)
    cols = raw.columns
    # One narrow aggregate (non-null counts, ranges, negatives); the facts are laid
    # out by a projection of that single row.
    aggs = [F.count(F.lit(1)).alias("__rows"), *[F.count(c).alias(f"nn__{c}") for c in cols],
            F.count_if(F.col("Year") > REFERENCE_YEAR).alias("__future")]
    for c in LISTING_NUMERIC:
        aggs += [F.min(c).alias(f"min__{c}"), F.max(c).alias(f"max__{c}"), F.avg(c).alias(f"mean__{c}"),
                 F.count_if(F.col(c) < 0).alias(f"neg__{c}")]
    row = raw.agg(*aggs)

    def fact(metric, subject, value):
        return F.struct(F.lit(metric).alias("metric"), F.lit(subject).alias("subject"),
                        value.cast("double").alias("value"))
    nulls = {c: F.col("__rows") - F.col(f"nn__{c}") for c in cols}
    facts = [fact("rows", "", F.col("__rows")), fact("columns", "", F.lit(len(cols)))]
    for c in cols:
        facts += [fact("nulls", c, nulls[c]), fact("non_null", c, F.col(f"nn__{c}"))]
    facts.append(fact("null_cells", "", reduce(lambda a, b: a + b, nulls.values())))
    for c in LISTING_NUMERIC:
        facts += [fact(m, c, F.col(f"{k}__{c}")) for m, k in
                  [("min", "min"), ("max", "max"), ("mean", "mean"), ("negative", "neg")]]
    facts.append(fact("future_year", "Year", F.col("__future")))
    scan = row.select(F.explode(F.array(*facts)).alias("f")).select("f.*")
    # Copy groups hold every distinct row, hence every distinct label: one shuffle
    # (reused by both branches) serves the repeat count and the label counts.
    groups = dedup.group_sizes(raw)
    repeats = groups.agg(F.sum(F.col("group_size") - 1).alias("r")).select(
        F.lit("repeats").alias("metric"), F.lit("").alias("subject"),
        F.coalesce(F.col("r"), F.lit(0)).cast("double").alias("value"))
    distinct = profile.distinct_count(groups.select(*LISTING_TEXT), LISTING_TEXT).select(
        F.lit("distinct").alias("metric"), F.col("name").alias("subject"),
        F.col("distinct").cast("double").alias("value"))
    return reduce(DataFrame.unionByName, [scan, repeats, distinct])


INSPECT_RAW_LISTINGS_SQL = """
WITH base AS (SELECT * FROM car_listings),
num AS (
  SELECT 'Year' AS subject, CAST(Year AS DOUBLE) AS v FROM base UNION ALL
  SELECT 'Selling_Price', Selling_Price FROM base UNION ALL
  SELECT 'Present_Price', Present_Price FROM base UNION ALL
  SELECT 'Driven_kms', CAST(Driven_kms AS DOUBLE) FROM base UNION ALL
  SELECT 'Owner', CAST(Owner AS DOUBLE) FROM base),
txt AS (
  SELECT 'Car_Name' AS subject, Car_Name AS v FROM base UNION ALL
  SELECT 'Fuel_Type', Fuel_Type FROM base UNION ALL
  SELECT 'Selling_type', Selling_type FROM base UNION ALL
  SELECT 'Transmission', Transmission FROM base),
cells AS (
  SELECT 'row_id' AS c, count(*) - count(row_id) AS nulls, count(row_id) AS nn FROM base UNION ALL
  SELECT 'listed_at', count(*) - count(listed_at), count(listed_at) FROM base UNION ALL
  SELECT 'Car_Name', count(*) - count(Car_Name), count(Car_Name) FROM base UNION ALL
  SELECT 'Year', count(*) - count(Year), count(Year) FROM base UNION ALL
  SELECT 'Selling_Price', count(*) - count(Selling_Price), count(Selling_Price) FROM base UNION ALL
  SELECT 'Present_Price', count(*) - count(Present_Price), count(Present_Price) FROM base UNION ALL
  SELECT 'Driven_kms', count(*) - count(Driven_kms), count(Driven_kms) FROM base UNION ALL
  SELECT 'Fuel_Type', count(*) - count(Fuel_Type), count(Fuel_Type) FROM base UNION ALL
  SELECT 'Selling_type', count(*) - count(Selling_type), count(Selling_type) FROM base UNION ALL
  SELECT 'Transmission', count(*) - count(Transmission), count(Transmission) FROM base UNION ALL
  SELECT 'Owner', count(*) - count(Owner), count(Owner) FROM base)
SELECT 'rows' AS metric, '' AS subject, CAST(count(*) AS DOUBLE) AS value FROM base
UNION ALL SELECT 'columns', '', 11
UNION ALL SELECT 'nulls', c, nulls FROM cells
UNION ALL SELECT 'non_null', c, nn FROM cells
UNION ALL SELECT 'null_cells', '', sum(nulls) FROM cells
UNION ALL SELECT 'repeats', '', (SELECT count(*) FROM base) - (SELECT count(*) FROM (
    SELECT DISTINCT listed_at, Car_Name, Year, Selling_Price, Present_Price, Driven_kms,
           Fuel_Type, Selling_type, Transmission, Owner FROM base))
UNION ALL SELECT 'min', subject, min(v) FROM num GROUP BY subject
UNION ALL SELECT 'max', subject, max(v) FROM num GROUP BY subject
UNION ALL SELECT 'mean', subject, avg(v) FROM num GROUP BY subject
UNION ALL SELECT 'negative', subject, count(*) FILTER (WHERE v < 0) FROM num GROUP BY subject
UNION ALL SELECT 'distinct', subject, count(DISTINCT v) FROM txt GROUP BY subject
UNION ALL SELECT 'future_year', 'Year', count(*) FILTER (WHERE Year > 2026) FROM base
"""


def clean_listings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning pass in one report row: fill, count rule breaks, remove repeats.

    The filled table is not written; rows are counted, never dropped by a check.
    """
    raw = listings(spark, data_dir)
    # Fill values and thresholds are a dozen numbers: as constants, no branch computes them again.
    fills = {**clean.medians(raw, LISTING_NUMERIC).first().asDict(), **clean.modes_row(raw, LISTING_TEXT).first().asDict()}
    value = lambda c: F.col(c).cast("double") if c in LISTING_NUMERIC else F.col(c)
    filled = raw.select(*[F.coalesce(value(c), F.lit(fills[c])).alias(c) if fills.get(c) is not None else value(c).alias(c)
                          for c in raw.columns],
                        sum([F.col(c).isNull().cast("long") for c in raw.columns], F.lit(0)).alias("__missing"),
                        F.col(TARGET).isNull().cast("int").alias("__no_price"))
    out_cols = ["Selling_Price", "Present_Price", "Driven_kms"]
    thr = quality.outlier_thresholds(filled, out_cols).first()
    neg = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in out_cols])
    counts = filled.agg(
        F.count(F.lit(1)).cast("long").alias("rows_before"),
        F.coalesce(F.sum("__missing"), F.lit(0)).cast("long").alias("missing_before"),
        quality.null_cells(filled.select(*raw.columns)).alias("missing_after"),
        F.count_if(neg).cast("long").alias("negative_values"),
        F.coalesce(F.bool_or(F.col("Year") > REFERENCE_YEAR), F.lit(False)).alias("future_year"),
        F.count_if(F.col("Selling_Price") > F.col("Present_Price")).cast("long").alias("price_above_showroom"),
        *[F.count_if(F.col(c) > F.lit(thr[f"{c}__thr"]).cast("double")).cast("long").alias(a)
          for c, a in zip(out_cols, ["outliers_selling", "outliers_present", "outliers_kms"])])
    # A kept row's price differs from the raw one exactly where it was filled in.
    kept = (filled.groupBy(*[c for c in raw.columns if c != "row_id"])
            .agg(F.min(F.struct("row_id", "__no_price")).alias("first"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows_after"),
                 (F.coalesce(F.sum("first.__no_price"), F.lit(0)) == 0).alias("target_preserved")))
    row = counts.crossJoin(kept)
    return row.select(
        "rows_before", F.lit(len(raw.columns)).cast("long").alias("columns_before"),
        "missing_before", "missing_after", "negative_values", "future_year",
        "price_above_showroom", "outliers_selling", "outliers_present", "outliers_kms",
        ((F.col("negative_values") > 0) | F.col("future_year")).alias("unusual_found"),
        (F.col("rows_before") - F.col("rows_after")).alias("repeats_removed"),
        "rows_after", "target_preserved")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table (overwrite) and return it as written.

    A rerun after a stop replaces the table; CSV is not involved, so text keeps
    its spaces exactly.
    """
    raw = listings(spark, data_dir)
    path = result_path(spark, data_dir, "feature_table")
    dedup.feature_table(raw).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    report = raw.agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
        written.agg(F.count(F.lit(1)).alias("rows_after")))
    report.select("rows_before", "rows_after",
                  (F.col("rows_before") - F.col("rows_after")).alias("repeats_removed")) \
        .write.mode("overwrite").parquet(result_path(spark, data_dir, "feature_table_report"))
    return written


BUILD_FEATURE_TABLE_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM ft"


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_shape(read_as_stored(spark, data_dir, "car_listings"))


PROFILE_SHAPE_SQL = "SELECT count(*) AS rows, CAST(11 AS BIGINT) AS columns FROM car_listings"


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_schema(read_as_stored(spark, data_dir, "car_listings"))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_nulls(listings(spark, data_dir))


PROFILE_NULLS_SQL = """
WITH c AS (
  SELECT 'row_id' AS name, count(*) - count(row_id) AS nulls FROM car_listings UNION ALL
  SELECT 'listed_at', count(*) - count(listed_at) FROM car_listings UNION ALL
  SELECT 'Car_Name', count(*) - count(Car_Name) FROM car_listings UNION ALL
  SELECT 'Year', count(*) - count(Year) FROM car_listings UNION ALL
  SELECT 'Selling_Price', count(*) - count(Selling_Price) FROM car_listings UNION ALL
  SELECT 'Present_Price', count(*) - count(Present_Price) FROM car_listings UNION ALL
  SELECT 'Driven_kms', count(*) - count(Driven_kms) FROM car_listings UNION ALL
  SELECT 'Fuel_Type', count(*) - count(Fuel_Type) FROM car_listings UNION ALL
  SELECT 'Selling_type', count(*) - count(Selling_type) FROM car_listings UNION ALL
  SELECT 'Transmission', count(*) - count(Transmission) FROM car_listings UNION ALL
  SELECT 'Owner', count(*) - count(Owner) FROM car_listings)
SELECT name, CAST(nulls AS BIGINT) AS nulls FROM c
UNION ALL SELECT '*', CAST(sum(nulls) AS BIGINT) FROM c
"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_count(listings(spark, data_dir))


DUPLICATE_COUNT_SQL = """
WITH g AS (
  SELECT count(*) AS n FROM car_listings
  GROUP BY listed_at, Car_Name, Year, Selling_Price, Present_Price, Driven_kms,
           Fuel_Type, Selling_type, Transmission, Owner)
SELECT CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeats, count(*) FILTER (WHERE n > 1) AS groups FROM g
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_rows(listings(spark, data_dir))


DUPLICATE_ROWS_SQL = """
SELECT * REPLACE (timezone('UTC', listed_at) AS listed_at) FROM (
  SELECT *, count(*) OVER w AS group_size, min(row_id) OVER w AS first_row_id
  FROM car_listings
  WINDOW w AS (PARTITION BY listed_at, Car_Name, Year, Selling_Price, Present_Price, Driven_kms,
                            Fuel_Type, Selling_type, Transmission, Owner))
WHERE group_size > 1
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(listings(spark, data_dir), LISTING_NUMERIC)


def _numeric_long_sql(source: str, cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS name, CAST({c} AS DOUBLE) AS v FROM {source}"
                              for c in cols)


DESCRIBE_NUMERIC_SQL = f"""
WITH l AS ({_numeric_long_sql('car_listings', LISTING_NUMERIC)})
SELECT name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY name
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(listings(spark, data_dir), LISTING_TEXT)


def _text_long_sql(source: str, cols: list[str], extra: str = "") -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS name, {c} AS value{extra} FROM {source}"
                              for c in cols)


VALUE_COUNTS_SQL = f"""
WITH l AS ({_text_long_sql('car_listings', LISTING_TEXT)}),
c AS (SELECT name, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY name, value)
SELECT name, value, count, count / sum(count) OVER (PARTITION BY name) AS share FROM c
"""


def distinct_values_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values_first_seen(
        listings(spark, data_dir), ["Fuel_Type", "Selling_type", "Transmission", "Car_Name"])


DISTINCT_VALUES_FIRST_SEEN_SQL = f"""
WITH l AS ({_text_long_sql('car_listings', LISTING_TEXT, ', row_id')}),
f AS (SELECT name, value, min(row_id) AS first_row_id FROM l WHERE value IS NOT NULL
      GROUP BY name, value)
SELECT name, value, first_row_id,
       row_number() OVER (PARTITION BY name ORDER BY first_row_id) AS seen_order FROM f
"""


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_count(listings(spark, data_dir))


DISTINCT_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS name, count(DISTINCT {c}) AS distinct FROM car_listings"
    for c in SCHEMAS["car_listings"].fieldNames())


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_ranges(features(spark, data_dir), [*LISTING_NUMERIC, "Car_Age"])


COLUMN_RANGES_SQL = f"""
WITH {FEATURE_TABLE_CTE}, l AS ({_numeric_long_sql('ft', [*LISTING_NUMERIC, 'Car_Age'])})
SELECT name, min(v) AS min, max(v) AS max, avg(v) AS mean FROM l GROUP BY name
"""


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_columns(read_as_stored(spark, data_dir, "car_listings"))


def check_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_negative(features(spark, data_dir),
                                  ["Selling_Price", "Present_Price", "Driven_kms", "Car_Age"])


CHECK_NEGATIVE_VALUES_SQL = f"""
WITH {FEATURE_TABLE_CTE},
l AS ({_numeric_long_sql('ft', ['Selling_Price', 'Present_Price', 'Driven_kms', 'Car_Age'])})
SELECT name, count(*) FILTER (WHERE v < 0) AS negatives, count(*) FILTER (WHERE v IS NULL) AS nulls FROM l GROUP BY name
"""


def check_future_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_future_years(listings(spark, data_dir))


CHECK_FUTURE_YEARS_SQL = """
SELECT count(*) FILTER (WHERE Year > 2026) AS future_rows, count(*) FILTER (WHERE Year > 2026) > 0 AS any_future,
       max(Year) AS max_year FROM car_listings
"""


def check_price_above_showroom(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_price_above(listings(spark, data_dir))


CHECK_PRICE_ABOVE_SHOWROOM_SQL = """
SELECT count(*) FILTER (WHERE Selling_Price IS NOT NULL AND Present_Price IS NOT NULL) AS compared,
       count(*) FILTER (WHERE Selling_Price > Present_Price) AS above FROM car_listings
"""


def check_upper_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_upper_outliers(listings(spark, data_dir),
                                        ["Selling_Price", "Present_Price", "Driven_kms"])


CHECK_UPPER_OUTLIERS_SQL = f"""
WITH l AS ({_numeric_long_sql('car_listings', ['Selling_Price', 'Present_Price', 'Driven_kms'])}),
s AS (SELECT name, avg(v) AS mean, stddev_samp(v) AS std FROM l GROUP BY name)
SELECT s.name, s.mean, s.std, s.mean + 3 * s.std AS threshold,
       (SELECT count(*) FROM l WHERE l.name = s.name AND l.v > s.mean + 3 * s.std) AS outliers
FROM s
"""


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_verdict(listings(spark, data_dir))


QUALITY_VERDICT_SQL = """
WITH t AS (SELECT avg(Selling_Price) + 3 * stddev_samp(Selling_Price) AS ts,
                  avg(Present_Price) + 3 * stddev_samp(Present_Price) AS tp,
                  avg(Driven_kms) + 3 * stddev_samp(Driven_kms) AS tk FROM car_listings),
c AS (SELECT count(*) FILTER (WHERE Selling_Price < 0 OR Present_Price < 0 OR Driven_kms < 0)
               AS negative_values,
             count(*) FILTER (WHERE Year > 2026) AS future_rows,
             count(*) FILTER (WHERE Selling_Price > Present_Price) AS above_showroom,
             count(*) FILTER (WHERE Selling_Price > ts) + count(*) FILTER (WHERE Present_Price > tp) + count(*) FILTER (WHERE Driven_kms > tk)
               AS outliers
      FROM car_listings, t)
SELECT *, negative_values > 0 OR future_rows > 0 AS unusual_found FROM c
"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = listings(spark, data_dir)
    return quality.cleaning_summary(raw, dedup.feature_table(raw))


def _null_cells_sql(source: str, cols: list[str]) -> str:
    return " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)


_ALL = SCHEMAS["car_listings"].fieldNames()
CLEANING_SUMMARY_SQL = f"""
WITH {FEATURE_TABLE_CTE},
b AS (SELECT count(*) AS rows_before, {_null_cells_sql('car_listings', _ALL)} AS missing_before
      FROM car_listings),
a AS (SELECT count(*) AS rows_after, {_null_cells_sql('ft', [*_ALL, 'Car_Age'])} AS missing_after
      FROM ft)
SELECT rows_before, CAST(11 AS BIGINT) AS columns_before, CAST(missing_before AS BIGINT) AS missing_before,
       rows_before - rows_after AS repeats_removed, rows_after, CAST(12 AS BIGINT) AS columns_after,
       CAST(missing_after AS BIGINT) AS missing_after
FROM b, a
"""


def check_target_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = listings(spark, data_dir)
    return quality.check_target_preserved(raw, dedup_keep_first(raw))


CHECK_TARGET_PRESERVED_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT count(*) AS kept, count(*) FILTER (WHERE ft.Selling_Price IS NOT DISTINCT FROM r.Selling_Price) AS matched,
       count(*) = count(*) FILTER (WHERE ft.Selling_Price IS NOT DISTINCT FROM r.Selling_Price) AS preserved
FROM ft LEFT JOIN car_listings r USING (row_id)
"""


def fill_median_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.fill_median(listings(spark, data_dir), LISTING_NUMERIC)


FILL_MEDIAN_LISTINGS_SQL = """
WITH m AS (SELECT median(Year) AS y, median(Selling_Price) AS s, median(Present_Price) AS p,
                  median(Driven_kms) AS k, median(Owner) AS o FROM car_listings)
SELECT row_id, timezone('UTC', listed_at) AS listed_at, Car_Name, coalesce(CAST(Year AS DOUBLE), y) AS Year,
       coalesce(Selling_Price, s) AS Selling_Price, coalesce(Present_Price, p) AS Present_Price,
       coalesce(CAST(Driven_kms AS DOUBLE), k) AS Driven_kms, Fuel_Type, Selling_type, Transmission,
       coalesce(CAST(Owner AS DOUBLE), o) AS Owner
FROM car_listings, m
"""


def fill_mode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.fill_mode(listings(spark, data_dir), LISTING_TEXT)


def _mode_sql(col: str, source: str = "car_listings") -> str:
    return (f"(SELECT {col} FROM {source} WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} ASC LIMIT 1)")


FILL_MODE_LISTINGS_SQL = f"""
SELECT row_id, timezone('UTC', listed_at) AS listed_at, coalesce(Car_Name, {_mode_sql('Car_Name')}) AS Car_Name, Year,
       Selling_Price, Present_Price, Driven_kms,
       coalesce(Fuel_Type, {_mode_sql('Fuel_Type')}) AS Fuel_Type,
       coalesce(Selling_type, {_mode_sql('Selling_type')}) AS Selling_type,
       coalesce(Transmission, {_mode_sql('Transmission')}) AS Transmission, Owner
FROM car_listings
"""


def first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return profile.first_rows(listings(spark, data_dir), n)


FIRST_ROWS_SQL = ("SELECT * REPLACE (timezone('UTC', listed_at) AS listed_at) FROM car_listings "
                  "ORDER BY row_id LIMIT 10")


def renumber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.renumber_rows(dedup_keep_first(listings(spark, data_dir)))


RENUMBER_ROWS_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position FROM ft
"""


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct(listings(spark, data_dir), LISTING_TEXT)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(dedup_keep_first(listings(spark, data_dir)),
                                    ["Selling_Price", "Present_Price"], [0.01, 0.25, 0.5, 0.75, 0.99])


def feature_table_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as a headed CSV folder and read it back typed."""
    ft = features(spark, data_dir)
    path = result_path(spark, data_dir, "feature_table_csv")
    write_csv(ft, path)
    return read_csv(spark, path, ft.schema)


FEATURE_TABLE_CSV_ROUNDTRIP_SQL = BUILD_FEATURE_TABLE_SQL



STREAM_LISTING_QUALITY_SQL = f"""
WITH t AS (SELECT count(*) AS rows, {_null_cells_sql('car_listings', _ALL)} AS null_cells,
                  count(*) FILTER (WHERE Selling_Price < 0 OR Present_Price < 0 OR Driven_kms < 0) AS negative_values,
                  count(*) FILTER (WHERE Year > 2026) AS future_rows,
                  count(*) FILTER (WHERE Selling_Price > Present_Price) AS above_showroom FROM car_listings),
d AS (SELECT count(*) AS distinct_rows FROM (
        SELECT DISTINCT listed_at, Car_Name, Year, Selling_Price, Present_Price, Driven_kms,
               Fuel_Type, Selling_type, Transmission, Owner FROM car_listings))
SELECT rows, rows - distinct_rows AS repeats, CAST(null_cells AS BIGINT) AS null_cells, negative_values,
       future_rows, above_showroom, negative_values > 0 OR future_rows > 0 AS unusual_found
FROM t, d
"""


CLEAN_LISTINGS_REPORT_SQL = f"""
WITH m AS (SELECT median(Year) AS y, median(Selling_Price) AS s, median(Present_Price) AS p,
                  median(Driven_kms) AS k, median(Owner) AS o FROM car_listings),
f AS (SELECT row_id, listed_at, coalesce(Car_Name, {_mode_sql('Car_Name')}) AS Car_Name,
             coalesce(CAST(Year AS DOUBLE), y) AS Year, coalesce(Selling_Price, s) AS Selling_Price,
             coalesce(Present_Price, p) AS Present_Price, coalesce(CAST(Driven_kms AS DOUBLE), k) AS Driven_kms,
             coalesce(Fuel_Type, {_mode_sql('Fuel_Type')}) AS Fuel_Type,
             coalesce(Selling_type, {_mode_sql('Selling_type')}) AS Selling_type,
             coalesce(Transmission, {_mode_sql('Transmission')}) AS Transmission,
             coalesce(CAST(Owner AS DOUBLE), o) AS Owner
      FROM car_listings, m),
t AS (SELECT avg(Selling_Price) + 3 * stddev_samp(Selling_Price) AS ts,
             avg(Present_Price) + 3 * stddev_samp(Present_Price) AS tp,
             avg(Driven_kms) + 3 * stddev_samp(Driven_kms) AS tk FROM f),
c AS (SELECT count(*) AS rows_before, {_null_cells_sql('f', _ALL)} AS missing_after,
             count(*) FILTER (WHERE Selling_Price < 0 OR Present_Price < 0 OR Driven_kms < 0) AS negative_values,
             coalesce(bool_or(Year > 2026), false) AS future_year,
             count(*) FILTER (WHERE Selling_Price > Present_Price) AS price_above_showroom,
             count(*) FILTER (WHERE Selling_Price > ts) AS outliers_selling, count(*) FILTER (WHERE Present_Price > tp) AS outliers_present,
             count(*) FILTER (WHERE Driven_kms > tk) AS outliers_kms
      FROM f, t),
b AS (SELECT {_null_cells_sql('car_listings', _ALL)} AS missing_before FROM car_listings),
k AS (SELECT min(row_id) AS row_id, Selling_Price AS sp FROM f
      GROUP BY listed_at, Car_Name, Year, Selling_Price, Present_Price, Driven_kms, Fuel_Type,
               Selling_type, Transmission, Owner),
z AS (SELECT count(*) AS rows_after,
             count(*) = count(*) FILTER (WHERE k.sp IS NOT DISTINCT FROM r.Selling_Price) AS target_preserved
      FROM k LEFT JOIN car_listings r USING (row_id))
SELECT rows_before, CAST(11 AS BIGINT) AS columns_before, CAST(missing_before AS BIGINT) AS missing_before,
       CAST(missing_after AS BIGINT) AS missing_after, negative_values, future_year, price_above_showroom,
       outliers_selling, outliers_present, outliers_kms, negative_values > 0 OR future_year AS unusual_found,
       rows_before - rows_after AS repeats_removed, rows_after, target_preserved
FROM c, b, z
"""
