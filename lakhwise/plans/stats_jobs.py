"""Jobs over the feature table: statistics, chart data and price formatting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakhwise.config import CATEGORY_DIMENSIONS, TARGET
from lakhwise.functions import formats
from lakhwise.operators.quantiles import grouped_quantiles
from lakhwise.operators import stats
from lakhwise.plans.common import FEATURE_TABLE_CTE, features, materialized_features
from lakhwise.session import result_path

FT_NUMERIC = ["Year", "Selling_Price", "Present_Price", "Driven_kms", "Owner", "Car_Age"]


def _long_sql(source: str, cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS name, CAST({c} AS DOUBLE) AS v FROM {source}"
                              for c in cols)


def _labels_sql(source: str, dims: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{d}' AS variable, {d} AS label, Selling_Price AS value FROM {source} "
        f"WHERE {d} IS NOT NULL" for d in dims)


def center_and_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.center_and_spread(features(spark, data_dir),
                                   ["Selling_Price", "Present_Price", "Driven_kms", "Owner", "Car_Age", "Year"])


CENTER_AND_SPREAD_SQL = f"""
WITH {FEATURE_TABLE_CTE}, l AS ({_long_sql('ft', FT_NUMERIC)})
SELECT name, count(v) AS n, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std
FROM l GROUP BY name
"""


def target_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.skewness(features(spark, data_dir), TARGET)


TARGET_SKEWNESS_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT count(Selling_Price) AS n,
       CASE WHEN count(Selling_Price) < 3 THEN NULL
            WHEN var_pop(Selling_Price) = 0 THEN 0.0 ELSE skewness(Selling_Price) END AS skewness
FROM ft
"""


def corr_price_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_pair(features(spark, data_dir), "Present_Price", TARGET)


CORR_PRICE_PAIR_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT CAST(regr_count(Selling_Price, Present_Price) AS BIGINT) AS n,
       CASE WHEN isnan(corr(Selling_Price, Present_Price)) THEN NULL
            ELSE corr(Selling_Price, Present_Price) END AS corr
FROM ft
"""


def corr_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_with_target(features(spark, data_dir),
                                  ["Present_Price", "Driven_kms", "Owner", "Car_Age", "Year"], TARGET)


CORR_WITH_TARGET_SQL = f"""
WITH {FEATURE_TABLE_CTE},
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x, Selling_Price AS y FROM ft"
                          for c in ["Present_Price", "Driven_kms", "Owner", "Car_Age", "Year"])}),
c AS (SELECT feature, CAST(regr_count(y, x) AS BIGINT) AS n, corr(y, x) AS r FROM l GROUP BY feature),
d AS (SELECT feature, n, CASE WHEN isnan(r) THEN NULL ELSE greatest(-1.0, least(1.0, r)) END AS corr FROM c)
SELECT feature, n, corr,
       CASE WHEN corr IS NULL THEN NULL
            ELSE CAST(1 + (SELECT count(*) FROM d d2
                           WHERE round(abs(d2.corr), 12) > round(abs(d.corr), 12)) AS INTEGER) END AS rank
FROM d
"""


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_matrix(features(spark, data_dir), FT_NUMERIC)


CORR_MATRIX_SQL = f"""
WITH {FEATURE_TABLE_CTE},
p AS ({" UNION ALL ".join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS r FROM ft"
                          for a in FT_NUMERIC for b in FT_NUMERIC)})
SELECT col_a, col_b, CASE WHEN r IS NULL OR isnan(r) THEN NULL ELSE greatest(-1.0, least(1.0, r)) END AS corr
FROM p
"""


def group_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.group_mean(features(spark, data_dir), CATEGORY_DIMENSIONS, TARGET)


GROUP_MEAN_PRICE_SQL = f"""
WITH {FEATURE_TABLE_CTE}, l AS ({_labels_sql('ft', CATEGORY_DIMENSIONS)}),
g AS (SELECT variable, label, avg(value) AS mean_price FROM l GROUP BY variable, label)
SELECT variable, label, mean_price,
       CAST(1 + (SELECT count(*) FROM g g2 WHERE g2.variable = g.variable
                 AND g2.mean_price > g.mean_price) AS INTEGER) AS rank
FROM g
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price and listing count per label of each dimension; writes the
    category table (overwrite) and returns it as written."""
    summary = stats.category_summary(features(spark, data_dir), CATEGORY_DIMENSIONS, TARGET)
    path = result_path(spark, data_dir, "category_price_analysis")
    summary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CATEGORY_SUMMARY_SQL = f"""
WITH {FEATURE_TABLE_CTE}, l AS ({_labels_sql('ft', CATEGORY_DIMENSIONS)})
SELECT variable AS Variable, label AS Category, avg(value) AS Average_Selling_Price,
       count(*) AS Count
FROM l GROUP BY variable, label
"""


def most_expensive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.argmax_row(features(spark, data_dir), TARGET)


MOST_EXPENSIVE_LISTING_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT * FROM ft WHERE Selling_Price IS NOT NULL ORDER BY Selling_Price DESC, row_id LIMIT 1
"""


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    return stats.histogram(features(spark, data_dir), TARGET, bins)


def price_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.boxplot_stats(features(spark, data_dir),
                               ["Fuel_Type", "Transmission", "Selling_type"], TARGET)


PRICE_BOXPLOT_STATS_SQL = f"""
WITH {FEATURE_TABLE_CTE},
l AS (SELECT * FROM ({_labels_sql('ft', ['Fuel_Type', 'Transmission', 'Selling_type'])}) WHERE value IS NOT NULL),
q AS (SELECT variable, label, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM l GROUP BY variable, label),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.variable, f.label, n, q1, median, q3,
       min(value) FILTER (WHERE value >= lo) AS whisker_low,
       max(value) FILTER (WHERE value <= hi) AS whisker_high,
       count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM f JOIN l USING (variable, label)
GROUP BY f.variable, f.label, n, q1, median, q3
"""


def price_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.kde(features(spark, data_dir), TARGET, points=200, hist_bins=25)


def scatter_cells(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return stats.scatter_cells(features(spark, data_dir), "Present_Price", TARGET, "Fuel_Type", bins)


def lakh_to_rupees(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = features(spark, data_dir)
    return ft.select("row_id", formats.lakh_to_rupees(TARGET).alias("rupees"))


LAKH_TO_RUPEES_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT row_id, CAST(round_even(Selling_Price * 100000, 0) AS BIGINT) AS rupees FROM ft
"""


def format_rupees(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = features(spark, data_dir)
    r = formats.lakh_to_rupees(TARGET)
    return ft.select("row_id", r.alias("rupees"), formats.rupee_text(r).alias("text"))


def format_price(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = features(spark, data_dir)
    return ft.select("row_id", formats.price_label(TARGET).alias("label"))


def price_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depreciation curve: asking price by vehicle age over the feature table.

    Per non-null Car_Age: listings, mean and exact quartiles of the asking price,
    and the mean share of the showroom price retained (asking / showroom, over
    rows with a positive showroom price).
    """
    ft = features(spark, data_dir).filter(F.col("Car_Age").isNotNull())
    y = F.col(TARGET)
    share = F.when(F.col("Present_Price") > 0, y / F.col("Present_Price"))
    out = (ft.groupBy("Car_Age").agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(y).alias("mean_price"),
                                     F.avg(share).alias("retained_share"))
           .join(grouped_quantiles(ft, ["Car_Age"], TARGET, [0.25, 0.5, 0.75]), "Car_Age", "left"))
    return out.select("Car_Age", "n", "mean_price", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "retained_share")


PRICE_BY_AGE_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT Car_Age, count(*) AS n, avg(Selling_Price) AS mean_price,
       quantile_cont(Selling_Price, 0.25) AS q1, quantile_cont(Selling_Price, 0.5) AS median,
       quantile_cont(Selling_Price, 0.75) AS q3,
       avg(CASE WHEN Present_Price > 0 THEN Selling_Price / Present_Price END) AS retained_share
FROM ft WHERE Car_Age IS NOT NULL GROUP BY Car_Age
"""


def explore_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exploration chart data in one long table (chart, series, x, y, value).

    Histogram with density overlay, scatter cells, box plots, correlation matrix
    and group means; each piece is its own small aggregate over the feature table.
    """
    ft = materialized_features(spark, data_dir)
    hist = stats.histogram(ft, TARGET, 25).select(
        F.lit("price_histogram").alias("chart"), F.lit("count").alias("series"),
        F.col("bin").cast("string").alias("key"), F.col("lower").alias("x"),
        F.col("upper").alias("y"), F.col("count").cast("double").alias("value"))
    dens = stats.kde(ft, TARGET).select(
        F.lit("price_kde").alias("chart"), F.lit("scaled").alias("series"),
        F.col("point").cast("string").alias("key"), F.col("x"), F.col("density").alias("y"),
        F.col("scaled").alias("value"))
    scat = stats.scatter_cells(ft, "Present_Price", TARGET, "Fuel_Type").select(
        F.lit("scatter_cells").alias("chart"), F.col("Fuel_Type").alias("series"),
        F.concat_ws(",", "x_bin", "y_bin").alias("key"), F.col("x_bin").cast("double").alias("x"),
        F.col("y_bin").cast("double").alias("y"), F.col("count").cast("double").alias("value"))
    box = stats.boxplot_stats(ft, ["Fuel_Type", "Transmission", "Selling_type"], TARGET)
    box_long = box.unpivot(["variable", "label"],
                           ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"],
                           "stat", "v").select(
        F.lit("price_boxplot").alias("chart"), F.col("variable").alias("series"),
        F.concat_ws(":", "label", "stat").alias("key"), F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"), F.col("v").cast("double").alias("value"))
    corr = stats.corr_matrix(ft, FT_NUMERIC).select(
        F.lit("corr_matrix").alias("chart"), F.col("col_a").alias("series"),
        F.col("col_b").alias("key"), F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"), F.col("corr").alias("value"))
    means = stats.group_mean(ft, CATEGORY_DIMENSIONS, TARGET).select(
        F.lit("group_mean").alias("chart"), F.col("variable").alias("series"),
        F.col("label").alias("key"), F.col("rank").cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"), F.col("mean_price").alias("value"))
    return reduce(DataFrame.unionByName, [hist, dens, scat, box_long, corr, means])




def histogram_sql(values: str, bins: int, key: str | None = None) -> str:
    """CTEs and SELECT for equal-width bins over [min, max] of ``values``.

    ``values`` is a query with a column ``x`` (and ``key`` when bins are per key).
    """
    k = f"{key}, " if key else ""
    on_key = f"v.{key} = w.{key}" if key else "true"
    c_key = f" AND c.{key} = w.{key}" if key else ""
    return f"""
v AS ({values}),
r AS (SELECT {k}min(x) AS lo0, max(x) AS hi0 FROM v GROUP BY ALL),
w AS (SELECT {k}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END
              - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END) / {bins} AS w FROM r),
c AS (SELECT {"v." + key + ", " if key else ""}
             least(greatest(CAST(floor((v.x - w.lo) / w.w) AS INTEGER) + 1, 1), {bins}) AS bin,
             count(*) AS n
      FROM v JOIN w ON {on_key} GROUP BY ALL),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins} + 1))
SELECT {"w." + key + ", " if key else ""}g.bin AS bin, w.lo + (g.bin - 1) * w.w AS lower,
       w.lo + g.bin * w.w AS upper, coalesce(c.n, 0) AS count
FROM w CROSS JOIN g LEFT JOIN c ON c.bin = g.bin{c_key}"""


PRICE_HISTOGRAM_SQL = f"""
WITH {FEATURE_TABLE_CTE},
{histogram_sql("SELECT Selling_Price AS x FROM ft WHERE Selling_Price IS NOT NULL", 25)}
"""

SCATTER_CELLS_SQL = f"""
WITH {FEATURE_TABLE_CTE},
p AS (SELECT Fuel_Type, Present_Price AS x, Selling_Price AS y FROM ft
      WHERE Fuel_Type IS NOT NULL AND Present_Price IS NOT NULL AND Selling_Price IS NOT NULL),
r0 AS (SELECT min(x) AS xl0, max(x) AS xh0, min(y) AS yl0, max(y) AS yh0 FROM p),
r AS (SELECT CASE WHEN xl0 = xh0 THEN xl0 - 0.5 ELSE xl0 END AS xl,
             CASE WHEN xl0 = xh0 THEN xh0 + 0.5 ELSE xh0 END AS xh,
             CASE WHEN yl0 = yh0 THEN yl0 - 0.5 ELSE yl0 END AS yl,
             CASE WHEN yl0 = yh0 THEN yh0 + 0.5 ELSE yh0 END AS yh FROM r0)
SELECT Fuel_Type,
       least(greatest(CAST(floor((x - xl) / ((xh - xl) / 50)) AS INTEGER) + 1, 1), 50) AS x_bin,
       least(greatest(CAST(floor((y - yl) / ((yh - yl) / 50)) AS INTEGER) + 1, 1), 50) AS y_bin,
       count(*) AS count
FROM p, r GROUP BY ALL
"""

# Indian digit grouping without look-ahead: pairs are marked on the reversed
# leading digits, then the text is turned back.
INDIAN_DIGITS_SQL = """CASE WHEN length(d) <= 3 THEN d ELSE
  reverse(rtrim(regexp_replace(reverse(substr(d, 1, length(d) - 3)), '(\\d\\d)', '\\1,', 'g'), ','))
  || ',' || substr(d, length(d) - 2) END"""

FORMAT_RUPEES_SQL = f"""
WITH {FEATURE_TABLE_CTE},
r AS (SELECT row_id, CAST(round_even(Selling_Price * 100000, 0) AS BIGINT) AS rupees FROM ft),
d AS (SELECT *, CAST(abs(rupees) AS VARCHAR) AS d FROM r)
SELECT row_id, rupees,
       CASE WHEN rupees IS NULL THEN NULL
            ELSE '₹' || CASE WHEN rupees < 0 THEN '-' ELSE '' END || ({INDIAN_DIGITS_SQL}) END AS text
FROM d
"""

PRICE_LABEL_SQL = ("CASE WHEN {x} >= 100 THEN '₹' || printf('%.2f', {x} / 100) || ' Crore' "
                   "ELSE '₹' || printf('%.2f', {x}) || ' Lakh' END")

FORMAT_PRICE_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT row_id, {PRICE_LABEL_SQL.format(x='Selling_Price')} AS label FROM ft
"""
