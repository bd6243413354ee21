"""Descriptive statistics and the numbers behind the exploration charts.

Every chart is re-aimed as a small result table computed where the data lives:
histograms and scatter plots become bin counts, box plots become quartiles and
whisker counts, the density curve becomes 200 grid values. Whole-table scalars
(min, max, spread) are one-row aggregates joined back as a one-row broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakhwise.config import ROW_ID
from lakhwise.functions.stats import pair_count, pearson, sample_std, unbiased_skewness
from lakhwise.operators.joins import salted_join
from lakhwise.operators.profile import value_summary
from lakhwise.operators.quantiles import grouped_quantiles


def center_and_spread(df: DataFrame, cols: list[str]) -> DataFrame:
    """(name, n, mean, median, std) per column over non-null values."""
    return value_summary(df, cols, [0.5]).select("name", F.col("count").alias("n"), "mean", F.col("q")[0].alias("median"), "std")


def skewness(df: DataFrame, col: str) -> DataFrame:
    """(n, skewness): bias-corrected sample skewness of one column."""
    return df.agg(F.count(col).cast("long").alias("n"), unbiased_skewness(col).alias("skewness"))


def corr_pair(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.agg(pair_count(a, b).cast("long").alias("n"), pearson(a, b).alias("corr"))


def corr_with_target(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """(feature, n, corr, rank): each feature against the target on its own pairs.

    rank = 1 + features with strictly larger |corr|; a null corr has no rank.
    """
    row = df.agg(*[F.struct(pair_count(f, target).cast("long").alias("n"),
                            pearson(f, target).alias("corr")).alias(f) for f in features])
    long = row.unpivot([], features, "feature", "s").select("feature", "s.n", "s.corr")
    # One row per feature: an unpartitioned window over a handful of rows.
    # |corr| is compared at 12 decimals so mirror-image inputs (Year, Car_Age) tie.
    w = Window.orderBy(F.desc_nulls_last(F.round(F.abs("corr"), 12)))
    return long.withColumn("rank", F.when(F.col("corr").isNotNull(),
                                          F.rank().over(w)).cast("int"))


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(col_a, col_b, corr) for every ordered pair, nulls skipped pair by pair.

    Only the upper triangle is aggregated (one scan); the one-row result is
    mirrored into all ordered pairs by a single projection.
    """
    names = {}
    for i, a in enumerate(cols):
        for b in cols[i:]:
            names[(a, b)] = names[(b, a)] = f"p{len(names)}"
    def agg(a, b):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        if a == b:
            # A column against itself: 1 when it has spread, else NULL.
            return F.when(F.min(x) < F.max(x), F.lit(1.0))
        return pearson(x, y)
    row = df.agg(*[agg(a, b).alias(n) for (a, b), n in names.items() if cols.index(a) <= cols.index(b)])
    cells = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(names[(a, b)]).alias("corr"))
             for a in cols for b in cols]
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def labelled_values(df: DataFrame, dims: list[str], target: str) -> DataFrame:
    """(variable, label, value) for every row and dimension with a non-null label."""
    cast = df.select(F.col(target).cast("double").alias("__y"),
                     *[F.col(d).cast("string").alias(d) for d in dims])
    return (cast.unpivot(["__y"], dims, "variable", "label")
            .filter(F.col("label").isNotNull())
            .select("variable", "label", F.col("__y").alias("value")))


def group_mean(df: DataFrame, dims: list[str], target: str) -> DataFrame:
    """(variable, label, mean_price, rank): mean target per label, highest first."""
    lv = labelled_values(df, dims, target)
    g = lv.groupBy("variable", "label").agg(F.avg("value").alias("mean_price"))
    # One row per label: the window holds the labels of one variable.
    w = Window.partitionBy("variable").orderBy(F.desc_nulls_last("mean_price"))
    return g.withColumn("rank", F.when(F.col("mean_price").isNull(), F.lit(1))
                        .otherwise(F.rank().over(w)).cast("int"))


def category_summary(df: DataFrame, dims: list[str], target: str) -> DataFrame:
    """(Variable, Category, Average_Selling_Price, Count) for several dimensions at once.

    One ``Expand`` (unpivot) feeds one hash aggregate; partial aggregation keeps the
    shuffle at one row per label per input partition, whatever the label skew.
    """
    lv = labelled_values(df, dims, target)
    return lv.groupBy("variable", "label").agg(
        F.avg("value").alias("Average_Selling_Price"),
        F.count(F.lit(1)).cast("long").alias("Count")) \
        .select(F.col("variable").alias("Variable"), F.col("label").alias("Category"),
                "Average_Selling_Price", "Count")


def argmax_row(df: DataFrame, col: str, id_col: str = ROW_ID) -> DataFrame:
    """The whole row with the largest non-null ``col``; the smallest id wins a tie."""
    order = F.struct(F.col(col), (-F.col(id_col)).alias("__neg_id"))
    best = (df.filter(F.col(col).isNotNull())
            .agg(F.max_by(F.struct(*df.columns), order).alias("r")))
    return best.filter(F.col("r").isNotNull()).select("r.*")


def _bin_index(x, lo, width, bins: int):
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))


def histogram(df: DataFrame, col: str, bins: int, keys: list[str] | None = None,
              salt_from: str | None = None) -> DataFrame:
    """Equal-width bin counts between min and max, per key group; empty bins kept.

    Bin i covers [lo + (i-1)w, lo + iw); the maximum lands in the last bin. A zero
    range is widened by 0.5 each way. The per-group range is one row per group;
    with ``salt_from`` (a per-row column) it joins back salted, for skewed keys.
    """
    keys = keys or []
    extra = [salt_from] if salt_from and keys else []
    vals = df.select(*keys, *extra, F.col(col).cast("double").alias("__x")).filter(F.col("__x").isNotNull())
    rng = vals.groupBy(*keys).agg(F.min("__x").alias("__lo0"), F.max("__x").alias("__hi0"))
    rng = rng.select(*keys,
                     F.when(F.col("__lo0") == F.col("__hi0"), F.col("__lo0") - 0.5)
                     .otherwise(F.col("__lo0")).alias("__lo"),
                     F.when(F.col("__lo0") == F.col("__hi0"), F.col("__hi0") + 0.5)
                     .otherwise(F.col("__hi0")).alias("__hi"))
    rng = rng.withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)
    if not keys:
        binned = vals.crossJoin(F.broadcast(rng))
    elif salt_from:
        binned = salted_join(vals, rng, keys, salt_from=salt_from)
    else:
        binned = vals.join(rng, keys, "inner")
    counts = (binned.select(*keys, _bin_index(F.col("__x"), F.col("__lo"), F.col("__w"), bins).alias("bin"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).cast("long").alias("count")))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = rng.crossJoin(F.broadcast(grid))
    out = frame.join(counts, [*keys, "bin"], "left")
    return out.select(*keys, "bin",
                      (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
                      (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def kde(df: DataFrame, col: str, points: int = 200, hist_bins: int = 25) -> DataFrame:
    """Gaussian kernel density on ``points`` grid values from min to max.

    Bandwidth h = s * n^(-1/5) (s = sample std). ``scaled`` overlays a
    ``hist_bins``-bin histogram (density * n * bin width). Values are first
    counted per distinct value (prices carry two or three decimals, so the
    distinct set is bounded by the price domain, not by the row count); each
    distinct value then meets the 200-row broadcast grid once. The sum is exact.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("v")).filter(F.col("v").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), sample_std("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = (st.filter((F.col("n") >= 2) & (F.col("lo") < F.col("hi")))
          .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    counted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid = df.sparkSession.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    g = grid.crossJoin(F.broadcast(st)).select(
        "point", "n", "h", "lo", "hi",
        (F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"))
    contrib = counted.crossJoin(F.broadcast(g)).select(
        "point", (F.col("c") * F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / F.col("h"), 2))).alias("k"))
    sums = contrib.groupBy("point").agg(F.sum("k").alias("ks"))
    dens = sums.join(F.broadcast(g), "point")
    density = F.col("ks") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    width = (F.col("hi") - F.col("lo")) / hist_bins
    return dens.select("point", "x", density.alias("density"),
                       (density * F.col("n") * width).alias("scaled"))


def boxplot_stats(df: DataFrame, dims: list[str], target: str) -> DataFrame:
    """Quartiles, whiskers (furthest data within 1.5 IQR) and outlier counts per label."""
    lv = labelled_values(df, dims, target).filter(F.col("value").isNotNull())
    keys = ["variable", "label"]
    q = (lv.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"))
         .join(grouped_quantiles(lv, keys, "value", [0.25, 0.5, 0.75]), keys))
    q = q.select("variable", "label", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    q = q.withColumn("__lo_f", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("__hi_f", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    fences = q.select("variable", "label", "__lo_f", "__hi_f")
    v = F.col("value")
    # One label can hold most rows: the fences join back salted by value.
    w = salted_join(lv, fences, ["variable", "label"], salt_from="value").groupBy("variable", "label").agg(
        F.min(F.when(v >= F.col("__lo_f"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("__hi_f"), v)).alias("whisker_high"),
        F.count_if((v < F.col("__lo_f")) | (v > F.col("__hi_f"))).cast("long").alias("outliers"))
    return q.join(w, ["variable", "label"]).select(
        "variable", "label", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def scatter_cells(df: DataFrame, x: str, y: str, hue: str, bins: int = 50) -> DataFrame:
    """Counts per (hue, x cell, y cell) over a bins x bins grid of the points' range."""
    pts = (df.select(F.col(hue).cast("string").alias("__h"), F.col(x).cast("double").alias("__x"),
                     F.col(y).cast("double").alias("__y"))
           .filter(F.col("__h").isNotNull() & F.col("__x").isNotNull() & F.col("__y").isNotNull()))
    r = pts.agg(F.min("__x").alias("xl"), F.max("__x").alias("xh"),
                F.min("__y").alias("yl"), F.max("__y").alias("yh"))

    def widen(lo, hi):
        same = F.col(lo) == F.col(hi)
        return (F.when(same, F.col(lo) - 0.5).otherwise(F.col(lo)),
                F.when(same, F.col(hi) + 0.5).otherwise(F.col(hi)))
    xl, xh = widen("xl", "xh")
    yl, yh = widen("yl", "yh")
    r = r.select(xl.alias("__xl"), ((xh - xl) / bins).alias("__xw"),
                 yl.alias("__yl"), ((yh - yl) / bins).alias("__yw"))
    cells = pts.crossJoin(F.broadcast(r)).select(
        F.col("__h").alias(hue),
        _bin_index(F.col("__x"), F.col("__xl"), F.col("__xw"), bins).alias("x_bin"),
        _bin_index(F.col("__y"), F.col("__yl"), F.col("__yw"), bins).alias("y_bin"))
    return cells.groupBy(hue, "x_bin", "y_bin").agg(F.count(F.lit(1)).cast("long").alias("count"))
