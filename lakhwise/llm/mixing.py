"""Mix sources to target weights within a token budget.

Weights go down a tree of levels (such as domain, language, source). Where a leaf has too
few tokens for its share, even when repeated, its siblings take over the rest, and only
what they cannot hold goes to the branches above. Each leaf then gives whole epochs and a
prefix of one more, in an order drawn anew for every epoch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHER = "other"
MAX_EPOCHS = 4
#: Buckets in which a leaf's order is summed before the cut is searched.
ORDER_BITS = 16


def leaf_budgets(supply: dict[tuple, int], weights: list[dict[str, float]], budget: float,
                 max_epochs: int = MAX_EPOCHS) -> dict[tuple, float]:
    """Tokens that each leaf gives. ``supply`` has the tokens of every leaf (a value for each
    level), ``weights`` the relative weight of the values of each level."""
    if not weights:
        return {leaf: min(budget, max_epochs * have) for leaf, have in supply.items()}
    branches: dict[str, dict[tuple, int]] = {}
    for leaf, have in supply.items():
        branches.setdefault(leaf[0], {})[leaf[1:]] = have
    # Leaves with a value of no weight give nothing, so they are no room.
    room = {k: max_epochs * sum(have for leaf, have in b.items() if all(w.get(v, 0) > 0 for w, v in zip(weights[1:], leaf)))
            for k, b in branches.items()}
    given, open_ = dict.fromkeys(branches, 0.0), {k for k in branches if weights[0].get(k, 0) > 0}
    left = budget
    while open_:
        scale = left / sum(weights[0][k] for k in sorted(open_))
        full = {k for k in open_ if weights[0][k] * scale >= room[k]}
        for k in full or open_:
            given[k] = min(room[k], weights[0][k] * scale)
        if not full:
            break
        left = max(0.0, left - sum(room[k] for k in sorted(full)))
        open_ -= full
    return {(k, *leaf): tokens for k, b in branches.items()
            for leaf, tokens in leaf_budgets(b, weights[1:], given[k], max_epochs).items()}


def mix_sources(docs: DataFrame, weights: dict[str, dict[str, float]], tokens_col: str = "n_tokens",
                budget: float | None = None, id_col: str = "doc_id", seed: int = 42,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents to train on, once per ``epoch`` (from 1) in which they are drawn.

    ``weights`` names the columns of the levels from the top down, with the weight of their
    values; null and values without a weight count as ``other``, which has the weight
    ``weights[...]["other"]`` or none. ``budget`` is the number of tokens to draw, by default
    as many as there are. A leaf stays below its budget by less than one document, and
    documents without tokens come with the first epoch that reaches them. Rows with equal
    ids are drawn together. An existing column ``epoch`` is replaced.
    """
    levels = list(weights)
    names = [c for c in docs.columns if c != "epoch"]
    folded = [F.when(F.col(c).isin([v for v in weights[c] if v != OTHER]), F.col(c)).otherwise(OTHER) for c in levels]
    rows = docs.select(*names, F.struct(*[f.alias(f"l{i}") for i, f in enumerate(folded)]).alias("_leaf"))
    # At most one leaf for each combination of named values, however many documents there are.
    supply = {tuple(leaf): int(n or 0) for leaf, n in rows.groupBy("_leaf").agg(F.sum(tokens_col)).collect()}
    budget = sum(supply.values()) if budget is None else budget
    plan = []
    for leaf, tokens in leaf_budgets(supply, [weights[c] for c in levels], budget, max_epochs).items():
        whole = min(max_epochs, math.floor(tokens / supply[leaf] + 1e-9)) if supply[leaf] else 0
        plan.append((leaf, whole, max(0.0, tokens - whole * supply[leaf])))
    kind = f"_leaf struct<{','.join(f'l{i}:string' for i in range(len(levels)))}>, _whole int, _rest double"
    spark = docs.sparkSession
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_whole"), F.col(id_col)), 1)
    drawn = rows.join(F.broadcast(spark.createDataFrame(plan, kind)), "_leaf").withColumn("_order", order)

    # The cut of each leaf's last epoch: first the bucket of the order, then the place in it.
    slim = drawn.filter("_rest > 0").select("_leaf", "_rest", "_order", F.col(id_col).alias("_id"),
                                            F.coalesce(tokens_col, F.lit(0)).alias("_tokens"),
                                            F.shiftrightunsigned("_order", 63 - ORDER_BITS).alias("_bucket"))
    along = Window.partitionBy("_leaf").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (slim.groupBy("_leaf", "_rest", "_bucket").agg(F.sum("_tokens").alias("_tokens"))
               .withColumn("_upto", F.sum("_tokens").over(along)).filter("_upto > _rest")
               .groupBy("_leaf").agg(F.min(F.struct("_bucket", (F.col("_rest") - F.col("_upto") + F.col("_tokens")).alias("room"))).alias("c"))
               .select("_leaf", F.col("c._bucket").alias("_bucket"), F.col("c.room").alias("_room")))
    cuts = spark.createDataFrame(buckets.collect(), buckets.schema)
    inside = Window.partitionBy("_leaf").orderBy("_order", "_id")
    beyond = (slim.join(F.broadcast(cuts), ["_leaf", "_bucket"])
              .withColumn("_upto", F.sum("_tokens").over(inside)).filter("_upto > _room")
              .groupBy("_leaf").agg(F.min("_order").alias("_stop")))
    stops = spark.createDataFrame(beyond.collect(), beyond.schema)

    last = (F.col("_rest") > 0) & (F.col("_stop").isNull() | (F.col("_order") < F.col("_stop")))
    times = F.col("_whole") + F.when(last, 1).otherwise(0)
    return (drawn.join(F.broadcast(stops), "_leaf", "left").withColumn("_times", times).filter("_times > 0")
            .select(*names, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("epoch")))
