"""Hard negatives: for an anchor and a row of its own label, rows of other labels that score
high, but clearly lower than the positive does.

Scores are whole-number inner products. Rows are stored with their angles to a few reference
directions, in blocks of rows that lie alike. By the triangle inequality, the angle between
an anchor and any row of a block lies between the difference and the sum of their angles to a
reference. Its cosine, times the lengths of both, bounds the score. Only blocks whose bounds
overlap the scores that are still wanted are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakhwise.llm.shared import written

#: Directions that angles are stored to.
REFERENCES = 16
#: Rows whose angles are summed up together, and vector components in a task's part.
BLOCK_ROWS = 256
PART_CELLS = 1 << 22
#: Scores are exact in doubles as long as the product of two lengths is below this.
_EXACT = 2.0 ** 53
#: Components are cut off here, so that no score leaves the range of a long.
_LARGEST = 2 ** 26
_NONE = np.iinfo(np.int64).min


def score_bounds(angle: np.ndarray, length: np.ndarray, blocks: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor (rows) can have with a row of each block (columns).

    ``angle`` holds an anchor's angles to the references; ``blocks`` the smallest and largest
    angle and length of each block. Both bounds are rounded outwards.
    """
    near, far = np.zeros((len(angle), len(blocks["near"]))), np.full((len(angle), len(blocks["near"])), np.pi)
    for r in range(angle.shape[1]):
        own, low, high = angle[:, r, None], blocks["near"][:, r], blocks["far"][:, r]
        np.maximum(near, np.maximum(own - high, low - own), out=near)
        np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low), out=far)
    most, least = np.cos(np.clip(near - 1e-6, 0, np.pi)), np.cos(np.clip(far + 1e-6, 0, np.pi))
    short, long = length[:, None] * blocks["short"], length[:, None] * blocks["long"]
    slack = 1 + 1e-9 * long
    return np.minimum(short * least, long * least) - slack, np.maximum(short * most, long * most) + slack


class Part:
    """A task's rows, sorted so that equal neighbours share blocks."""

    def __init__(self, ids, labels, vectors, angles, lengths):
        _, first = np.unique(ids, return_index=True)  # a row that was delivered twice counts once
        first = first[np.lexsort((ids[first], *angles[first].T[:2]))]
        self.ids, self.labels, self.vectors = ids[first], labels[first], vectors[first]
        angles, lengths, starts = angles[first], lengths[first], np.arange(0, len(first), BLOCK_ROWS)
        self.starts, self.longest = starts, lengths.max()
        self.blocks = {"near": np.minimum.reduceat(angles, starts), "far": np.maximum.reduceat(angles, starts),
                       "short": np.minimum.reduceat(lengths, starts), "long": np.maximum.reduceat(lengths, starts)}

    def search(self, q: dict[str, np.ndarray], most: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of at least each query's ``most`` highest scores between its ``low``
        and ``high`` among rows of the same label, or of all others."""
        width = max(self.vectors.shape[1], q["vector"].shape[1])
        exact = q["length"].max() * self.longest < _EXACT
        kind = np.float64 if exact else np.int64
        fit = lambda x: np.pad(x, ((0, 0), (0, width - x.shape[1]))).astype(kind)
        # Queries of one anchor differ in their limits only and share its scores.
        _, one, of = np.unique(q["anchor"], return_index=True, return_inverse=True)
        anchors, rows = fit(q["vector"][one]), fit(self.vectors)
        least, best = score_bounds(q["angles"][one], q["length"][one], self.blocks)
        floor, found = q["low"].copy(), []
        for b in np.argsort(-best.max(axis=0)):
            live = np.flatnonzero((best[of, b] >= floor) & (least[of, b] <= q["high"]))
            if not len(live):
                continue
            at = slice(self.starts[b], self.starts[b] + BLOCK_ROWS)
            used, back = np.unique(of[live], return_inverse=True)
            scores = (anchors[used] @ rows[at].T).astype(np.int64)[back]
            fits = (q["label"][live, None] == self.labels[at]) == same
            fits &= (scores >= floor[live, None]) & (scores <= q["high"][live, None])
            fits &= q["anchor"][live, None] != self.ids[at]
            if scores.shape[1] > most:
                ranked = np.where(fits, scores, _NONE)
                floor[live] = np.maximum(floor[live], np.partition(ranked, -most, axis=1)[:, -most])
                fits &= scores >= floor[live, None]
            i, j = np.nonzero(fits)
            found.append((live[i], self.starts[b] + j, scores[i, j]))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        query, row, score = map(np.concatenate, zip(*found))
        order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < most], row[rank < most], score[rank < most]


def _prepared(vectors: DataFrame, scale: int, references: int) -> DataFrame:
    """Whole-number vectors with length and angles, dealt into parts of rows that lie alike."""
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(
        F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x.cast("double") * scale))))).cast("int"))
    rows = vectors.select("id", "label", "is_anchor", whole.alias("vector"))
    size, cells = rows.agg(F.count(F.lit(1)), F.sum(F.greatest(F.size("vector"), F.lit(1)).cast("long"))).first()
    # A few rows give the directions; which ones matters for speed only.
    chosen = [np.array(r.vector, float) for r in rows.filter(F.exists("vector", lambda x: x != 0))
              .orderBy(F.xxhash64("id"), "id").select("vector").limit(references).collect()]
    width = max([1, *map(len, chosen)])
    axes = np.array([np.pad(v, (0, width - len(v))) / np.linalg.norm(v) for v in chosen]).reshape(-1, width)
    names = ["id", "label", "is_anchor", "vector", "length", "angles"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column(3)).astype(float)
                length = np.linalg.norm(matrix, axis=1)
                shared = min(width, matrix.shape[1])
                cosine = matrix[:, :shared] @ axes[:, :shared].T / np.maximum(length, 1)[:, None]
                angles = np.arccos(np.clip(cosine, -1, 1))
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(length), _lists(angles)], names)

    parts = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(cells or 0) // PART_CELLS))
    nearest = F.array_position("angles", F.array_min("angles"))
    # Written before it is dealt out, as the ranges are found from a sample.
    found = written(rows.mapInArrow(scan, "id long, label long, is_anchor boolean, vector array<int>, length double, "
                                          "angles array<double>"), "angles")
    dealt = found.repartitionByRange(max(1, min(parts, size)), nearest, F.array_min("angles"), "id")
    return written(dealt.withColumn("part", F.spark_partition_id()), "parts")


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    flat = np.asarray(column.flatten())
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def _highest(rows: DataFrame, queries: DataFrame, most: int, same: bool) -> DataFrame:
    """(``anchor``, ``query``, ``id``, ``score``, ``rank``): the ``most`` highest scores of each query.

    An anchor's queries have numbers of their own and the limits ``low`` and ``high``. A query first visits the part where its
    anchor lies, then, with the score that it has there to beat, all others.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = None, None, []
        for batch in batches:
            kinds = np.asarray(batch.column("part")) * 2 + np.asarray(batch.column("asks"))
            cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                piece, here = batch.slice(a, b - a), int(kinds[a]) // 2
                if here != number:
                    part, number, held = None, here, []
                if kinds[a] % 2 == 0:
                    held.append(piece)
                    continue
                if held:
                    table = pa.Table.from_batches(held).combine_chunks()
                    get = lambda c: table.column(c).combine_chunks()
                    part, held = Part(np.asarray(get("id")), np.asarray(get("label")), _matrix(get("vector")),
                                      _matrix(get("angles")), np.asarray(get("length"))), []
                if part is None:
                    continue
                q = {c: np.asarray(piece.column(c)) for c in ("label", "length", "query", "low", "high")}
                q |= {"anchor": np.asarray(piece.column("id"))} | {
                    c: _matrix(piece.column(n)) for c, n in (("vector", "vector"), ("angles", "angles"))}
                query, row, score = part.search(q, most, same)
                yield pa.RecordBatch.from_arrays([pa.array(q["anchor"][query]), pa.array(q["query"][query]),
                                                  pa.array(part.ids[row]), pa.array(score)], ["anchor", "query", "id", "score"])

    def visit(asked: DataFrame) -> DataFrame:
        columns = ["part", "id", "label", "vector", "length", "angles"]
        none = F.lit(None).cast("long")
        limits = ["query", "low", "high"]
        both = rows.select(*columns, *[none.alias(c) for c in limits], F.lit(0).alias("asks")).unionByName(
            asked.select(*columns, *limits, F.lit(1).alias("asks")))
        return (both.repartition(F.col("part")).sortWithinPartitions("part", "asks", "id")
                .mapInArrow(scan, "anchor long, query long, id long, score long"))

    order = Window.partitionBy("anchor", "query").orderBy(F.desc("score"), "id")
    best = lambda df: df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    home = written(visit(queries), "home")
    floors = home.groupBy(F.col("anchor").alias("id"), "query").agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("floor")).filter(F.col("n") >= most)
    parts = F.explode(F.sequence(F.lit(0), F.lit(rows.agg(F.max("part")).first()[0] or 0)))
    away = (queries.join(floors, ["id", "query"], "left")
            .withColumn("low", F.greatest("low", "floor")).withColumn("home", F.col("part"))
            .withColumn("part", parts).filter("part != home"))
    return best(home.unionByName(visit(away)))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256, references: int = REFERENCES,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for each anchor, a row for which ``anchors`` holds, and each of its positives.

    Every component becomes ``floor(scale * component)``; a score is the inner product. The
    positives of an anchor are the ``positives`` other rows of its label with the highest scores,
    ties by smaller id. For each, the first ``negatives`` rows of other labels whose score lies
    between ``low_percent`` and ``high_percent`` of the positive's are returned: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without id, label or vector, and those with a null or non-finite component take no
    part. Shorter vectors are filled up with zeros. Components beyond 2^26 after scaling count
    as 2^26. Ids name rows: a row that is delivered twice counts once. A positive with a score
    below 0 has no negatives. An empty table has none, either.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = _prepared(named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite),
                     scale, references)
    asking = rows.filter("is_anchor").dropDuplicates(["id"])
    everything = {"query": F.lit(0).cast("long"), "low": F.lit(-2 ** 62), "high": F.lit(2 ** 62)}
    found = written(_highest(rows, asking.withColumns(everything), positives, True), "positives").select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Positives with the same score have the same negatives: the score numbers the query.
    percent = lambda p: F.col("positive_score").cast("decimal(20,0)") * p / 100
    asked = found.select(F.col("anchor_id").alias("id"), F.col("positive_score").alias("query"),
                         F.ceil(percent(low_percent)).cast("long").alias("low"),
                         F.floor(percent(high_percent)).cast("long").alias("high")).filter("low <= high").distinct()
    close = _highest(rows, asking.join(asked, "id"), negatives, False).select(
        F.col("anchor").alias("anchor_id"), F.col("query").alias("positive_score"), F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"), "rank")
    return found.join(close, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
