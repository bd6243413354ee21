import numpy as np
import pytest
from pyspark.sql import functions as F

from lakhwise.llm import hard_negatives
from lakhwise.llm.hard_negatives import mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, score string, id string"


def plain(rows, every, positives=5, negatives=10):
    """All scores of all pairs, in Python's whole numbers."""
    rows = {i: (l, [int(np.floor(256 * x)) for x in v]) for i, v, l, *_ in rows
            if i is not None and l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (label, vector) in rows.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in rows.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [(-s, i) for s, i, l in ranked if l != label and -30 * p <= -100 * s <= -90 * p][:negatives]
            out |= {(a, positive, k + 1, i, -p, s) for k, (s, i) in enumerate(fit)}
    return out


def mined(spark, rows, every):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


def clustered(seed, n, clusters=6, width=8):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(clusters, width))
    points = centres[random.integers(clusters, size=n)] + 0.2 * random.normal(size=(n, width))
    return [(i, (p / np.linalg.norm(p)).tolist(), int(random.integers(3)), "", "") for i, p in enumerate(points)]


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    rows = clustered(1, 500)
    assert mined(spark, rows, 20) == plain(rows, 20)


def test_ties_repeated_rows_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 8)
    rows = clustered(2, 80, width=3)
    rows += [(100 + i, [0.5, 0.5, 0.5], i % 2, "", "") for i in range(60)]  # one common vector
    rows += [(200, [0.0, 0.0, 0.0], 0, "", ""), (201, [0.4, 0.4], 1, "", ""), (202, [], 0, "", ""),
             (203, [9e3, 7e3, 1.0], 0, "", ""), (204, None, 1, "", ""), (205, [None, 1.0, 1.0], 1, "", ""),
             (206, [float("nan"), 1.0, 1.0], 1, "", ""), (210, [float("inf"), 1.0, 1.0], 0, "", ""),
             (207, [0.5, 0.5, 0.4], None, "", ""), (None, [0.5, 0.5, 0.4], 1, "", "")]
    assert mined(spark, [*rows, *rows[:50]], 10) == plain(rows, 10)


@pytest.mark.parametrize("rows", [[], [(0, [0.0, 0.0], 1, "", ""), (1, [0.0, 0.0], 1, "", ""), (2, [0.0, 0.0], 2, "", "")]])
def test_empty_table_and_vectors_without_direction(spark, rows):
    assert mined(spark, rows, 1) == plain(rows, 1)


def test_bounds_hold_and_exclude():
    random = np.random.default_rng(3)
    rows = np.repeat(random.normal(size=(10, 6)), 20, axis=0) + 0.05 * random.normal(size=(200, 6))
    axes = rows[::50] / np.linalg.norm(rows[::50], axis=1)[:, None]
    length = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ axes.T / length[:, None], -1, 1))
    starts = np.arange(0, 200, 20)
    blocks = {"near": np.minimum.reduceat(angles, starts), "far": np.maximum.reduceat(angles, starts),
              "short": np.minimum.reduceat(length, starts), "long": np.maximum.reduceat(length, starts)}
    least, most = score_bounds(angles, length, blocks)
    scores = (rows @ rows.T).reshape(200, 10, 20)
    assert (least <= scores.min(axis=2)).all() and (scores.max(axis=2) <= most).all()
    assert (most < (length ** 2)[:, None] * 0.9).any()
