import random
import re

import numpy as np

from lakhwise.llm import ngram_join
from lakhwise.llm.components import components
from lakhwise.llm.ngram_join import jaccard_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, size, percent):
    sets = {}
    for i, text in docs:
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def cases():
    rng = random.Random(11)
    text = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyzé") * rng.randint(1, 3) for _ in range(n)]
    docs, base = [], [text(rng.randint(1, 150)) for _ in range(25)]
    for i in range(260):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5, 9])):
            words[rng.randrange(len(words))] = "edit" + str(rng.randint(0, 40))
        docs.append((1000 - i, (" " if i % 2 else "\n").join(words).upper() if i % 5 == 0 else " ".join(words)))
    return docs + [(1, None), (2, ""), (3, " \n"), (4, "Solo"), (5, "solo"), (6, "a b"), (7, "A  b")]


def test_equals_brute_force(documents):
    for size, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents(cases()), size=size, percent=percent).collect()}
        assert got == brute_force(cases(), size, percent)


def test_large_groups_are_searched_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", 600)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents(cases()), size=4, percent=85).collect()}
    assert got == brute_force(cases(), 4, 85)


def test_tree_returns_every_point_that_may_link():
    rng = np.random.default_rng(4)
    points = rng.poisson(3, (700, ngram_join.GROUPS))
    points[350:] = np.maximum(0, points[:350] + rng.integers(-1, 2, (350, ngram_join.GROUPS)) * (rng.random((350, ngram_join.GROUPS)) < .1))
    sizes = points.sum(1)
    tree = ngram_join.CountTree(points, sizes)
    for i in range(0, 700, 7):
        overlap = np.minimum(points, points[i]).sum(1)
        want = np.flatnonzero(100 * overlap >= 80 * (sizes + sizes[i] - overlap))
        assert set(want) <= set(tree.search(points[i], sizes[i], 80))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(500, 560)] + [(3, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(500, 560)]}


def test_different_texts_with_one_id_keep_their_links(documents):
    a, b = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, a), (1, b), (2, a + " end"), (3, b + " end")]
    for docs in (rows, rows[::-1]):
        assert {r.component_id for r in jaccard_components(documents(docs)).collect()} == {1}


def test_empty_table_and_repeated_rows(documents):
    assert jaccard_components(documents([])).count() == 0
    got = jaccard_components(documents([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x")])).collect()
    assert sorted((r.component_id for r in got), key=str) == [1, 1, 1, None]
