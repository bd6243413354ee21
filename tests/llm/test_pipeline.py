"""Every stage of the corpus pipeline on rows with missing and repeated ids and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

RNG = random.Random(12)


def prose(n=60):
    return " ".join("".join(RNG.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """A data folder whose benchmark has one passage, and that passage."""
    passage = prose(15)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), passage


def test_one_document_of_each_group_stays(spark, documents):
    a, b, c = prose(), prose(), prose()
    rows = [(1, a), (7, a + " end"), (7, b), (4, c), (4, c), (None, c + " end"), (None, prose()), (9, ""), (9, ""), (10, None)]
    got = pipeline.drop_near_copies(spark, documents(rows), "").collect()
    want = [(1, a), (7, b), rows[5], rows[6], (9, ""), (9, ""), (10, None)]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in got))) == sorted(map(repr, want))


def test_benchmark_text_goes_also_without_an_id(spark, documents, folder):
    path, passage = folder
    clean = prose()
    rows = [(1, f"{prose()} {passage} {prose()}"), (1, clean), (None, passage), (None, clean), (3, None), (4, "")]
    got = pipeline.drop_benchmark_text(spark, documents(rows), path).collect()
    assert sorted(map(repr, ((r.doc_id, r.text) for r in got))) == sorted(map(repr, [rows[1], *rows[3:]]))


def test_own_columns_survive_every_stage(spark, documents, folder):
    names = ["n_words", "kept", "n_lines_removed", "domain", "n_tokens", "component_id", "key", "row", "items"]
    docs = documents([(i, prose()) for i in range(5)]).withColumns({n: F.lit(f"own {n}") for n in names})
    for name, stage in pipeline.STAGES:
        got = stage(spark, docs, folder[0])
        assert got.columns == docs.columns + ["epoch"] * (name == "source mixing")
        rows = got.collect()
        assert len(rows) == 5 and all(r[n] == f"own {n}" for r in rows for n in names), name


def test_length_follows_the_shortened_text(spark, documents):
    passage = "\n".join(prose(5) for _ in range(4))
    docs = documents([(1, passage), (2, f"one\n{passage}\ntwo"), (3, None)])
    got = {r.doc_id: (r.text, r.n_chars) for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {1: (passage, 0), 2: ("one\ntwo", 7), 3: (None, 0)}


def test_empty_tables(spark, documents, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents([]), folder[0]).count() == 0
