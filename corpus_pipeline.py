"""Clean a corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on; its result
is written as Parquet to the shared folder and read again before the next one starts. The last
stage draws the documents to the target mix and adds the ``epoch`` they are used in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakhwise.llm.decontamination import benchmark_overlap
from lakhwise.llm.jobs import mix_documents
from lakhwise.llm.line_dedup import dedup_lines
from lakhwise.llm.ngram_join import jaccard_components
from lakhwise.llm.repetition import repetition_rules
from lakhwise.llm.shared import written


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that the operators read, and every column but the text in one named ``row``,
    so that the names an operator adds never replace a document's own."""
    return docs.select("doc_id", "text", "lang", "source", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(columns: list[str]) -> list[Column]:
    return [F.col(c) if c == "text" else F.col("row")[c].alias(c) for c in columns]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` of id and text, which tells documents apart that share an id or have none."""
    return docs.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("version")))


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that repeat themselves or have no words. Short ones stay: most are clean."""
    judged = repetition_rules(_packed(docs), keep_columns=True, min_words=1)
    return judged.filter("kept").select(*_unpacked(docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents of which nothing is left."""
    left = dedup_lines(_packed(docs)).filter((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast("long")
    return left.withColumn("row", F.col("row").withField("n_chars", n_chars)).select(*_unpacked(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (80 % of five-word shingles): the one with
    the smallest id, a missing id first. Of rows that repeat its id and text one stays, too.
    Texts without words are nobody's copy and all stay."""
    keyed = _keyed(_packed(docs))
    groups = jaccard_components(keyed, id_col="key").filter("n_shingles > 0")
    # Only keys with a copy or a repeated row, written so that the search runs once.
    found = written(groups.groupBy(F.col("doc_id").alias("key"))
                    .agg(F.max(F.col("component_id") != F.col("doc_id")).alias("copy"), F.count(F.lit(1)).alias("rows"))
                    .filter("copy or rows > 1").select("key", "copy"), "copies")
    once = keyed.join(found, "key", "left_anti")
    repeated = keyed.join(found.filter("not copy"), "key", "left_semi").dropDuplicates(["key"])
    return once.unionByName(repeated).select(*_unpacked(docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    keyed = _keyed(_packed(docs))
    held = benchmark_overlap(keyed, items, id_col="key").filter("contaminated").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(held, "key", "left_anti").select(*_unpacked(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents to the target weights of domains, languages and sources. A column
    ``epoch`` that the documents bring along is replaced."""
    return mix_documents(_packed(docs)).select(*_unpacked([c for c in docs.columns if c != "epoch"]), "epoch")


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
