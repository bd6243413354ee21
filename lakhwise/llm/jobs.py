"""The text operators bound to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and works on the whole table: ``documents`` (``doc_id``,
``text``, ``lang``, ``source``), ``pages`` (``page_id``, ``url``, ``html``) and ``benchmark``
(``item_id``, ``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakhwise.llm.decontamination import benchmark_overlap
from lakhwise.llm.language_id import identify_language, learn_languages
from lakhwise.llm.licenses import scan_licenses
from lakhwise.llm.line_dedup import dedup_lines
from lakhwise.llm.mixing import OTHER, mix_sources
from lakhwise.llm.ngram_join import jaccard_components
from lakhwise.llm.repetition import repetition_rules
from lakhwise.llm.shared import shared_path
from lakhwise.llm.token_counts import token_counts
from lakhwise.llm.token_shards import read_token_shards, write_token_shards
from lakhwise.llm.url_filter import judge_urls, matching_rule, parse_rules, train_url_filter, with_host_and_path
from lakhwise.llm.warc import read_archives, write_archives

URL_RULES = """
allow org/
block example.org/es/
block example.org/en/1
allow com/fr/
block com/de/
"""

VOCABULARY = "byte_bpe_50k.json"
SHARD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2

#: The first sources are general web crawls, the others edited collections.
WEB_SOURCES = [f"src{i}" for i in range(10)]
EDITED_SOURCES = [f"src{i}" for i in range(10, 20)]
MIX = {
    "domain": {"web": 0.6, "edited": 0.4},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, OTHER: 0.05},
    "source": {**dict.fromkeys(WEB_SOURCES + EDITED_SOURCES, 1.0), OTHER: 1.0},
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL; the URLs that a rule decides teach the trees."""
    rules = parse_rules(URL_RULES)
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    verdict = matching_rule(rules)["verdict"]
    labelled = with_host_and_path(pages).withColumn("blocked", verdict == "block")
    return judge_urls(pages, rules, train_url_filter(labelled)).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of the documents that is kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents")
    found = identify_language(docs, learn_languages(docs.filter(~held_out()).select("text", "lang")))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(_table(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY))


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds, with a digest of the items found."""
    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier document holds."""
    return dedup_lines(_table(spark, data_dir, "documents"))


def judge_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return repetition_rules(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_repeat_chars", "longest_repeat")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_components(_table(spark, data_dir, "documents"), size=4, percent=85)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as web archives in the shared folder and list what the archives hold."""
    archives = write_archives(_table(spark, data_dir, "pages"), shared_path(spark, "warc"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents drawn to the target weights; tokens are taken as four bytes each."""
    domain = F.when(F.col("source").isin(EDITED_SOURCES), "edited").otherwise("web")
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).cast("long")
    return mix_sources(docs.withColumns({"domain": domain, "n_tokens": tokens}), MIX)


def mix_training_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on in which epoch."""
    return mix_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def pack_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to shard files in the shared folder, and list what the files hold."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], SHARD_VOCABULARY)
    docs = _table(spark, data_dir, "documents")
    return read_token_shards(write_token_shards(docs, path, shared_path(spark, "tokens"), END_ID))
