"""Find benchmark passages in a corpus with a prefix-filtered join.

A benchmark item is the set of its windows of ten consecutive words, and a window is
the set of its word shingles. A document holds a window only if it holds every shingle
of it, so one shingle per window is enough to look for: the one that is rarest in the
corpus. Its place in the window and the window's length then fix the only stretch of the
document that can match, and that stretch is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.llm import ragged as R
from lakhwise.llm.bitset import BitSet
from lakhwise.llm.shared import written

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

_A_TO_Z = bytes.maketrans(bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)))


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Each distinct window (``words``) with its shingle hashes and its items' ids.

    An item with fewer words than ``window``, but not none, is one window.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _column(batch, id_col)
            for slab in R.slabs(_column(batch, text_col)):
                words = R.runs(slab, R.ALNUM)
                hashes, text = R.run_hashes(slab, words, True), slab.data.tobytes().translate(_A_TO_Z)
                rows, texts, keys = [], [], []
                for d, (a, b) in enumerate(zip(words.row[:-1], words.row[1:])):
                    size = min(window, b - a)
                    for i in range(a, b - size + 1) if size else ():
                        rows.append(slab.first + d)
                        texts.append([text[s:e].decode("utf-8", "replace") for s, e in
                                      zip(words.start[i:i + size], words.end[i:i + size])])
                        keys.append(R.shingle_hashes(hashes[i:i + size], min(shingle, size)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows, pa.int64())), pa.array(texts, pa.list_(pa.string())),
                     pa.array(keys, pa.list_(pa.int64()))], ["item_id", "words", "shingles"])

    kind = items.schema[id_col].dataType.simpleString()
    found = items.select(id_col, text_col).mapInArrow(
        scan, f"item_id {kind}, words array<string>, shingles array<long>")
    return (found.groupBy("words", "shingles").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .withColumn("window", F.xxhash64(F.array_join("words", " "))))


def _shingle_filter(windows: DataFrame) -> BitSet:
    """The shingles of all windows, which spare most of the documents' shingles the join."""
    count = windows.agg(F.coalesce(F.sum(F.size("shingles")), F.lit(0))).first()[0]
    return BitSet.of(windows.select(F.explode("shingles").alias("key")), count)


def _shingle_hits(docs: DataFrame, id_col: str, text_col: str, listed: BitSet,
                  sizes: list[int], window: int) -> DataFrame:
    """Every document's word count and its shingles that may belong to a window, each
    with the words around it that a window could cover."""
    listed = docs.sparkSession.sparkContext.broadcast(listed)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = listed.value
        for batch in batches:
            for slab in R.slabs(_column(batch, text_col)):
                words = R.runs(slab, R.ALNUM)
                hashes, owner = R.run_hashes(slab, words, True), words.owner
                at, keys, width = [], [], []
                for size in sizes:
                    key = R.shingle_hashes(hashes, size)
                    hit = np.flatnonzero(wanted.holds(key))
                    hit = hit[owner[hit] == owner[hit + size - 1]]
                    at.append(hit), keys.append(key[hit]), width.append(np.full(len(hit), size))
                at, keys, width = map(np.concatenate, (at, keys, width))
                order = np.argsort(at, kind="stable")
                at, keys, width = at[order], keys[order], width[order]
                doc = owner[at]
                low = np.maximum(words.row[doc], at - window + width)
                high = np.minimum(words.row[doc + 1], at + window)
                text, start, end = slab.data.tobytes().translate(_A_TO_Z), words.start, words.end
                around = [b" ".join([text[s:e] for s, e in zip(start[a:b], end[a:b])]).decode("utf-8", "replace")
                          for a, b in zip(low.tolist(), high.tolist())]
                hits = pa.StructArray.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(at - words.row[doc]), pa.array(at - low),
                     pa.array(around, pa.string())], ["shingle", "at", "lead", "around"])
                offsets = np.searchsorted(doc, np.arange(len(slab) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [_column(batch, id_col).slice(slab.first, len(slab)), pa.array(words.counts.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), hits)], ["doc_id", "n_words", "hits"])

    kind = docs.schema[id_col].dataType.simpleString()
    hit = "struct<shingle:long,at:long,lead:long,around:string>"
    return docs.select(id_col, text_col).mapInArrow(scan, f"doc_id {kind}, n_words long, hits array<{hit}>")


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text",
                      window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    Words are runs of ASCII letters and digits and of anything outside ASCII, with A-Z as
    a-z. Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window), ``items`` (sorted ids, as text, of the items with occurring
    windows) and ``contaminated``.

    A null or empty text has no words and holds nothing. Repeated documents each get their
    row; items that share an id are one item; an item without id marks words but is not
    listed. With no items, nothing is contaminated.
    """
    windows = written(item_windows(items, item_id_col, item_text_col, window, shingle), "windows")
    sizes = [r[0] for r in windows.select(F.least(F.lit(shingle), F.size("words"))).distinct().collect()]
    hits = _shingle_hits(docs, id_col, text_col, _shingle_filter(windows), sizes or [shingle], window)
    scanned = written(hits.withColumn("row", F.monotonically_increasing_id()), "shingle-hits")

    found = scanned.select("row", F.inline("hits"))
    rarity = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"))
    places = windows.select("window", F.posexplode("shingles").alias("offset", "shingle"))
    # A shingle that no document uses rules its window out, so inner joins are enough.
    rarest = (places.join(rarity, "shingle", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", "offset")).alias("r"))
              .filter("r.uses > 0"))
    wanted = (rarest.select("window", "r.shingle", "r.offset")
              .join(windows.select("window", "words"), "window"))
    begin = F.col("lead") - F.col("offset")
    stretch = F.slice(F.split("around", " "), F.greatest(begin, F.lit(0)).cast("int") + 1, F.size("words"))
    matched = (found.join(wanted, "shingle").filter((begin >= 0) & (stretch == F.col("words")))
               .select("row", "window", (F.col("at") - F.col("offset")).alias("start"),
                       (F.col("at") - F.col("offset") + F.size("words")).alias("end")))

    spans = matched.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    n_hit = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n"),
                              F.greatest(a["upto"], s["end"]).alias("upto")), lambda a: a["n"])
    names = (matched.select("row", "window").distinct()
             .join(windows.select("window", F.explode("items").alias("item")), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (scanned.select("row", "doc_id", "n_words")
            .join(spans.select("row", n_hit.alias("n_hit")), "row", "left")
            .join(names, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))
