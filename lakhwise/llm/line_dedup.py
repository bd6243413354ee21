"""Remove passages that occur elsewhere, by windows of up to three consecutive lines.

One shared line may be chance or a heading; three in a row are a copied passage, and so are
fewer lines of many words or a whole text of one or two lines. Every window is hashed, windows found more than once in the corpus keep their first occurrence,
and the lines that later occurrences cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.llm import ragged as R
from lakhwise.llm.shared import written

WINDOW_LINES = 3
#: Fewer lines form a window if they have more words than this.
LONG_WORDS = 50


def line_windows(docs: DataFrame, id_col: str, text_col: str, size: int = WINDOW_LINES) -> DataFrame:
    """Windows of consecutive lines that hold a word, as one array per text: ``size`` lines, or
    fewer that have more than ``LONG_WORDS`` words or are all the text has.

    ``from`` and ``to`` count all lines, blank ones included. A window is known by its
    64-bit hash together with its length in bytes.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col))
            for slab in R.slabs(text):
                lines, words = R.runs(slab, R.NOT_NEWLINE), R.runs(slab, R.NOT_SPACE)
                before = np.searchsorted(words.start, np.stack([lines.start, lines.end]))
                worded = np.flatnonzero(before[0] < before[1])
                breaks = np.concatenate([[0], np.cumsum(slab.data == R.NEWLINE)])
                owner, start = lines.owner[worded], lines.start[worded]
                number = breaks[start] - breaks[slab.begin[owner]]
                upto = np.concatenate([[0], np.cumsum((lines.end - lines.start)[worded])])
                n_words = np.concatenate([[0], np.cumsum((before[1] - before[0])[worded])])
                n_lines = np.bincount(owner, minlength=len(slab))
                hashes = R.run_hashes(slab, lines, False)[worded]
                found = []
                for n in range(1, size + 1):
                    key = R.shingle_hashes(hashes, n)
                    at = np.arange(len(key))
                    at = at[owner[at] == owner[at + n - 1]]
                    if n < size:
                        at = at[(n_words[at + n] - n_words[at] > LONG_WORDS) | (n_lines[owner[at]] == n)]
                    found.append((owner[at], key[at].view(np.int64), upto[at + n] - upto[at], number[at], number[at + n - 1]))
                text_of, key, n_bytes, first, last = map(np.concatenate, zip(*found))
                order = np.argsort(text_of, kind="stable")
                windows = pa.StructArray.from_arrays(
                    [pa.array(key[order]), pa.array(n_bytes[order].astype(np.int64)),
                     pa.array(first[order].astype(np.int32)), pa.array(last[order].astype(np.int32))],
                    ["hash", "bytes", "from", "to"])
                offsets = np.searchsorted(text_of[order], np.arange(len(slab) + 1)).astype(np.int32)
                part = batch.slice(slab.first, len(slab))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(offsets), windows)],
                    ["id", "version", "windows"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), text_col)
            .mapInArrow(scan, f"id {kind}, version long, windows array<struct<hash:long,bytes:long,from:int,to:int>>"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated passages removed from ``text_col``, and ``n_lines_removed``.

    The first occurrence is the one with the smallest id, then the earliest line; it stays
    whole, also where a repeat overlaps it. Blank lines inside a removed passage go with it.
    Null texts stay null. Rows with equal
    id and text count as one document, and a null id comes first. An existing column
    ``n_lines_removed`` is replaced.
    """
    windows = written(line_windows(docs, id_col, text_col, size).filter(F.size("windows") > 0), "line-windows")
    found = windows.select("id", "version", F.inline("windows"))
    place = F.struct("id", "version", "from", "to")
    repeated = (found.groupBy("hash", "bytes").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .filter(~F.col("first").eqNullSafe(F.col("last"))).drop("last"))
    later = found.join(repeated, ["hash", "bytes"]).filter(~place.eqNullSafe(F.col("first")))
    same_text = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    begin = F.when(same_text, F.greatest("from", F.col("first.to") + 1)).otherwise(F.col("from"))
    covered = (later.withColumn("from", begin).filter(F.col("from") <= F.col("to"))
               .groupBy("id", "version").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
               .withColumn("gone", F.array_distinct(F.flatten(F.transform(
                   "spans", lambda s: F.sequence(s["from"], s["to"]))))).drop("spans"))

    names = [c for c in docs.columns if c != "n_lines_removed"]
    left = docs.select(F.struct(*names).alias("doc"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_version"))
    joined = left.join(covered, left["own_id"].eqNullSafe(covered["id"]) & (left["own_version"] == covered["version"]), "left")
    lines = F.split(F.col("doc")[text_col], "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("doc")[text_col]).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    return joined.select(*[text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in names],
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_lines_removed"))
