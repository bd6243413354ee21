"""Exact Jaccard join of documents on their word shingles, with a count-vector R-tree.

Every shingle is hashed into one of 64 groups, and a document becomes the point of its
group counts. Two documents share at most the sum of the smaller counts of each group, so
boxes around points bound the overlap of all documents below them. An R-tree over the
points returns the documents that may be similar enough; their shingle sets are compared.

To spread the search, documents with equal sets become one first, and sets that agree in
one of many groups of minimum hashes meet in one task. The number of those groups follows
from the threshold: a pair at the threshold is missed with a probability below 1e-9.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.llm import ragged as R
from lakhwise.llm.bitset import BitSet
from lakhwise.llm.components import components
from lakhwise.llm.shared import written

GROUPS = 64
LEAF = 16
BAND_ROWS = 6
MISS = 1e-9
#: Shingles that one search task holds (8 bytes each), if no single text is longer.
TASK_SHINGLES = 1 << 20


def shingle_sets(slab: R.Slab, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; fewer words form one shingle."""
    words = R.runs(slab, R.NOT_SPACE)
    hashes = R.run_hashes(slab, words, fold_case=True)
    full = R.shingle_hashes(hashes, size)
    sets = []
    for a, b in zip(words.row[:-1].tolist(), words.row[1:].tolist()):
        own = np.sort(full[a:b - size + 1] if b - a >= size else R.shingle_hashes(hashes[a:b], b - a or 1))
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own)
    return sets


def set_key(own: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(R.mix(np.add.reduce(own, keepdims=True) ^ R.mix(np.bitwise_xor.reduce(own, keepdims=True))
                     + np.uint64(len(own)))[0].astype(np.int64))


class CountTree:
    """R-tree over count vectors; ``search`` returns every point that may be similar."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        order, todo = [], [np.argsort(sizes, kind="stable")]
        while todo:  # split at the median of the widest coordinate
            part = todo.pop()
            if len(part) <= LEAF:
                order.append(part)
                continue
            own = points[part]
            axis = int(np.argmax(own.max(0) - own.min(0)))
            part = part[np.argsort(own[:, axis], kind="stable")]
            half = LEAF * ((len(part) // 2 + LEAF - 1) // LEAF)
            todo += [part[half:], part[:half]]
        begin = np.cumsum([0, *map(len, order)])[:-1]
        self.order = np.concatenate(order) if order else np.zeros(0, np.int64)
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.levels = []  # from the leaves up: first child, end, largest counts, sizes
        most, low, high, n = self.points, self.sizes, self.sizes, len(self.points)
        while n and (not self.levels or n > 1):
            end = np.append(begin[1:], n)
            most, low, high = np.maximum.reduceat(most, begin), np.minimum.reduceat(low, begin), np.maximum.reduceat(high, begin)
            self.levels.append((begin, end, most, low, high))
            n, begin = len(begin), np.arange(0, len(begin), LEAF)

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        if not self.levels:
            return self.order
        at = np.arange(len(self.levels[-1][0]))
        for begin, end, most, low, high in reversed(self.levels):
            overlap = np.minimum(most[at], point).sum(1)
            at = at[_may_link(overlap, size, low[at], high[at], percent)]
            count = end[at] - begin[at]
            at = np.repeat(begin[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        overlap = np.minimum(self.points[at], point).sum(1)
        return self.order[at[_may_link(overlap, size, self.sizes[at], self.sizes[at], percent)]]


def _may_link(overlap, size, low, high, percent):
    """Whether ``overlap`` common shingles can suffice against sets of low..high shingles."""
    return ((100 + percent) * overlap >= percent * (size + np.maximum(low, (percent * size + 99) // 100))) & (
        100 * high >= percent * size) & (percent * low <= 100 * size)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` % Jaccard similarity."""
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int(np.count_nonzero(b[place] == a))
    return 100 * common >= percent * (len(a) + len(b) - common)


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough of the links between ``sets`` to connect all that are connected."""
    if not sets:
        return []
    points = np.stack([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for s in sets])
    tree = CountTree(points, np.array([len(s) for s in sets]))
    root, out = list(range(len(sets))), []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, own in enumerate(sets):
        for j in tree.search(points[i], len(own), percent).tolist():
            if j < i and find(i) != find(j) and linked(own, sets[j], percent):
                root[find(i)] = find(j)
                out.append((i, j))
    return out


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``n_shingles``, the set's key and its keys for meeting similar sets."""
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))
    draws = R.mix(np.arange(1, 2 * bands * BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    flips, factors = draws[0::2], draws[1::2] | np.uint64(1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in R.slabs(batch.column(1)):
                sets = shingle_sets(slab, size)
                count = np.array([len(s) for s in sets])
                some = np.flatnonzero(count)
                keys = np.zeros((len(some), bands), np.uint64)
                if len(some):
                    flat, start = np.concatenate(sets), (np.cumsum(count) - count)[some]
                    for k, (flip, factor) in enumerate(zip(flips, factors)):
                        low = np.minimum.reduceat((flat ^ flip) * factor, start)
                        keys[:, k // BAND_ROWS] = R.mix(keys[:, k // BAND_ROWS] * np.uint64(31) + low + np.uint64(k))
                offsets = np.concatenate([[0], np.cumsum(np.where(count, bands, 0))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(slab.first, len(slab)), pa.array(count.astype(np.int64)),
                     pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                     R.ragged(keys.ravel(), offsets)], ["doc_id", "n_shingles", "node", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, n_shingles long, node long, keys array<long>")


def _with_key_in(docs: DataFrame, wanted: BitSet) -> DataFrame:
    """The documents whose id may be wanted, so that no other text is shuffled."""
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0)).view(np.uint64)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(wanted.value.holds(keys))) for c in batch.columns[1:]], ["doc_id", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.xxhash64("doc_id").alias("key"), "doc_id", "text").mapInArrow(scan, f"doc_id {kind}, text string")


def _search(docs: DataFrame, near: DataFrame, carriers: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between sets that met, found in tasks of bounded size.

    A group of met sets too large for one task is cut into blocks, and each pair of its
    blocks forms a task, so that no link is lost.
    """
    members = written(near.join(carriers, "node"), "members")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    total, count = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.count(F.lit(1))).first()
    packs = total // TASK_SHINGLES + 1
    large = sizes.filter(F.col("weight") > TASK_SHINGLES).select(
        "root", F.ceil(F.col("weight") / (TASK_SHINGLES // 2)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    task = F.when(F.col("blocks").isNull(), F.array(F.pmod(F.xxhash64("root"), F.lit(packs)))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda i: F.xxhash64("root", F.least(i, block), F.greatest(i, block))))
    placed = members.join(large, "root", "left").select(F.col("carrier").alias("doc_id"), "node", task.alias("tasks"))
    wanted = BitSet.of(members.select(F.xxhash64("carrier").alias("key")), count)
    texts = _with_key_in(docs, wanted).join(placed, "doc_id").select(F.explode("tasks").alias("task"), "node", "text")

    def search(table: pa.Table) -> pa.Table:
        nodes = table.column("node").combine_chunks().to_pylist()
        text = table.column("text").combine_chunks()
        found = zip(nodes, (s for slab in R.slabs(text) for s in shingle_sets(slab, size)))
        # a row that only shares its id with the set's document is not that set
        sets = {k: s for k, s in found if len(s) and set_key(s) == k}
        names = list(sets)
        found = links_within(list(sets.values()), percent)
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.int64()),
                         "b": pa.array([names[j] for _, j in found], pa.int64())})

    return texts.groupBy("task").applyInArrow(search, "a long, b long")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z as a-z. Two documents link
    when their sets of distinct ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` %. Returns one row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id it is connected with.

    A text with fewer words is one shingle; one without words links with nothing. Repeated
    rows link with each other. A text whose
    rows all lack an id links only with its exact copies.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = written(_sketches(docs, size, percent), "sketches")
    sets = written(sketches.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("carrier"), F.count(F.lit(1)).alias("copies"),
        F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "sets")
    keys = sets.select("node", F.explode("keys").alias("key"))
    shared = (keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .filter("low != high").select("key", "low"))
    met = keys.join(shared, "key").select(F.col("node").alias("a"), F.col("low").alias("b"))
    links = _search(docs, components(met), sets.select("node", "carrier", "n_shingles"), size, percent)
    roots = components(links)
    joined = (sets.select("node", "carrier", "copies").join(roots, "node", "left")
              .filter("copies > 1 or root is not null").withColumn("root", F.coalesce("root", "node")))
    smallest = joined.groupBy("root").agg(F.min("carrier").alias("component_id"))
    named = joined.select("node", "root").join(smallest, "root").select("node", "component_id")
    return (sketches.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
