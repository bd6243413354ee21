"""The trie of conversation beginnings: what conversations share, and what sharing saves.

A node is a distinct sequence of first turns. Figures of whole subtrees are rolled up over a
centroid decomposition of the edges from nodes to their parents. A component is a subtree;
its centroid is the deepest node whose number of conversations has as many binary digits as
that of the component's top. Cutting out the path from centroid to top leaves components with
fewer digits. Their totals are aggregated from the smallest components upwards, in at most as
many steps as the number of conversations has digits, however deep the trie is, and then
added along the paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakhwise.llm.shared import written
from lakhwise.operators.running import running_totals

WORDS = r"[^\x20\x09-\x0D]+"
#: A beginning's key, and that of the beginning without its last turn.
KEY, PARENT = ["k1", "k2", "k3"], ["p1", "p2", "p3"]
_VALUES = ["n_leaves", "saved_tokens"]


def _whole(number: int | None) -> Column:
    return F.lit(number).cast("long")


def _digits(n: str) -> Column:
    return F.length(F.bin(n))


def _beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """A row per conversation ``conv`` and beginning, the empty one included: its key, its parent's,
    ``depth``, and the ``words`` of its last turn.

    A key is three sums of 40-bit hashes of each turn with its place, 120 bits in all.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.select("conv", "turn", F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit("again"), *said).alias("h2"),
                        F.regexp_count(said[1], F.lit(WORDS)).cast("long").alias("words"), _whole(1).alias("depth"))
    placed = running_totals(rows, ["conv"], ["turn", "h1", "h2"], ["depth"])
    terms = [F.shiftright(F.xxhash64(F.lit(i), "depth", "h1", "h2"), 24) for i in range(3)]
    summed = running_totals(placed.select("conv", "depth", "words", *[t.alias(k) for k, t in zip(KEY, terms)],
                                          *[t.alias(p) for p, t in zip(PARENT, terms)]), ["conv"], ["depth"], KEY)
    full = summed.select("conv", *KEY, *[(F.col(k) - F.col(p)).alias(p) for k, p in zip(KEY, PARENT)], "depth", "words")
    return full.unionByName(ids.select("conv", *[_whole(0).alias(c) for c in [*KEY, "depth", "words"]],
                                       *[_whole(None).alias(p) for p in PARENT]))


def _nodes(begun: DataFrame) -> DataFrame:
    """The trie's nodes with their own figures. ``conv_id`` and ``depth`` name a node."""
    once = [F.max(c).alias(c) for c in [*PARENT, "depth", "words"]]
    nodes = written(begun.groupBy(*KEY).agg(F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *once), "nodes")
    children = nodes.groupBy(*[F.col(p).alias(k) for k, p in zip(KEY, PARENT)]).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(*[F.col(k).alias(p) for k, p in zip(KEY, PARENT)], F.col("conv_id").alias("parent_conv_id"),
                           F.col("n_convs").alias("parent_n"))
    return written(nodes.join(children, KEY, "left").join(parents, PARENT, "left").select(
        *KEY, "conv_id", "depth", "parent_conv_id", "parent_n", "n_convs",
        F.coalesce("n_children", _whole(0)).alias("n_children"), F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie")


def _paths(nodes: DataFrame) -> DataFrame:
    """Runs of nodes with the same conversations (``conv_id``, ``n_convs``), the run above each
    (``up_conv``, ``up_n``), and the topmost run of its path (``top_conv``, ``top_n``)."""
    # Only the first node of a run has a parent with more conversations.
    above = F.max("parent_n") > F.col("n_convs")
    runs = written(nodes.groupBy("conv_id", "n_convs").agg(
        F.max("depth").alias("bottom"), *[F.sum(v).alias(v) for v in _VALUES],
        F.when(above, F.min("parent_conv_id")).alias("up_conv"), F.when(above, F.max("parent_n")).alias("up_n")), "runs")
    # Every run on a path but the first points upwards; each turn doubles how far.
    links = runs.filter(_digits("n_convs") == _digits("up_n")).select(
        "conv_id", "n_convs", F.col("up_conv").alias("top_conv"), F.col("up_n").alias("top_n"), F.lit(True).alias("moved"))
    while True:
        links = written(links, "links")
        if links.filter("moved").isEmpty():
            break
        further = links.select(F.col("conv_id").alias("top_conv"), F.col("n_convs").alias("top_n"),
                               F.col("top_conv").alias("far_conv"), F.col("top_n").alias("far_n"))
        links = links.join(further, ["top_conv", "top_n"], "left").select(
            "conv_id", "n_convs", F.coalesce("far_conv", "top_conv").alias("top_conv"),
            F.coalesce("far_n", "top_n").alias("top_n"), F.col("far_n").isNotNull().alias("moved"))
    return written(runs.join(links.drop("moved"), ["conv_id", "n_convs"], "left").withColumns(
        {"top_conv": F.coalesce("top_conv", "conv_id"), "top_n": F.coalesce("top_n", "n_convs")}), "paths")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens`` summed over their subtrees."""
    paths, top = _paths(nodes), ["top_conv", "top_n"]
    onto = paths.select(F.col("conv_id").alias("up_conv"), F.col("n_convs").alias("up_n"), F.col("bottom").alias("depth"),
                        *[F.col(c).alias(f"onto_{c}") for c in top])
    # Where each component hangs: at the last node of a run, on the path with the given top.
    hangs = written(paths.filter("top_conv = conv_id and top_n = n_convs and up_n is not null")
                    .select(*top, "up_conv", "up_n").join(onto, ["up_conv", "up_n"]).drop("up_conv", "up_n"), "hangs")
    arrived = None
    for digits in sorted(r[0] for r in paths.select(_digits("top_n")).distinct().collect()):
        held = paths.filter(_digits("top_n") == digits).select(*top, *_VALUES)
        if arrived is not None:
            held = held.unionByName(arrived.filter(_digits("top_n") == digits).select(*top, *_VALUES))
        totals = held.groupBy(*top).agg(*[F.sum(v).alias(v) for v in _VALUES])
        # Summed up where they hang, as a node can have very many components below it.
        passed = written(totals.join(hangs, top).groupBy(*[F.col(f"onto_{c}").alias(c) for c in top], "depth")
                         .agg(*[F.sum(v).alias(v) for v in _VALUES]), "totals")
        arrived = passed if arrived is None else arrived.unionByName(passed)
    if arrived is None:
        return nodes
    placed = nodes.join(paths.select("conv_id", "n_convs", *top), ["conv_id", "n_convs"]).withColumn("is_node", F.lit(1))
    along = placed.unionByName(arrived.groupBy(*top, "depth").agg(*[F.sum(v).alias(v) for v in _VALUES])
                               .withColumn("is_node", F.lit(0)), allowMissingColumns=True)
    summed = running_totals(along.withColumn("height", -F.col("depth")), top, ["height", "is_node"], _VALUES)
    return summed.filter("is_node = 1")


def _ends(begun: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids of the conversations that end at each node.

    The ids stream through the hash, so a node where very many end needs no memory for them.
    """
    last = begun.groupBy("conv").agg(F.max(F.struct("depth", *KEY)).alias("last")).select("conv", *[f"last.{k}" for k in KEY])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, done = None, None, []

        def pack() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 4
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                              [*KEY, "ends_sha256"])

        for batch in batches:
            ids = batch.column(0).to_pylist()
            keys = np.column_stack([np.asarray(batch.column(i)) for i in (1, 2, 3)])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                text = ",".join(map(str, ids[a:b])).encode()
                if node == (here := tuple(keys[a].tolist())):
                    running.update(b"," + text)
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = here, hashlib.sha256(text)
            yield pack()
            done = []
        if node is not None:
            done = [(*node, running.hexdigest())]
            yield pack()

    return (last.repartition(*KEY).sortWithinPartitions(*KEY, "conv")
            .mapInArrow(scan, "k1 long, k2 long, k3 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node of the trie, the empty beginning included.

    ``conv_id``: smallest conversation that begins so; ``depth``: number of turns;
    ``parent_conv_id`` (null for the root); ``n_convs``: conversations that begin so;
    ``n_children``; over the node and all below it, ``n_leaves``, the nodes without children, and
    ``saved_tokens``, the words that need no second pass when a shared turn is processed once;
    ``ends_sha256``: digest of the sorted, comma-joined ids of the conversations that end here.

    Turns are ordered by ``turn_col``, a null first, equal ones by a hash of role and text. Repeated
    rows are repeated turns. A null role or text is empty. Rows without a conversation take no
    part. ``conversations`` may name further ones, without turns. No conversations, no nodes.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text")).filter("conv is not null")
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")).filter("conv is not null"))
    begun = written(_beginnings(rows, ids.distinct()), "beginnings")
    nodes = _nodes(begun)
    return _rolled_up(nodes).join(_ends(begun), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
