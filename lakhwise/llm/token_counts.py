"""Token counts of whole texts under a byte-level BPE vocabulary.

A text's pre-tokens are merged in batches: their symbols lie end to end in one array, and
each round merges, in every pre-token at once, the pair with the lowest rank. What is left
when no pair can merge is counted. Counts of frequent pre-tokens are remembered. In very long
pre-tokens (text without spaces) a round only touches the merged places and their neighbours.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.llm import ragged as R

#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens whose counts a task remembers, and characters that it splits at a time.
REMEMBERED = 500_000
PIECE_CHARS = 1 << 20
#: Pre-tokens of more bytes keep their pairs' ranks between rounds.
LONG_BYTES = 256
_NEVER = np.iinfo(np.int64).max


class Vocabulary:
    """Ranks of the pairs that merge, in a hash table that whole arrays look up at once."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        split = spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer") or split.get("add_prefix_space"):
            raise ValueError("only byte-level BPE vocabularies without normaliser or added space are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in neighbouring text are not supported")
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.pattern = regex.compile(PATTERN)
        ids = model["vocab"]
        self.size = len(ids) + 1
        # Bytes stand in the file as printable characters: themselves, or 256 and up in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        self.byte_ids = np.array([ids[shown[b]] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.results = np.array([ids[a + b] for a, b in merges], np.int64)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        self.bits = max(4, int(16 * len(keys)).bit_length())
        self.keys = np.full((1 << self.bits) + 1, -1, np.int64)
        self.ranks = np.full(len(self.keys), _NEVER, np.int64)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):  # a taken slot passes the key on to the next one
            free = self.keys[slot] == -1
            _, one = np.unique(np.where(free, slot, -1 - np.arange(len(slot))), return_index=True)
            one = one[free[one]]
            self.keys[slot[one]], self.ranks[slot[one]] = keys[left[one]], left[one]
            rest = np.ones(len(left), bool)
            rest[one] = False
            left, slot = left[rest], (slot[rest] + 1) % (1 << self.bits)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        slot = self._slot(keys)
        found = self.keys[slot]
        ranks = np.where(found == keys, self.ranks[slot], _NEVER)
        again = np.flatnonzero((found != keys) & (found != -1))
        while len(again):
            slot[again] = (slot[again] + 1) % (1 << self.bits)
            found = self.keys[slot[again]]
            hit = found == keys[again]
            ranks[again[hit]] = self.ranks[slot[again[hit]]]
            again = again[~hit & (found != -1)]
        return ranks

    def merged_lengths(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols that each pre-token ends up with."""
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        out = lengths.copy()
        symbols = self.byte_ids[np.frombuffer(b"".join(tokens), np.uint8)]
        live = np.arange(len(tokens))
        while len(live):
            start = np.cumsum(lengths) - lengths
            ranks = np.full(len(symbols), _NEVER)
            ranks[:-1] = self.pair_ranks(symbols[:-1], symbols[1:])
            ranks[start + lengths - 1] = _NEVER  # the last symbol has no right neighbour
            lowest = np.minimum.reduceat(ranks, start)
            merge = (ranks == np.repeat(lowest, lengths)) & (ranks != _NEVER)
            at = np.flatnonzero(merge)
            # Of touching equal pairs (as in "aaaa"), every second one merges, from the left.
            fresh = np.ones(len(at), bool)
            fresh[1:] = at[1:] != at[:-1] + 1
            at = at[_every_second(fresh)]
            symbols[at] = self.results[ranks[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            counts = np.add.reduceat(stay, start, dtype=np.int64)
            out[live] = counts
            going = (lowest != _NEVER) & (counts > 1)
            symbols = symbols[stay & np.repeat(going, lengths)]
            live, lengths = live[going], counts[going]
        return out

    def merged_lengths_of_long(self, tokens: list[bytes]) -> np.ndarray:
        """The same for long pre-tokens. All places of the lowest rank merge together; then only
        the pairs that a merge changed are looked up again, so no round reads a whole pre-token."""
        border = np.array([self.size - 1])  # an id that merges with nothing
        symbols = np.concatenate([border, *(part for t in tokens for part in (self.byte_ids[np.frombuffer(t, np.uint8)], border))])
        left, right = np.arange(-1, len(symbols) - 1), np.arange(1, len(symbols) + 1)
        ranks, stay = np.full(len(symbols), _NEVER), np.ones(len(symbols), np.int64)
        waiting: dict[int, list[np.ndarray]] = {}
        lowest: list[int] = []

        def look_up(at: np.ndarray) -> None:
            ranks[at] = found = self.pair_ranks(symbols[at], symbols[right[at]])
            at, found = at[found != _NEVER], found[found != _NEVER]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            begin = np.flatnonzero(np.diff(found, prepend=-1)).tolist()
            for rank, a, b in zip(found[begin].tolist(), begin, [*begin[1:], len(at)]):
                if rank not in waiting:
                    waiting[rank] = []
                    heapq.heappush(lowest, rank)
                waiting[rank].append(at[a:b])

        look_up(np.arange(len(symbols) - 1))
        while lowest:
            rank = heapq.heappop(lowest)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[ranks[at] == rank]
            if not len(at):
                continue
            at = at[_every_second(np.append(True, right[at[:-1]] != at[1:]))]
            gone = right[at]
            symbols[at] = self.results[rank]
            ranks[gone], stay[gone] = _NEVER, 0
            right[at] = right[gone]
            left[right[at]] = at
            look_up(np.concatenate([left[at], at]))
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return np.add.reduceat(stay, np.cumsum(lengths + 1) - lengths) - 1

    def token_lengths(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols that each pre-token ends up with, whatever its length."""
        long = np.fromiter((len(t) > LONG_BYTES for t in tokens), bool, len(tokens))
        out = np.empty(len(tokens), np.int64)
        out[~long] = self.merged_lengths([t for t in tokens if len(t) <= LONG_BYTES])
        if long.any():
            out[long] = self.merged_lengths_of_long([t for t in tokens if len(t) > LONG_BYTES])
        return out

    def count(self, texts: list[str], known: dict[str, int]) -> list[int]:
        """Tokens of each text; ``known`` remembers pre-tokens between calls."""
        totals = [0] * len(texts)
        batch: list[tuple[int, list[str]]] = []

        def settle() -> None:
            new = list({t for _, tokens in batch for t in tokens if t not in known})
            known.update(zip(new, self.token_lengths([t.encode() for t in new]).tolist()))
            for i, tokens in batch:
                totals[i] += sum(map(known.__getitem__, tokens))
            batch.clear()
            if len(known) > REMEMBERED:
                known.clear()

        held = 0
        for i, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                totals[i] += len(parts) - 1
            for piece in chain.from_iterable(map(pieces, parts)):
                batch.append((i, self.pattern.findall(piece)))
                held += len(piece)
                if held >= PIECE_CHARS:
                    settle()
                    held = 0
        settle()
        return totals


def _every_second(fresh: np.ndarray) -> np.ndarray:
    """The first, third, fifth ... entry of each series; ``fresh`` marks where one starts."""
    index = np.arange(len(fresh))
    return (index - np.maximum.accumulate(np.where(fresh, index, 0))) % 2 == 0


def pieces(text: str, most: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text before single spaces between words, where no pre-token spans."""
    begin = 0
    while len(text) - begin > most and (cut := _GAP.search(text, begin + most)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:] if begin else text


_GAP = regex.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> tuple[Vocabulary, dict[str, int]]:
    return Vocabulary(content), {}


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every text.

    ``vocabulary_path`` names a ``tokenizer.json`` on the machine that plans the job; its
    content travels with the tasks. The strings of special tokens count as those tokens. A
    null or empty text has 0 tokens; repeated rows are counted alike; no rows give none. Texts of
    megabytes are counted in pieces cut at spaces.
    """
    with open(vocabulary_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = _vocabulary(content.value)
        for batch in batches:
            for slab in R.slabs(batch.column(1)):
                texts = batch.column(1).slice(slab.first, len(slab)).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(slab.first, len(slab)), pa.array(slab.end - slab.begin),
                     pa.array(vocabulary.count([t or "" for t in texts], known), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
