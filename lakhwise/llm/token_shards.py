"""Token ids of whole texts in compressed shard files, one wavelet matrix each.

Texts are encoded in the order of their ids; every shard holds the ids of whole texts end
to end. A shard is one file that answers, without the texts: which token stands at a
position, how often a token occurs, and where.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakhwise.llm.ragged import slabs
from lakhwise.llm.shared import written
from lakhwise.llm.token_counts import pieces
from lakhwise.llm.wavelet import BitPlane, WaveletMatrix
from lakhwise.operators.running import running_totals

#: A shard ends with the text that brings it to so many tokens.
SHARD_TOKENS = 1 << 22
#: Words whose ids a task remembers, and characters that it encodes at a time.
REMEMBERED = 800_000
ENCODED_CHARS = 1 << 20
MAGIC = b"WVLT\x01"
_ID = np.dtype("<u4")

#: Text that can be cut into word parts here: ASCII, Latin letters and common punctuation,
#: which the vocabulary's normaliser only lower-cases.
_PLAIN = re.compile(r"[ \n\t\r!-~À-ÖØ-öø-ÿ‐-‧]*")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \n\t\ra-z0-9ß-öø-ÿ]+")
#: The split pattern of vocabularies that encode each part of a word by itself.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _tokenizer(content: str) -> Tokenizer:
    made = Tokenizer.from_str(content)
    made.no_truncation()
    made.no_padding()
    return made


class Encoder:
    """Ids of texts as the ``tokenizers`` library gives them, without added special tokens.

    Where the vocabulary drops white space and encodes every word part by itself, each word
    between white space and each of its parts is encoded once and remembered.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        self.library = _tokenizer(content)
        self.bits = max(1, (self.library.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        normal = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        suffix = spec["model"].get("end_of_word_suffix")
        self.by_word = (steps[0].get("pattern") == {"Regex": _SPLIT} and steps[0].get("invert") and bool(suffix)
                        and normal == ["NFC", "Replace", "Lowercase"] and not spec.get("post_processor")
                        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                                    for t in spec["added_tokens"]))
        if self.by_word:
            self.special = [t["content"] for t in spec["added_tokens"]]
            # Plain parts are lower-cased and cut already, so the normaliser and the split pattern would only take time.
            cut = {**spec["pre_tokenizer"], "pretokenizers": [{"type": "WhitespaceSplit"}, *steps[1:]]}
            self.parts = _tokenizer(json.dumps({**spec, "normalizer": None, "pre_tokenizer": cut, "added_tokens": []}))
            self.ends = np.zeros(1 << self.bits, bool)
            self.ends[[i for token, i in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, _ID).tobytes() for x in found]

    def part_ids(self, plain: list[str]) -> np.ndarray:
        """Ids of plain word parts, end to end."""
        return np.array(self.parts.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, _ID)

    def _plain(self, text: str) -> bool:
        return bool(_PLAIN.fullmatch(text)) and not any(s in text for s in self.special)

    def _cut(self, text: str, other: set[str]) -> list[str]:
        """Words that together have the text's ids. One with other characters goes to ``other``, too."""
        if self._plain(text):
            return text.lower().split()
        parts = []
        for word in text.replace("\n", " ").split(" "):
            if self._plain(word):
                parts += word.lower().split()
            else:
                word = "\n" + word  # a lower-cased word may look like a special token, but has no line break
                parts.append(word)
                other.add(word)
        return parts

    def _learn(self, plain: list[str], other: list[str]) -> None:
        self.known.update(zip(other, self._whole(other)))
        several = [(word, _PARTS.findall(word)) for word in plain if not word.isalpha()]
        parts = {p for _, cut in several for p in cut}.union(filter(str.isalpha, plain))
        new = [p for p in parts if p not in self.known]
        for i in range(0, len(new), 2048):
            some = new[i:i + 2048]
            ids = self.part_ids(some)
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(ends) != len(some):
                raise ValueError("the vocabulary does not end every word part with its suffix")
            raw = ids.tobytes()
            self.known.update(zip(some, [raw[a:b] for a, b in zip([0, *ends], ends)]))
        self.known.update([(word, b"".join([self.known[p] for p in cut])) for word, cut in several])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.frombuffer(x, _ID) for x in self._whole(texts)]
        out: list[list[bytes]] = [[] for _ in texts]
        cut: list[tuple[int, list[str]]] = []
        other: set[str] = set()

        def settle() -> None:
            new = {p for p in set().union(*(parts for _, parts in cut)) if p not in self.known}
            self._learn(list(new - other), list(new & other))
            for i, parts in cut:
                out[i].append(b"".join(map(self.known.__getitem__, parts)))
            cut.clear()
            other.clear()
            if len(self.known) > REMEMBERED:
                self.known.clear()

        held = 0
        for i, text in enumerate(texts):
            for piece in pieces(text):
                cut.append((i, self._cut(piece, other)))
                held += len(piece)
                if held >= ENCODED_CHARS:
                    settle()
                    held = 0
        settle()
        return [np.frombuffer(b"".join(x), _ID) for x in out]


class Shard:
    """Texts' ids (``ids``, None for a null), where each text begins and ends, and the tokens."""

    def __init__(self, ids: list[int | None], ends: np.ndarray, tokens: WaveletMatrix):
        self.ids, self.ends, self.tokens = ids, ends, tokens
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)

    def to_bytes(self) -> bytes:
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [pack(json.dumps(self.ids).encode()), pack(np.diff(self.ends, prepend=0).astype("<i8").tobytes()),
                 *(pack(p.packed.tobytes()) for p in self.tokens.planes)]
        head = struct.pack(f"<QI{len(parts)}Q", self.tokens.length, len(parts), *map(len, parts))
        return MAGIC + head + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        if not data.startswith(MAGIC):
            raise ValueError("not a token shard")
        at = len(MAGIC)
        length, count = struct.unpack_from("<QI", data, at)
        sizes = struct.unpack_from(f"<{count}Q", data, at + 12)
        unpack, parts, at = zstandard.ZstdDecompressor().decompress, [], at + 12 + 8 * count
        for size in sizes:
            parts.append(unpack(data[at:at + size]))
            at += size
        if at != len(data):
            raise ValueError("the shard's length does not match its content")
        planes = [BitPlane(np.frombuffer(p, np.uint8), length) for p in parts[2:]]
        return cls(json.loads(parts[0]), np.cumsum(np.frombuffer(parts[1], "<i8")), WaveletMatrix(planes, length))


@lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return Encoder(content)


def write_token_shards(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text, append ``end_id`` to it and write the tokens in ascending order of
    ``id_col`` (whole numbers, a null first) to shard files under ``folder``.

    Returns a row per shard: ``path``, ``n_docs``, ``n_tokens`` and ``start``, the tokens of all
    shards before it. A null or empty text has its end token alone; rows with the same id are
    all kept, side by side; an empty table has no shards. Beside the shard that it fills a task
    holds a few megabytes of text, or one longer text; a text longer than ``shard_tokens`` makes a longer shard.
    A task that runs again writes new files, and only those of finished tasks are returned.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        if end_id >> encoder.bits:
            raise ValueError(f"the vocabulary has no id {end_id}")
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        ids, held, size, turn = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"
            ends = np.cumsum([len(x) for x in held])
            tokens = WaveletMatrix.build(np.concatenate(held), encoder.bits)
            with files.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(Shard(ids, ends, tokens).to_bytes())
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{folder.rstrip('/')}/{name}"]), pa.array([ids[0]], pa.int64()), pa.array([turn], pa.int64()),
                 pa.array([len(ids)], pa.int64()), pa.array([size], pa.int64())],
                ["path", "first_id", "turn", "n_docs", "n_tokens"])

        for batch in batches:
            for slab in slabs(batch.column(1)):
                texts = [t or "" for t in batch.column(1).slice(slab.first, len(slab)).to_pylist()]
                for doc, tokens in zip(batch.column(0).slice(slab.first, len(slab)).to_pylist(), encoder.encode(texts)):
                    ids.append(doc)
                    held.append(np.append(tokens, np.array([end_id], _ID)))
                    size += len(held[-1])
                    if size >= shard_tokens:
                        yield shard()
                        ids, held, size, turn = [], [], 0, turn + 1
        if ids:
            yield shard()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shards = written(rows.repartitionByRange(_partitions(docs), "id").sortWithinPartitions("id")
                     .mapInArrow(scan, "path string, first_id long, turn long, n_docs long, n_tokens long"), "token-shards")
    totals = running_totals(shards.withColumn("start", F.col("n_tokens")), [], ["first_id", "turn"], ["start"])
    return totals.select("path", "n_docs", "n_tokens", (F.col("start") - F.col("n_tokens")).alias("start"))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _load(path: str) -> Shard:
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_stream(name, compression=None) as stream:
        return Shard.from_bytes(stream.read())


def read_token_shards(shards: DataFrame) -> DataFrame:
    """One row per text of the shards: ``doc_id``, ``start`` (tokens of all texts before it),
    ``n_tokens`` with the end token, and ``ids_crc32`` of its ids as little-endian 32-bit numbers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = _load(path)
                raw = memoryview(shard.tokens.numbers().astype(_ID).tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(shard.starts.tolist(), shard.ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.ids, pa.int64()), pa.array(shard.starts + start),
                     pa.array(shard.ends - shard.starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _dealt(shards.select("path", "start")).mapInArrow(scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_tokens(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """Every occurrence of the given token ids: ``token``, ``doc_id`` and ``position`` in the text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                shard = _load(path)
                for token in tokens:
                    at = shard.tokens.positions(token)
                    doc = np.searchsorted(shard.ends, at, "right")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), token)), pa.array([shard.ids[i] for i in doc], pa.int64()),
                         pa.array(at - shard.starts[doc])], ["token", "doc_id", "position"])

    return _dealt(shards.select("path")).mapInArrow(scan, "token long, doc_id long, position long")


def _dealt(shards: DataFrame) -> DataFrame:
    """A few shards to each task: as many tasks as shards, up to the session's shuffle partitions."""
    return shards.repartition(max(1, min(shards.count(), 8 * _partitions(shards))))
