"""Language identification with high-dimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram is the product of its letters'
vectors, each rotated by its place, so that "the" and "het" differ. A text is the sum of its
trigrams, a language the mean of its texts' directions, and a text speaks the language whose
prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.llm import ragged as R

DIMENSIONS = 1024
#: Texts a language's prototype is learned from, about; fewer where fewer are labelled.
TEXTS_PER_LANGUAGE = 2000
UNDETERMINED = "und"
_SLAB_BYTES = 1 << 19
_TRIGRAMS_AT_ONCE = 4096


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; 0 for anything else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The fixed random +1/-1 vector of each letter."""
    block = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = R.mix(R.mix(codes.astype(np.uint64))[:, None] + block * np.uint64(0x9E3779B97F4A7C15))
    return (2 * np.unpackbits(bits.view(np.uint8).reshape(len(codes), -1), axis=1).astype(np.int8) - 1).astype(np.int8)


def profiles(slab: R.Slab) -> np.ndarray:
    """One unit vector per text; zeros for a text without letters."""
    text = np.frombuffer(slab.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    code = _letters()[text]
    chars = np.concatenate([[0], np.cumsum((slab.data & 0xC0) != 0x80)])
    owner = np.repeat(np.arange(len(slab)), chars[slab.end + 1] - chars[slab.begin])
    code, owner = np.append(np.uint32(0), code), np.append(0, owner)
    stay = np.ones(len(code), bool)
    stay[1:] = (code[1:] != 0) | (code[:-1] != 0)
    code, owner = code[stay], owner[stay]
    codes, letter = np.unique(code, return_inverse=True)
    n = len(codes)
    middle = np.flatnonzero(code[1:-1] != 0) + 1
    gram = (letter[middle - 1] * n + letter[middle]) * n + letter[middle + 1]
    pair, times = np.unique(owner[middle] * n ** 3 + gram, return_counts=True)
    grams, column = np.unique(pair % n ** 3, return_inverse=True)
    row, out = pair // n ** 3, np.zeros((len(slab), DIMENSIONS), np.float32)
    vectors = letter_vectors(codes)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for low in range(0, len(grams), _TRIGRAMS_AT_ONCE):
        part = grams[low:low + _TRIGRAMS_AT_ONCE]
        bound = first[part // n ** 2] * second[part // n % n] * vectors[part % n]
        own = (column >= low) & (column < low + len(part))
        counts = np.zeros((len(slab), len(part)), np.float32)
        counts[row[own], column[own] - low] = times[own]
        out += counts @ bound.astype(np.float32)
    length = np.sqrt((out ** 2).sum(1, keepdims=True))
    return out / np.maximum(length, 1e-9)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Prototypes learned from labelled texts.

    Languages with more than ``texts_per_language`` texts give a random share of about that
    many, chosen by the text's hash. Rows without text or label are left out.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("text", F.lit(17)), F.lit(1 << 20)) / (1 << 20)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for slab in R.slabs(batch.column(1), _SLAB_BYTES):
                own, found = langs[slab.first:slab.first + len(slab)], profiles(slab)
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + found[own == lang].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "v"])

    rows = (labelled.filter(draw < share[F.col("lang")]).mapInArrow(scan, "lang string, v array<double>")
            .select("lang", F.posexplode("v")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("v")).collect())
    sums = {lang: np.array([x.v for x in v]) for lang, v in sorted(rows)}
    return {k: v / max(np.sqrt((v ** 2).sum()), 1e-9) for k, v in sums.items()}


def identify_language(docs: DataFrame, languages: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) for every whole text.

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no letter, and for
    all texts if no language was learned. Of equal cosines, the first language in
    alphabetical order wins.
    """
    names = np.array([*sorted(languages), UNDETERMINED], object)
    prototypes = np.array([languages[k] for k in sorted(languages)], np.float32).reshape(-1, DIMENSIONS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in R.slabs(batch.column(1), _SLAB_BYTES):
                found = profiles(slab)
                cosine = np.column_stack([found @ prototypes.T, np.full(len(slab), -2, np.float32)])
                best = np.where(found.any(1), cosine.argmax(1), len(prototypes))
                score = np.where(best < len(prototypes), cosine[np.arange(len(slab)), best], 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(slab.first, len(slab)), pa.array(names[best], pa.string()),
                     pa.array(np.clip(score, 0, 1).astype(np.float64))], ["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double"))
