"""Quality rules on repetition inside a text, from a suffix array over its words.

Texts that loop (templates, menus, failed generations) repeat long word sequences. A
suffix array puts equal continuations next to each other; the longest common prefix of
neighbours gives, for every word, the longest sequence starting there that occurs again
in the same text. The union of those spans and the longest of them decide. Loops over one
or a few words only repeat short sequences, so the union counts these, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakhwise.llm import ragged as R

SYMBOLS = b"#*$%&|<>"
#: Shortest repeated word sequence that counts for ``n_repeat_words``.
REPEAT_WORDS = 8
#: Shortest one that counts for ``n_repeat_chars``.
LOOP_WORDS = 4
MIN_WORDS = 20
MAX_REPEATED_PCT = 30
#: Largest share of a text's characters that repeated sequences may cover, in percent.
MAX_COVERED_CHARS_PCT = 35
#: Longest word sequence that may occur twice.
MAX_LONGEST_REPEAT = 200

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_repeat_chars", "longest_repeat")


def longest_repeats(words: np.ndarray, row: np.ndarray, least: int = REPEAT_WORDS) -> np.ndarray:
    """For each word, the length of the longest sequence that starts there and occurs
    elsewhere in the same text; 0 where it is shorter than ``least``.

    ``words`` are word hashes, ``row`` the texts' offsets. The suffix array is built by
    prefix doubling over all texts at once: after each step, suffixes with equal ranks
    share their first ``h`` words. Suffixes that are already unique drop out.
    """
    n, texts = len(words), len(row) - 1
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    owner = np.repeat(np.arange(texts), np.diff(row))
    at = np.arange(n) + owner  # each text ends with a mark of its own
    size = n + texts
    order = np.lexsort((words, owner))
    new = np.ones(n, bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    rank = np.arange(size, 2 * size)
    first = np.flatnonzero(new)
    rank[at[order]] = np.repeat(first, np.diff(np.append(first, n)))
    ranks, h = [rank], 1
    active = at[order][_tied(new)]
    while len(active):
        key, nxt = rank[active], rank[active + h]
        order = np.lexsort((nxt, key))
        active, key, nxt = active[order], key[order], nxt[order]
        group = np.ones(len(active), bool)
        group[1:] = key[1:] != key[:-1]
        new = group.copy()
        new[1:] |= nxt[1:] != nxt[:-1]
        index = np.arange(len(active))
        start_group = np.maximum.accumulate(np.where(group, index, 0))
        start_new = np.maximum.accumulate(np.where(new, index, 0))
        rank = rank.copy()
        rank[active] = key + start_new - start_group
        ranks.append(rank)
        active, h = active[_tied(new)], 2 * h
    suffixes = np.empty(n, np.int64)
    suffixes[rank[at]] = at
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    live = np.arange(n - 1)
    levels = len(ranks) - 1
    enough = min(levels, int(least).bit_length() - 1)
    if least > 1 << enough and levels == enough:
        return longest
    live = live[ranks[enough][left] == ranks[enough][right]]
    for k in range(levels, -1, -1):
        done = common[live]
        same = ranks[k][left[live] + done] == ranks[k][right[live] + done]
        common[live[same]] += 1 << k
    common[common < least] = 0
    best = np.zeros(size, np.int64)
    best[left] = common
    best[right] = np.maximum(best[right], common)
    return best[at]


def _tied(new: np.ndarray) -> np.ndarray:
    """Members of groups of two or more, given each sorted group's first entry."""
    last = np.append(new[1:], True)
    return ~(new & last)


def _covered(longest: np.ndarray) -> np.ndarray:
    """Which words lie in a sequence, given the length of the one that starts at each word."""
    index = np.arange(len(longest))
    return np.maximum.accumulate(index + longest) > index


def _profile(slab: R.Slab, repeat_words: int) -> list[np.ndarray]:
    words = R.runs(slab, R.NOT_SPACE)
    hashes = R.run_hashes(slab, words, fold_case=False)
    looped = longest_repeats(hashes, words.row, min(LOOP_WORDS, repeat_words))
    longest = np.where(looped >= repeat_words, looped, 0)
    covered, in_loops = _covered(longest), _covered(np.where(looped >= LOOP_WORDS, looped, 0))

    char = np.concatenate([[0], np.cumsum((slab.data & 0xC0) != 0x80)])
    chars = char[words.end] - char[words.start]
    symbols = np.concatenate([[0], np.cumsum(R.byte_table(SYMBOLS)[slab.data])])

    lines = R.runs(slab, R.NOT_NEWLINE)
    word_before = np.searchsorted(words.start, np.stack([lines.start, lines.end]))
    worded = word_before[0] < word_before[1]
    owner, line = lines.owner[worded], R.run_hashes(slab, lines, fold_case=False)[worded]
    order = np.lexsort((line, owner))
    again = np.zeros(len(line), np.int64)
    again[1:] = (line[order][1:] == line[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeats = np.bincount(owner[order], again, len(slab)).astype(np.int64)

    most = np.zeros(len(slab), np.int64)
    np.maximum.at(most, words.owner[longest > 0], longest[longest > 0])
    return [words.counts, R.per_row(chars, words.row), symbols[slab.end] - symbols[slab.begin], repeats,
            R.per_row(covered, words.row), R.per_row(chars * in_loops, words.row), most]


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     repeat_words: int = REPEAT_WORDS, keep_columns: bool = False, min_words: int = MIN_WORDS) -> DataFrame:
    """Judge every text by its repetition. One with fewer than ``min_words`` words fails.

    Words are runs of anything but ASCII white space. Adds to ``id_col`` (or to all
    columns, with ``keep_columns``): ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (in sequences of ``repeat_words`` or more words that occur again),
    ``n_repeat_chars`` (in such sequences of ``LOOP_WORDS`` or more), ``longest_repeat``,
    ``base_failed`` and ``kept``.

    A null or empty text has no words and fails unless ``min_words`` is 0; repeated rows are judged alike; an
    existing column with one of these names is replaced.
    """
    kept = [c for c in docs.columns if c not in [*FIGURES, "base_failed", "kept"]] if keep_columns else [id_col]
    source = docs.select(*dict.fromkeys([*kept, text_col]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col))
            for slab in R.slabs(text):
                part = batch.slice(slab.first, len(slab))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(part.schema.get_field_index(c)) for c in kept),
                     *(pa.array(x, pa.int64()) for x in _profile(slab, repeat_words))], [*kept, *FIGURES])

    schema = StructType([*source.select(*kept).schema, *(StructField(n, LongType()) for n in FIGURES)])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    fits = ((100 * F.col("n_repeat_chars") <= MAX_COVERED_CHARS_PCT * F.col("word_chars"))
            & (F.col("longest_repeat") <= MAX_LONGEST_REPEAT))
    return (source.mapInArrow(scan, schema)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & fits))
