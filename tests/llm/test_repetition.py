import collections
import random
import re

import pyarrow as pa

from lakhwise.llm import ragged
from lakhwise.llm.repetition import longest_repeats, repetition_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    seen = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    hit = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def texts():
    rng = random.Random(1)
    some = [" ".join(rng.choice("abcé") for _ in range(rng.randint(0, 300))) for _ in range(40)]
    loops = ["x y z a b c d e f\n" * 30, "word " * 5000, "one two\r\n\r\none two\r\n", "\x1c a \x85 b", "###|<>&%$*"]
    return some + loops + [None, "", " \n", " ".join(f"w{i}" for i in range(400))]


def test_equals_brute_force(documents):
    got = {r.doc_id: r for r in repetition_rules(documents(list(enumerate(texts())))).collect()}
    for i, text in enumerate(texts()):
        r, want = got[i], brute_force(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)
    assert got[len(got) - 1].kept


def test_loops_over_single_words_are_rejected(documents):
    # Made up for the test: every word is said a few times, then the next one.
    loop = " ".join(f"Word{i}." for i in range(30) for _ in range(7))
    prose = " ".join(f"w{i} of the w{i % 50}" for i in range(300))
    looped, plain = sorted(repetition_rules(documents([(1, loop), (2, prose)])).collect(), key=lambda r: r.doc_id)
    assert (looped.n_repeat_words, looped.base_failed, looped.kept) == (0, False, False)
    assert looped.n_repeat_chars == looped.word_chars and plain.kept and plain.n_repeat_chars == 0


def test_longest_repeat_of_every_word():
    rng = random.Random(2)
    for least in (1, 3, 8):
        text = [rng.choice("ab") for _ in range(60)]
        (slab,) = ragged.slabs(pa.array([" ".join(text), " ".join(text[:20])]))
        found = ragged.runs(slab, ragged.NOT_SPACE)
        got = longest_repeats(ragged.run_hashes(slab, found, False), found.row, least)
        for words, part in ((text, got[:60]), (text[:20], got[60:])):
            for i in range(len(words)):
                best = max((n for n in range(1, len(words) - i + 1)
                            if any(words[j:j + n] == words[i:i + n] for j in range(len(words) - n + 1) if j != i)), default=0)
                assert part[i] == (best if best >= least else 0)


def test_columns_and_empty_table(documents):
    from pyspark.sql import functions as F
    docs = documents([(1, "a b"), (1, "a b"), (None, None)]).withColumn("kept", F.lit("old"))
    got = repetition_rules(docs, keep_columns=True)
    assert got.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and got.columns.count("kept") == 1
    assert got.count() == 3 and repetition_rules(documents([])).count() == 0
