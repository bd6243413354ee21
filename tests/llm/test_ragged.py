"""Memory and results of scanning texts in pieces."""

import tracemalloc

import numpy as np
import pyarrow as pa

from lakhwise.llm import ragged as R


def hashes(texts):
    return np.concatenate([R.run_hashes(s, R.runs(s, R.NOT_SPACE), False) for s in R.slabs(pa.array(texts))])


def test_hashing_words_takes_little_memory():
    texts = pa.array(["some words of a text " * 100] * 3000)
    hashes(["a first text, so that modules are loaded"])
    R._powers.cache_clear()
    tracemalloc.start()
    try:
        for slab in R.slabs(texts):
            R.run_hashes(slab, R.runs(slab, R.NOT_SPACE), False)
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 25e6
    assert most < 60e6


def test_a_word_has_one_hash_in_short_and_long_texts():
    long = "word " * 300_000
    short, many = hashes(["a word"]), hashes([long])
    assert len(many) == 300_000 and set(many.tolist()) == {short.tolist()[1]}
