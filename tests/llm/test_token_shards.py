import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakhwise.llm.shared import shared_path
from lakhwise.llm.token_shards import Encoder, find_tokens, read_token_shards, write_token_shards
from lakhwise.llm.wavelet import WaveletMatrix

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENCODER = Encoder(open(PATH, encoding="utf-8").read())
LIBRARY = Tokenizer.from_file(PATH)


@given(st.lists(st.integers(0, 300), max_size=300), st.integers(0, 300))
@settings(max_examples=60, deadline=None)
def test_wavelet_matrix_answers_like_the_plain_list(numbers, wanted):
    matrix = WaveletMatrix.build(np.array(numbers, np.uint32), 9)
    assert matrix.numbers().tolist() == numbers
    assert matrix.access(np.arange(len(numbers))).tolist() == numbers
    assert matrix.positions(wanted).tolist() == [i for i, n in enumerate(numbers) if n == wanted]
    third = len(numbers) // 3
    assert matrix.count(wanted, third, 2 * third) == numbers[third:2 * third].count(wanted)
    assert matrix.count(1 << 9) == 0


@given(st.text(st.sampled_from("aAbé'sßÉİΣς \n\t ́.,<|>1²×’–漢字"), max_size=40) | st.text(max_size=30))
@settings(max_examples=300, deadline=None)
def test_encoder_gives_the_ids_of_the_library(text):
    assert ENCODER.encode([text])[0].tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_plain_word_parts_have_the_ids_of_the_library():
    parts = ["hello", "'s", "élan", "7", "<|", "...", "–", "overfitting", "'", "ß"]
    assert ENCODER.part_ids(parts).tolist() == [i for p in parts for i in LIBRARY.encode(p, add_special_tokens=False).ids]


def test_upper_case_letters_make_no_special_token():
    text = "<|endoftext|> <|ENDOFTEXT|> don't, DON'T!"
    for each in (text, text.upper(), text):
        assert ENCODER.encode([each])[0].tolist() == LIBRARY.encode(each, add_special_tokens=False).ids


def test_round_trip_through_shards(spark, documents):
    texts = {5: "It's a dog<|endoftext|>", 1: None, 9: "", 3: "the the cat " * 4000, 2: "x" * 50_000, -4: "The end."}
    docs = documents(list(texts.items())).withColumnRenamed("text", "body")
    shards = write_token_shards(docs, PATH, shared_path(spark, "shards"), 2, text_col="body", shard_tokens=1000)
    found = {r.doc_id: r for r in read_token_shards(shards).collect()}
    start = 0
    for doc in sorted(texts):
        ids = [*LIBRARY.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (found[doc].start, found[doc].n_tokens, found[doc].ids_crc32) == (start, len(ids), crc), doc
        start += len(ids)
    assert shards.count() > 2
    cat = LIBRARY.encode("cat", add_special_tokens=False).ids[0]
    rows = find_tokens(shards, [cat]).collect()
    assert sorted((r.doc_id, r.position) for r in rows) == [(3, 3 * i + 2) for i in range(4000)]


def test_repeated_ids_and_empty_tables(spark, documents):
    docs = documents([(7, "one"), (7, "one"), (None, "two three")])
    rows = read_token_shards(write_token_shards(docs, PATH, shared_path(spark, "shards"), 2)).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 3), (7, 3, 2), (7, 5, 2)]
    assert read_token_shards(write_token_shards(docs.limit(0), PATH, shared_path(spark, "shards"), 2)).count() == 0


def test_unknown_end_token_is_refused(spark, documents):
    with pytest.raises(Exception, match="no id"):
        write_token_shards(documents([(1, "a")]), PATH, shared_path(spark, "shards"), 1 << 20)
