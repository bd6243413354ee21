"""The jobs over whole tables, against the libraries and plain definitions they stand for."""

import base64
import gzip
import hashlib
import io
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from lakhwise.llm import jobs, licenses, mixing, url_filter, warc
from lakhwise.llm.language_id import identify_language, learn_languages
from lakhwise.llm.token_counts import Vocabulary, pieces, token_counts


def test_token_counts_equal_the_library(spark, odd_dir):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = jobs.count_tokens(spark, odd_dir).collect()
    want = dict(zip(texts, library.encode_batch(list(texts.values()), add_special_tokens=False)))
    assert rows and all((r.n_tokens, r.n_bytes) == (len(want[r.doc_id].ids), len(texts[r.doc_id].encode())) for r in rows)


def test_token_counts_of_odd_texts(documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    rng = random.Random(8)
    texts = ["", "aaaaaaa", " <|endoftext|> x<|endoftext|>", "\n\n \t x  ", "=" * 3000, "日本語のテキスト", "á \U0001f600"]
    texts += ["".join(rng.choice("ab '\n1é!s") for _ in range(rng.randint(1, 80))) for _ in range(300)]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    got = {r.doc_id: r.n_tokens for r in token_counts(documents([*enumerate(texts), (-1, None)]), path).collect()}
    assert got == dict(enumerate(want)) | {-1: 0}
    long = " ".join(texts[7:]) * 3
    with open(path, "rb") as file:
        vocabulary = Vocabulary(file.read())
    parts = list(pieces(long, 100))
    assert "".join(parts) == long and len(parts) > 20
    assert sum(len(vocabulary.pattern.findall(p)) for p in parts) == len(vocabulary.pattern.findall(long))


def test_token_counts_of_text_without_spaces(documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    rng = random.Random(4)
    letters = lambda some, n: "".join(rng.choice(some) for _ in range(n))
    texts = [letters("abcdefghijklmnopqrstuvwxyz", 300_000), "a" * 100_001, "日本語のテキスト処理" * 3000, "x " + "the" * 999 + " y",
             letters("etaoin", 257), letters("ab", 2000) + " " + letters("ab", 3000), "é" * 500]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    got = {r.doc_id: r.n_tokens for r in token_counts(documents([*enumerate(texts)]), path).collect()}
    assert got == dict(enumerate(want))
    assert token_counts(documents([(1, "x")]).limit(0), path).count() == 0


def test_languages_of_held_out_documents(spark, small_dir):
    base = small_dir.replace("sf0.001", "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang", "text")
    rows = jobs.predict_languages(spark, base).join(truth, "doc_id").filter("held_out and lang is not null and text is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)


def test_language_of_odd_texts(documents):
    docs = documents([(1, None), (2, ""), (3, "123 !?"), (4, "É"), (5, "the cat and the hat")])
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}
    languages = learn_languages(docs.filter("doc_id > 3"))
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in identify_language(docs, languages).collect()}
    assert all(got[i] == ("und", False) for i in (1, 2, 3)) and got[5] == ("en", True)


def test_url_rules_and_parts(spark):
    rules = url_filter.parse_rules(jobs.URL_RULES)
    cases = [("https://A.Example.ORG/es/1", "a.example.org", "/es/1", "example.org/es/"), ("http://x.org", "x.org", "", None),
             ("http://x.org/a?b=//c", "x.org", "/a", "org/"), ("x.org/a", "", "", None), (None, "", "", None),
             ("http://notexample.org/es/", "notexample.org", "/es/", "org/"), ("http://x.com/fr/?q", "x.com", "/fr/", "com/fr/"),
             ("://h#/p", "h", "", None), ("", "", "", None), ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1")]
    urls = spark.createDataFrame([(u, "old") for u, *_ in cases], "url string, host string")
    got = url_filter.judge_urls(urls, rules, url_filter.train_url_filter(url_filter.with_host_and_path(urls).withColumn("blocked", F.lit(None).cast("boolean")))).collect()
    assert [(r.url, r.host, r.path, r.rule) for r in got] == cases
    assert {r.verdict for r in got} <= {"allow", "block"}
    ruled = {"example.org/es/": "block", "example.org/en/1": "block", "org/": "allow", "com/fr/": "allow"}
    assert {r.rule: r.verdict for r in got if r.rule} == ruled


def test_found_benchmark_items_have_the_digest_of_their_sorted_ids(spark, documents, tmp_path):
    words = lambda start: " ".join(f"w{i}" for i in range(start, start + 12))
    items = [(10, words(0)), (9, words(50)), (8, "only three words"), (7, words(90)), (None, words(0)), (6, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, f"x {words(0).upper()} y {words(50)}"), (2, "see only three words here"), (3, "nothing"), (4, None)]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.find_benchmark_text(spark, str(tmp_path)).collect()}
    assert got == {1: (26, 24, 2, digest("10,9"), True), 2: (5, 3, 1, digest("8"), True),
                   3: (1, 0, 0, digest(""), False), 4: (0, 0, 0, digest(""), False)}


def test_url_trees_learn_from_labels(spark):
    # Invented URLs: blocked ones have long digit-rich paths.
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    rows = [(f"http://{word(6)}.net/" + (word(4) if i % 2 else str(rng.randint(10**9, 10**10)) + "/x?a=1&b=2"), i % 2 == 0) for i in range(1200)]
    urls = url_filter.with_host_and_path(spark.createDataFrame(rows, "url string, blocked boolean"))
    learn, test = urls.filter(F.crc32(F.encode("url", "UTF-8")) % 4 != 0), urls.filter(F.crc32(F.encode("url", "UTF-8")) % 4 == 0)
    got = url_filter.judge_urls(test, [], url_filter.train_url_filter(learn)).collect()
    assert sum((r.verdict == "block") == r.blocked for r in got) > 0.95 * len(got) > 100


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 200
    rows = [(5, "http://a/\n1", big), (3, None, big), (9, "http://b", "x"), (8, "http://c", "x"), (7, "http://d", None), (2, "http://e", "\r\n\r\n" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}/w", max_bytes=400)
    got = {r.page_id: r for r in warc.read_archives(archives, with_payload=True).collect()}
    assert len(got) == 6 and all(r.digest_ok for r in got.values())
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[page].payload is None if page == 5 else bytes(got[page].payload) == data
    assert (got[5].record_type, got[5].refers_to, got[3].record_type, got[3].refers_to) == ("revisit", 3, "response", None)
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{tmp_path}/e")).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    # Made-up records in the forms that crawlers write: lower-case names, folded fields, base-32 SHA-1.
    body = b"<html>hello</html>"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n"
    ids = [f"<urn:uuid:{n}>" for n in ("1f0", "2f0", "3f0", "4f0", "5f0")]

    def record(kind: str, record_id: str, block: bytes, more: str = "") -> bytes:
        return gzip.compress(f"WARC/1.0\r\nwarc-type:{kind}\r\nWARC-Record-ID: {record_id}\r\n{more}content-length: {len(block)}\r\n\r\n".encode()
                             + block + b"\r\n\r\n")

    page = "Content-Type: application/http;\r\n msgtype=response\r\nWARC-Target-URI: http://a/\r\n"
    (tmp_path / "other.warc.gz").write_bytes(
        record("warcinfo", ids[0], b"software: x\r\n") + record("response", ids[1], http + body, f"{page}WARC-Payload-Digest: sha1:{sha1}\r\n")
        + record("revisit", ids[2], http, f"{page}WARC-Payload-Digest: sha1:{sha1}\r\nWARC-Refers-To: {ids[1]}\r\n")
        + record("response", ids[3], http + b"changed", f"{page}WARC-Payload-Digest: sha1:{sha1}\r\n")
        + record("response", ids[4], b"a 1.2.3.4", "Content-Type: text/dns\r\n"))
    paths = spark.createDataFrame([(f"file://{tmp_path}/other.warc.gz",)], "path string")
    got = [(r.record_id, r.record_type, r.refers_to_record, r.digest_ok, r.payload and bytes(r.payload), r.payload_bytes, r.page_id)
           for r in warc.read_archives(paths, with_payload=True).collect()]
    assert got == [(ids[1], "response", None, True, body, len(body), None), (ids[2], "revisit", ids[1], True, None, None, None),
                   (ids[3], "response", None, False, b"changed", 7, None), (ids[4], "response", None, None, b"a 1.2.3.4", 9, None)]


def test_damaged_archives_are_noticed():
    record = warc.record_bytes({"WARC-Type": "response"}, b"block")
    assert [r.block for r in warc.read_records(io.BytesIO(record * 3))] == [b"block"] * 3
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(record[:-9])))


def test_license_notices(documents):
    text = "some words here. "
    docs = [(1, text + "Licensed under the Apache License, Version 2.0.\n" + text * 60 + "Released under the MIT license"),
            (2, "This work is licensed under the GNU General Public License, version 2."), (3, None), (4, ""),
            (5, "He lost his driving licence; a licensed plumber came."), (6, text + licenses.TEMPLATES[1].text.replace("merge", "mix") + " " + text),
            (7, "Licensed under the Apache License, Version 1.1."),
            (8, "This general work is there. " * 9 + "Released under the MIT License.")]
    rows = licenses.scan_licenses(documents(docs)).collect()
    assert sorted((r.doc_id, r.license_id) for r in rows) == [(1, "Apache-2.0"), (1, "MIT"), (2, "GPL-2.0"), (6, "MIT"), (8, "MIT")]
    assert [r.differences for r in rows if r.doc_id == 6] == [["merge -> mix"]]


def test_short_license_notices_in_usual_forms(documents):
    notices = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under the MIT License": "MIT", "released under CC BY-SA 3.0": "CC-BY-SA-3.0",
               "It is distributed under the terms of the GNU GPL v3.": "GPL-3.0", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
               "Available under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
               "License: BSD-3-Clause": "BSD-3-Clause", "Released under the Apache License, Version 2.0": "Apache-2.0",
               "Published under new rules, available with the MIT.": None, "Licensed under CC BY-NC 9.0.": None}
    text = "some other words here. "
    docs = [(i, text * (i * 5) + notice + "\n" + text * 9) for i, notice in enumerate(notices)]
    got = {r.doc_id: r.license_id for r in licenses.scan_licenses(documents(docs)).collect()}
    assert got == {i: name for i, name in enumerate(notices.values()) if name}


def test_short_license_notices_equal_a_search_for_every_name(documents):
    rng = random.Random(3)
    names = licenses.short_names()
    openings = ["Licensed under the", "License:", "Released under", "It is available under the terms of the", "We like the", "licensed with"]
    texts = [f"Some words. {rng.choice(openings)} {written}. Other words follow." for _, written in names.values()]
    texts += ["Wir haben eine License mit Support gekauft.", "License: MIT", "Licensed under CC BY.", "licence"]

    def search(text: str) -> set[str]:
        """The longest name right after an opening, trying each name at each place."""
        words = re.findall(r"[^\W_]+", text)
        low, found = [w.lower() for w in words], []
        for opening in map(str.split, licenses.OPENINGS):
            for i in range(len(words)):
                j = i + len(opening)
                if low[i:j] == opening:
                    while j < len(low) and low[j] in licenses.FILLERS:
                        j += 1
                    found += [(len(n.split()), license_id) for n, (license_id, usual) in names.items()
                              if low[j:j + len(n.split())] == n.split() and (" " in n or words[j] == usual)]
        return {max(found)[1]} if found else set()

    got = {i: set() for i in range(len(texts))}
    for r in licenses.scan_licenses(documents([*enumerate(texts)])).collect():
        got[r.doc_id].add(r.license_id)
    assert got == {i: search(t) for i, t in enumerate(texts)} and sum(map(bool, got.values())) > 300
    assert licenses.scan_licenses(documents([(1, "x")]).limit(0)).count() == 0


def test_shortages_go_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "y"): 1000}
    weights = [{"a": .5, "b": .5}, {"x": .5, "y": .5}]
    got = mixing.leaf_budgets(supply, weights, 400, max_epochs=1)
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", "y"): 100}
    short = mixing.leaf_budgets(supply | {("a", "y"): 40}, weights, 400, max_epochs=1)
    assert short == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 175, ("b", "y"): 175}


def test_leaves_without_weight_are_no_room():
    supply = {("web", "en"): 100, ("web", "other"): 900, ("edited", "en"): 1000}
    got = mixing.leaf_budgets(supply, [{"web": .6, "edited": .4}, {"en": 1}], 1000, max_epochs=1)
    assert got == {("web", "en"): 100, ("web", "other"): 0, ("edited", "en"): 900}


def test_mix_meets_its_budgets(spark):
    rows = [(i, "ab"[i % 10 == 0], 1 + i % 7) for i in range(3000)] + [(5000, None, 3), (5001, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long").withColumn("epoch", F.lit("x"))
    got = mixing.mix_sources(docs, {"source": {"a": 1, "b": 1}}, budget=5000).collect()
    per = {s: sum(r.n_tokens or 0 for r in got if r.source == s) for s in "ab"}
    assert all(2500 - 7 <= n <= 2500 for n in per.values()) and {r.source for r in got} == {"a", "b"}
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    first = {r.doc_id for r in got if r.source == "b" and r.epoch == 1}
    assert first == set(range(0, 3000, 10))
    assert mixing.mix_sources(docs.limit(0), {"source": {"a": 1}}).count() == 0


def test_missing_and_unlisted_languages_are_drawn(documents):
    lang = F.when(F.col("doc_id") % 10 == 0, None).when(F.col("doc_id") % 10 == 1, "it").otherwise("en")
    docs = documents([(i, "some words") for i in range(400)]).withColumn("lang", lang)
    assert {r.lang for r in jobs.mix_documents(docs).collect()} == {None, "it", "en"}


def test_every_job_on_tables_with_odd_rows(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    for job in (jobs.predict_languages, jobs.find_benchmark_text, jobs.remove_repeated_lines, jobs.judge_repetition, jobs.group_similar_documents):
        assert job(spark, odd_dir).count() == n
    assert jobs.filter_urls(spark, odd_dir).count() == jobs.archive_pages(spark, odd_dir).count() == pages
    assert jobs.find_licenses(spark, odd_dir).count() > 0 and jobs.mix_training_sources(spark, odd_dir).count() > 0


def test_pipeline(spark, odd_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns == [*docs.columns, "epoch"] and 0 < result.select("doc_id").distinct().count() < docs.count()
