import random
import re

from pyspark.sql import functions as F

from lakhwise.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(docs, items):
    out = {}
    for doc_id, text in docs:
        w, hit, names = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(10, len(v))
            windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
            for i in range(len(w) - n + 1) if n else ():
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= {str(item_id)} if item_id is not None else set()
        out[doc_id] = (len(w), len(hit), sorted(names))
    return out


def cases():
    rng = random.Random(3)
    vocab = ["the", "of", "Ärger", "x1", "and", "zu", "été"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(vocab) for _ in range(n))
    items = [(i, text(rng.randint(10, 30))) for i in range(12)]
    items += [(50, "short item here"), (51, "Solo"), (52, ""), (53, None), (0, text(15)), (None, text(12)), (54, items[3][1])]
    docs = []
    for i in range(120):
        t = text(rng.randint(0, 60))
        if i % 3 == 0:
            passage = words(rng.choice(items)[1])
            t += " -- " + ", ".join(passage[rng.randint(0, 3):]).upper() + " " + text(5)
        docs.append((i, t))
    return docs + [(900, None), (901, ""), (902, "SOLO"), (903, "a short, ITEM here."), (904, (items[0][1] + " ") * 50)], items


def test_equals_brute_force(spark, documents):
    docs, items = cases()
    got = benchmark_overlap(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = brute_force(docs, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert all(r.contaminated == (r.n_hit > 0) for r in got)
    assert 30 < sum(r.contaminated for r in got) < len(docs)


def test_empty_tables_and_repeated_rows(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(documents([(1, "a b"), (1, "a b")]), none).collect()] == [(1, 2, 0, [], False)] * 2
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_overlap(documents([]), items).count() == 0
    twice = benchmark_overlap(documents([(1, "a b"), (1, "a b")]).withColumn("window", F.lit(1)), items)
    assert [r.n_hit for r in twice.collect()] == [2, 2]
