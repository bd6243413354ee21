from pyspark.sql import functions as F

from lakhwise.llm.line_dedup import dedup_lines


def brute_force(docs, size=3):
    """Reference for distinct ids: remove later occurrences of repeated line windows."""
    seen, places = {}, []
    for doc_id, text in sorted((d for d in docs if d[1] is not None)):
        lines = text.split("\n")
        worded = [i for i, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")]
        for n in range(1, size + 1):
            for k in range(len(worded) - n + 1):
                at = worded[k:k + n]
                if n == size or n == len(worded) or sum(len(lines[i].split()) for i in at) > 50:
                    places.append((tuple(lines[i] for i in at), doc_id, at[0], at[-1]))
    gone = {d: set() for d, _ in docs}
    for key, doc_id, a, b in places:
        first = seen.setdefault(key, (doc_id, a, b))
        if first != (doc_id, a, b):
            gone[doc_id] |= set(range(max(a, first[2] + 1) if first[0] == doc_id else a, b + 1))
    return {d: None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone[d]) for d, t in docs}


def test_equals_brute_force(documents):
    import random
    rng = random.Random(5)
    line = [f"line {c}" for c in "abcdefgh"] + ["", "  ", "é ü", "long " * 51, "half " * 26, "other " * 25]
    docs = [(i, "\n".join(rng.choice(line) for _ in range(rng.randint(0, 12)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "a\na\na\na\na\na"), (104, "a\r\nb\r\nc"), (105, "a\r\nb\r\nc")]
    got = {r.doc_id: r.text for r in dedup_lines(documents(docs)).collect()}
    assert got == brute_force(docs)


def test_first_stays_later_goes(documents):
    passage = "one\ntwo\nthree"
    docs = [(2, f"x\n{passage}\ny"), (1, passage), (3, "one\ntwo"), (4, f"{passage}")]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in dedup_lines(documents(docs)).collect()}
    assert got == {1: (passage, 0), 2: ("x\ny", 3), 3: ("one\ntwo", 0), 4: ("", 3)}


def test_long_lines_and_short_texts(documents):
    long, half = " ".join(f"w{i}" for i in range(51)), [" ".join(f"{c}{i}" for i in range(26)) for c in "ab"]
    docs = [(1, f"a\n{long}\nb"), (2, f"c\n{long}\nd"), (3, long), (4, "e\n" + "\n".join(half)), (5, "\n".join([*half, "f", half[0]])),
            (6, "one line"), (7, "one line"), (8, "x\none line\ny"), (9, "two\nlines"), (10, "two\n\nlines")]
    got = {r.doc_id: r.text for r in dedup_lines(documents(docs)).collect()}
    assert got == dict(docs) | {2: "c\nd", 3: "", 5: f"f\n{half[0]}", 7: "", 10: ""}


def test_odd_rows(spark, documents):
    rows = documents([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "q\nr\ns"), (None, None)])
    got = dedup_lines(rows.withColumn("n_lines_removed", F.lit("x")).withColumn("id", F.lit(7)))
    assert sorted(((r.doc_id, r.text, r.n_lines_removed) for r in got.collect()), key=str) == [
        (1, "a\nb\nc", 0), (1, "a\nb\nc", 0), (None, "q\nr\ns", 0), (None, None, 0)]
    assert dedup_lines(documents([])).count() == 0
