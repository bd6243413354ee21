import hashlib
import random
import re

from lakhwise.llm.prefix_trie import prefix_trie

# The turns below are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, depth string, conv string"


def plain(conversations):
    """The trie by walking over every beginning of every conversation."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def below(p):
        leaves, saved = int(not children[p]), 0
        if p:
            saved = (len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1]))
        for q in children[p]:
            more = below(q)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = set()
    for p, held in members.items():
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(p))
        out.add((min(held), len(p), min(members[p[:-1]]) if p else None, len(held), len(children[p]), *below(p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def built(spark, conversations, extra=()):
    rows = [(c, i, r or None, t or None, "", "") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame([*rows, *extra], SCHEMA), ids).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


def test_equals_a_walk_over_all_beginnings(spark):
    draw = random.Random(5)
    conversations = {c: [("user", draw.choice(["a b", "c", "d  e\tf"])) for _ in range(draw.randrange(7))] for c in range(-3, 120)}
    conversations |= {c: [("system", "be kind"), ("user", f"question {c}")] for c in range(200, 260)}  # a common first turn
    assert built(spark, conversations) == plain(conversations)


def test_ladder_of_ever_longer_conversations(spark):
    # Every conversation goes one turn further than the one before: one long path.
    turns = [("user", f"step {i}") for i in range(60)]
    conversations = {c: turns[:c] for c in range(61)} | {100: [("", "")], 101: turns[:30] + [("user", "")]}
    assert built(spark, conversations) == plain(conversations)


def test_missing_values_repeated_rows_and_empty_tables(spark):
    conversations = {1: [("user", ""), ("user", "hi"), ("user", "hi")], 2: [], 3: [("", "x")]}
    rows = [(1, None, "user", None, "", ""), (1, 4, "user", "hi", "", ""), (1, 4, "user", "hi", "", ""),
            (3, None, None, "x", "", ""), (None, 1, "user", "lost", "", "")]
    ids = spark.createDataFrame([(2,), (None,), (1,)], "conv_id long")
    assert set(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect())) == plain(conversations)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
