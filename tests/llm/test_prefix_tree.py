"""The tree of conversation prefixes against a plain one; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tributary.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, key string, depth string"


def brute_force(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    kids, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, ids in sorted(members.items(), key=lambda x: -len(x[0])):
        leaves[node] += not kids[node]
        saved[node] += (len(ids) - 1) * len(node[-1][1]) if node else 0
        if node:
            kids[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {node: ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node)) for node, ids in members.items()}
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), kids[node], leaves[node], saved[node],
             hashlib.sha256(ends[node].encode()).hexdigest()) for node, ids in members.items()}


@pytest.mark.parametrize("most", [1, 30, 100_000])
def test_equals_a_plain_tree(spark, most):
    pick = random.Random(3)
    talks = {k: [(pick.choice("ua"), pick.choice(["", "hi", "héllo", "10:u"])) for _ in range(pick.randrange(7))] for k in range(150)}
    long = [("u", f"step {k}") for k in range(60)]
    talks |= {1000 + k: long[:50 + k % 7] + [("a", str(k % 5))] for k in range(40)}  # much in common before they part
    talks |= {9000 + 3000 * k: long[:9] for k in range(30)}  # copies
    rows = [(c, None if t == 0 else t, None if r == "u" and c % 2 else r, x or None, "k", "d")
            for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    talks = {c: [("" if r == "u" and c % 2 else r, x) for r, x in turns] for c, turns in talks.items()}
    pick.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "u", "x", "k", "d")], TURNS)
    ids = spark.createDataFrame([(c,) for c in talks] + [(0,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree(frame, ids, most).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(talks)


def test_small_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_tree(none).count() == 0
    alone = prefix_tree(none, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(5, 0, None, 1, 0, 1, 0)]
    twice = spark.createDataFrame([(1, 0, "u", "hi", "", "")] * 2, TURNS)  # a repeated row is a turn of its own
    assert sorted(r["depth"] for r in prefix_tree(twice).collect()) == [0, 1, 2]
