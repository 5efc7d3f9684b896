"""Hard negatives against a search through all pairs, on vectors made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tributary.llm import hard_negatives as mining


def brute_force(rows, is_anchor, steps=256):
    usable = {}
    for i, label, vector in rows:
        if i is None or label is None or not vector or any(x is None or x != x or abs(x) == float("inf") for x in vector):
            continue
        row = (str(label), [float(x * steps // 1) for x in vector])
        usable[i] = min(row, usable.get(i, row))
    width = max((len(v) for _, v in usable.values()), default=0)
    usable = {i: (label, v + [0.0] * (width - len(v))) for i, (label, v) in usable.items()}
    out = set()
    for a, (label, v) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-int(sum(x * y for x, y in zip(v, w))), i, other) for i, (other, w) in usable.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            found = [(i, -n) for n, i, other in scored if other != label and 80 * -s <= 100 * -n <= 100 * -s]
            out |= {(a, p, k + 1, i, -s, n) for k, (i, n) in enumerate(found[:5])}
    return out


@pytest.mark.parametrize("spread, block, chunk", [(0.05, 7, 16), (1.0, 1024, 2048), (0.3, 3, 5)])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, spread, block, chunk):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "CHUNK", chunk)
    pick = random.Random(block)
    rows = [(i, i % 4, [round(pick.gauss(0.5 * (k == i % 4 // 2), spread), 3) for k in range(6)]) for i in range(240)]
    rows += [(1000, 1, [0.0] * 6), (1005, 9, [0.5] * 6), (1010, 2, rows[3][2]), (1015, 3, rows[3][2]), rows[5],
             (1020, None, [0.1] * 6), (1025, 1, None), (1030, 1, [None] * 6), (1035, 1, [float("nan")] * 6), (None, 1, [0.1] * 6),
             (1040, 1, [float("inf")] * 6), (1045, 1, []), (1050, 1, [0.5, 0.4]), (15, 2, rows[15][2])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, id string")
    vectors = mining.whole_vectors(frame, "vec_id", "embedding", "label")
    got = [tuple(r) for r in mining.hard_negatives(vectors, F.col("id") % 5 == 0).collect()]
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_without_vectors_or_anchors(spark):
    frame = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    vectors = mining.whole_vectors(frame, "vec_id", "embedding", "label")
    assert mining.hard_negatives(vectors, F.col("id") == 7).count() == 0
    assert mining.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert mining.hard_negatives(vectors, F.lit(True)).count() == 0


def test_large_scores_stay_exact(spark):
    big = float(2**30 + 1)
    frame = spark.createDataFrame([(1, 1, [big]), (2, 1, [big]), (3, 2, [big - 1]), (4, 2, [big])],
                                  "vec_id long, label int, embedding array<double>")
    vectors = mining.whole_vectors(frame, "vec_id", "embedding", "label", steps=1)
    got = {(r["negative_id"], r["negative_score"]) for r in mining.hard_negatives(vectors, F.col("id") == 1).collect()}
    assert got == {(3, 2**30 * (2**30 + 1)), (4, (2**30 + 1) ** 2)}
