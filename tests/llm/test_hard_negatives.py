import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlake.llm import hard_negatives
from searchlake.llm.hard_negatives import bit_planes, inner_products, mine_hard_negatives, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, share string, block int"


def vectors(n, dims, seed=0, wide=1.0):
    rng = random.Random(seed)
    centers = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rng.randrange(4)
        near = centers[label if rng.random() < 0.7 else rng.randrange(4)]
        rows.append((i, [float(np.float32(wide * (c + rng.gauss(0, 0.7)) / 4)) for c in near], label, "other", 1))
    return rows


def expected(rows, anchor, positives=5, negatives=10):
    held = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * x) for x in vector]
        held[vec_id] = min(held.get(vec_id, (label, whole)), (label, whole))
    out = []
    for a in filter(anchor, held):
        scored = sorted((-sum(x * y for x, y in zip(held[a][1], v)), i, label) for i, (label, v) in held.items())
        for ps, p, _ in [s for s in scored if s[2] == held[a][0] and s[1] != a][:positives]:
            found = [(n, -ns) for ns, n, label in scored if label != held[a][0] and -30 * ps <= -100 * ns <= -90 * ps]
            out += [(a, p, k, n, -ps, ns) for k, (n, ns) in enumerate(found[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [1, 255, 1 << 24])
def test_table_lookups_give_inner_products(most):
    rng = np.random.default_rng(most)
    a, b = (rng.integers(-most, most, (n, 24), endpoint=True) for n in (5, 3000))
    assert (inner_products(bit_planes(b), subset_sums(a)) == a @ b.T).all()


@pytest.mark.parametrize("dims, wide", [(12, 1.0), (64, 1.0), (9, 500.0)])
def test_equals_comparing_all(spark, monkeypatch, dims, wide):
    monkeypatch.setattr(hard_negatives, "ANCHORS_A_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "LEAST_SHARES", 3)
    rows = vectors(400, dims, dims, wide)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = expected(rows, lambda i: i % 10 == 0)
    assert want and sorted(map(tuple, found.collect())) == want


def test_odd_rows(spark):
    """Ties, repeated rows and ids, nulls, vectors of other lengths, and single rows of a label."""
    rows = vectors(60, 8, 1)
    rows += [(1000 + i, *rows[0][1:]) for i in range(30)] + rows[:9] + [(3, [0.5], 1, None, None)]
    rows += [(200, None, 1, None, None), (201, [None, 1.0], 1, None, None), (202, [math.nan], 1, None, None),
             (203, [math.inf], 1, None, None), (204, [0.1] * 8, None, None, None), (None, [0.1] * 8, 1, None, None),
             (205, [], 1, None, None), (206, [0.3] * 8, 9, None, None), (207, [0.2] * 13, 2, None, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True))
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: True)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(vectors(9, 8), SCHEMA), F.lit(False)).count() == 0
