"""Hard negatives against scores of all pairs. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import hard_negatives as hn


def expected(rows, every, scale=256):
    kept = {i: (label, [math.floor(scale * x) for x in v]) for i, label, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = set()
    for a in kept:
        if a % every:
            continue
        ranked = sorted((-score(a, b), b) for b in kept if b != a)
        for ps, p in [(-s, b) for s, b in ranked if kept[b][0] == kept[a][0]][:5]:
            fits = [(-s, b) for s, b in ranked if kept[b][0] != kept[a][0] and 50 * ps <= -100 * s <= 95 * ps][:3]
            out |= {(a, p, k, b, ps, s) for k, (s, b) in enumerate(fits, 1)}
    return out


def made_up_vectors(n, size, seed=2):
    r = np.random.default_rng(seed)
    x = r.normal(size=(n, size))
    x[n // 2 : n // 2 + n // 5] = x[0] + 0.2 * r.normal(size=(n // 5, size))  # many near copies
    x[-n // 10 :] = x[1]  # and equal ones
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return [(int(i), int(r.integers(4)), [float(np.float32(c)) for c in v]) for i, v in enumerate(x)]


@pytest.mark.parametrize("size,tile", [(64, 8192), (70, 100), (3, 64)])
def test_negatives_equal_those_of_all_pairs(spark, size, tile):
    rows = made_up_vectors(400, size)
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("id", F.lit("x"))
    got = hn.hard_negatives(df, F.col("vec_id") % 9 == 0, tile=tile).collect()
    want = expected(rows, 9)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_scores_lie_in_their_intervals():
    x = np.floor(256 * np.array([v for *_, v in made_up_vectors(500, 100)])).astype(np.int64)
    turn = hn.rotation(100)
    low, high = hn.score_intervals(x[:90], turn, *hn.encode(x, turn))
    exact = hn.inner_products(x[:90], x)
    assert (exact == x[:90] @ x.T).all() and ((low <= exact) & (exact <= high)).all()
    assert (high - low).max() < 2.1 * np.sqrt((x**2).sum(1).max()) ** 2


def test_odd_vectors(spark):
    kind = "vec_id long, label int, embedding array<float>"
    one = [1.0, 0.0]
    bad = [(None, 1, one), (10, None, one), (11, 1, None), (12, 1, [1.0, None]), (13, 1, [float("nan"), 0.0]), (14, 2, [float("inf"), 0.0])]
    rows = [(0, 1, one), (0, 1, one), (1, 1, [1.0]), (1, 2, one), (2, 2, [0.75, 0.5]), (3, 2, []), *bad]
    got = hn.hard_negatives(spark.createDataFrame(rows, kind), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 256, 192 * 256)]
    assert hn.hard_negatives(spark.createDataFrame([], kind), F.lit(True)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame(rows, kind), F.lit(False)).count() == 0
