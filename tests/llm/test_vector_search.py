"""Vector search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from demolens.llm.vector_search import nearest_vectors


def exact(ids, vectors, asked, k):
    out = {}
    for i in asked:
        scores = [(-(vectors[i] * v).sum(), ids[j]) for j, v in enumerate(vectors) if j != i]
        out[ids[i]] = [x for _, x in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("scaled", [False, True])
def test_recall(spark, scaled):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 32)) + 2 * rng.normal(size=(20, 32))[rng.integers(0, 20, 4000)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None] / (rng.uniform(0.5, 2, 4000)[:, None] if scaled else 1)
    vectors[100:600] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got: dict[int, list[int]] = {}
    for r in nearest_vectors(frame, "vec_id % 20 = 0", k=10, sample=1000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert np.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id]) and r.rank == len(got[r.query_id])
    expected = exact(range(4000), vectors, range(0, 4000, 20), 10)
    hits = sum(len(set(got[i]) & set(own)) for i, own in expected.items())
    assert hits >= 0.95 * 10 * len(expected) and all(len(x) == 10 for x in got.values())
    assert got[200] == expected[200]
    assert scaled or got[200] == list(range(100, 110))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0])]
    rows += [(8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (10, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_vectors(frame, "true").orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert nearest_vectors(frame.limit(0), "true").count() == 0
