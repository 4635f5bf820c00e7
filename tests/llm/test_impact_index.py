"""Exact search for inner products against all of them."""

from __future__ import annotations

import numpy as np
import pytest

from demolens.llm import impact_index
from demolens.llm.impact_index import ImpactIndex, highest_products


@pytest.mark.parametrize("kind", ["random", "clustered", "sparse", "one value"])
def test_equals_all_products(spark, monkeypatch, kind):
    monkeypatch.setattr(impact_index, "LEAST_ROWS", 500)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2000, 24))
    if kind == "clustered":
        vectors = vectors / 5 + 3 * rng.normal(size=(15, 24))[rng.integers(0, 15, 2000)]
    elif kind == "sparse":
        vectors[rng.random(vectors.shape) < 0.8] = 0
    elif kind == "one value":
        vectors[:] = 0.5
    vectors[300:900] = vectors[300]  # many equal vectors
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<double>, score string")
    got = highest_products(frame, "vec_id % 50 = 0", k=7, sample=200).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for i in range(0, 2000, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(2000), -scores)) if j != i][:7]
        expected += [(i, rank, j, scores[j]) for rank, j in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected


def test_clustered_vectors_are_mostly_proven_out():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(8000, 32)) * 60 + 1000 * rng.normal(size=(40, 32))[rng.integers(0, 40, 8000)]).astype(int)
    found = ImpactIndex(vectors).possible(vectors[0].astype(float), 10, -np.inf)
    assert set(np.argsort(-(vectors @ vectors[0]))[:10]) <= set(found.tolist()) and len(found) < 1000


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-0.5, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0])]
    rows += [(8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (10, []), (2, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in highest_products(frame, "vec_id in (1, 5)").orderBy("query_id", "rank").collect()]
    one = 1024 * 1024
    assert got == [(1, 1, 2, one), (1, 2, 5, 0), (1, 3, 3, -one // 2), (5, 1, 1, 0), (5, 2, 2, 0), (5, 3, 3, 0)]
    twice = spark.createDataFrame([(1, [1.0]), (1, [2.0]), (2, [0.5])], "vec_id long, embedding array<float>")
    assert highest_products(twice, "vec_id = 1", k=5).count() == 4
    assert highest_products(frame.limit(0), "true").count() == 0
