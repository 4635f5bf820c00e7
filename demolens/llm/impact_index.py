"""Exact search for the highest inner products, through an impact-ordered index.

Vectors of whole numbers are indexed in blocks. For each dimension a block has its vectors in order
of value, cut into segments of about equal value: the posting segments. A segment's impact on a
query is its value times the query's component, counted from the least that the dimension can give.

A query works through the segments of all dimensions by descending impact and adds up scores.
From time to time it asks which vectors could still be among the best, given what the dimensions
not yet seen can add at most. Once these are few, the others are proven out. The possible members
are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 64  # segments of a dimension
BLOCK_ROWS = 16_384  # vectors in a block at most, on average
LEAST_ROWS = 2_048  # and at least, where smaller blocks would keep more cores busy
GROUP_QUERIES = 16_384  # queries that visit a block together
SHARES = (0.3, 0.15, 0.08, 0.0)  # of the greatest impact, down to which segments are done in turn
FEW = 8  # scoring starts when at most one in so many vectors is possible


class ImpactIndex:
    """Posting segments of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(axis=0).astype(float)
        self.step = np.floor((vectors.max(axis=0) - self.low) / LEVELS) + 1
        self.top = self.low + LEVELS * self.step - 1
        levels = np.minimum((vectors - self.low) // self.step, LEVELS - 1).astype(np.uint8).T
        #: For each dimension, places in the block by level, and where each level begins.
        self.places = np.argsort(levels, axis=1, kind="stable").astype(np.int32)
        self.begins = np.array([np.append(0, np.cumsum(np.bincount(own, minlength=LEVELS))) for own in levels])

    def possible(self, query: np.ndarray, k: int, least: float) -> np.ndarray:
        """Places of all vectors that may be among the ``k`` best, if the k-th best score is ``least`` or more."""
        up, weight = query > 0, np.abs(query)
        # The least score there can be. Impacts count from there: level i gives unit * i at least
        # and unit * (i + 1) - weight at most. For negative components levels run from the top.
        base = np.where(up, query * self.low, query * self.top).sum()
        unit = weight * self.step
        greatest = np.where(unit > 0, unit * LEVELS - weight, 0)
        rounding = 1e-12 * (weight * np.maximum(np.abs(self.low), np.abs(self.top))).sum()
        # For each vector the most that its seen segments give, and as imaginary part how many they are.
        sums = np.full(len(self.vectors), base + rounding, complex)
        done = np.full(len(query), LEVELS)
        for share in SHARES:
            bound = share * greatest.max(initial=0)
            # All segments that can give more than the bound, and were not done yet.
            begin = np.where(unit > 0, np.floor((bound + weight) / np.where(unit > 0, unit, 1)), LEVELS).astype(int)
            for d in np.flatnonzero(begin < done):
                a, b = (begin[d], done[d]) if up[d] else (LEVELS - done[d], LEVELS - begin[d])
                own = slice(self.begins[d, a], self.begins[d, b])
                gain = unit[d] * np.arange(1, LEVELS + 1) - weight[d] + 1j
                sums[self.places[d, own]] += np.repeat((gain if up[d] else gain[::-1])[a:b], np.diff(self.begins[d, a : b + 1]))
            done = np.minimum(begin, done)
            most, seen = sums.real, sums.imag
            if len(most) >= k:
                least = max(least, np.partition(most, -k)[-k] - 2 * rounding - (unit - weight).sum())
            # A dimension in which a vector was not seen gives no more than the bound.
            found = np.flatnonzero(most + np.minimum(greatest, bound).sum() - bound * seen >= least)
            if len(found) * FEW <= len(most):
                break
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def highest_products(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, sample: int = 2000) -> DataFrame:
    """The ``k`` other rows with the highest inner product, for every row for which ``is_query`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding``. Each component x counts as floor(``scale`` * x).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (long); the smaller id comes
    first among equals. If there are no more than ``k`` other rows, all are returned.

    Vectors that are null, hold a null or a number that is not finite, or have another length than
    most, take no part; nor do null ids. Repeated rows count once. An id with several vectors is
    found, and asks, with each of them. Scores must fit into 64 bits.

    The best scores within a ``sample`` of vectors are a bound that every query starts from. It
    saves work and changes no result.
    """
    spark = vectors.sparkSession
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.withColumn("vec_id", F.col("vec_id").cast("long")).where(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False)))
    rows = rows.select("vec_id", F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"), numbers.alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size"), "asks").count().collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    count = {size: sum(r["count"] for r in sizes if r.size == size) for size in {r.size for r in sizes}}
    size = min(count, key=lambda x: (-count[x], x))
    rows = rows.where(F.size("vector") == size).dropDuplicates(["vec_id", "vector"])
    asking = sum(r["count"] for r in sizes if r.size == size and r.asks)

    key = F.xxhash64("vec_id", "vector")
    some = rows.select("vector", key.alias("key")).orderBy("key").limit(sample).collect()
    known = spark.sparkContext.broadcast(np.array([r.vector for r in some], float).reshape(len(some), size))
    blocks = max(1, count[size] // BLOCK_ROWS, min(spark.sparkContext.defaultParallelism, count[size] // LEAST_ROWS))
    groups = 1 + asking // GROUP_QUERIES
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = rows.where("asks").select(key.alias("query"), F.col("vec_id").alias("query_id"), "vector")
    asked = asked.select("*", F.pmod("query", F.lit(groups)).alias("group"), every(blocks).alias("block"))
    base = rows.select(key.alias("key"), "vec_id", "vector")
    base = base.select("*", F.pmod("key", F.lit(blocks)).alias("block"), every(groups).alias("group"))

    def search(asked: pa.Table, base: pa.Table) -> pa.Table:
        rows, places, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if asked.num_rows and base.num_rows:
            queries, index = _matrix(asked), ImpactIndex(_matrix(base))
            keys, names = base.column("key").to_numpy(), base.column("vec_id").to_numpy()
            for i, own in enumerate(asked.column("query").to_pylist()):
                query, least = queries[i].astype(float), -np.inf
                if len(known.value) > k:  # the query itself may be the best of them
                    scores = known.value @ query
                    least = np.partition(scores, -k - 1)[-k - 1] - 1e-12 * (np.abs(known.value) @ np.abs(query)).max()
                at = index.possible(query, k + 1, least)
                at = at[keys[at] != own]
                scores = index.vectors[at] @ queries[i]
                best = np.lexsort((names[at], -scores))[:k]
                rows.append(np.full(len(best), i))
                places.append(at[best])
                found.append(scores[best])
        asked = asked.select(["query", "query_id"]).take(pa.array(np.concatenate(rows)))
        vec_id = base.column("vec_id").take(pa.array(np.concatenate(places)))
        return asked.append_column("vec_id", vec_id).append_column("score", pa.array(np.concatenate(found)))

    found = asked.groupBy("group", "block").cogroup(base.groupBy("group", "block"))
    found = found.applyInArrow(search, "query long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
