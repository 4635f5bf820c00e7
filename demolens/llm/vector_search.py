"""Nearest vectors by inner product, through multi-index hashing of learnt binary codes.

1. A rotation is learnt that brings vectors close to the corners of a cube; the signs of the
   rotated components are a vector's code (iterative quantisation). Two rotations give 128 bits.
2. Codes are cut into bytes, and each byte is indexed. If two codes differ in at most r bits, then
   in some byte they differ by no more than its share of r, so looking up all byte values that
   near finds every code within r.
3. The codes found are checked in full, and the vectors behind them are ranked by their exact
   inner products.

The radius r is learnt too, from how far apart the codes of near vectors in a sample are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192  # different vectors that one task searches at a time
BLOCK_QUERIES = 4096
BYTES = 16
_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class Hashing:
    """Codes of vectors, and the radius within which codes of near vectors lie."""

    def __init__(self, sample: np.ndarray, longest: float, near: int, recall: float = 0.98, rounds: int = 30):
        self.longest = longest
        points = self._points(sample)
        rng = np.random.default_rng(1)
        size = points.shape[1]
        self.rotations = []
        while sum(r.shape[1] for r in self.rotations) < 8 * BYTES:
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            for _ in range(rounds):
                left, _, right = np.linalg.svd(points.T @ np.where(points @ turn > 0, 1.0, -1.0))
                turn = left @ right
            self.rotations.append(turn)
        self.radius = 8 * BYTES
        if len(sample) > near + 1:
            some = np.arange(min(300, len(sample)))
            scores = sample[some] @ sample.T
            scores[some, some] = -np.inf
            best = np.argpartition(-scores, near, axis=1)[:, :near]
            codes, asked = self.codes(sample), self.codes(sample[some], asked=True)
            apart = np.bitwise_count(asked[:, None] ^ codes[best]).sum(axis=2)
            self.radius = int(np.quantile(apart, recall))

    def _points(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors within a unit ball, lifted onto the sphere: there nearness is inner product."""
        inside = vectors / self.longest
        height = np.sqrt(np.maximum(0, 1 - (inside**2).sum(axis=1)))
        return inside if height.max(initial=0) < 0.05 else np.column_stack([inside, height])

    def codes(self, vectors: np.ndarray, asked: bool = False) -> np.ndarray:
        """Each vector's code in 64-bit words; vectors asked for have no height."""
        size = len(self.rotations[0])
        if asked or vectors.shape[1] == size:
            points = np.zeros((len(vectors), size))
            points[:, : vectors.shape[1]] = vectors
        else:
            inside = vectors / self.longest
            points = np.column_stack([inside, np.sqrt(np.maximum(0, 1 - (inside**2).sum(axis=1)))])
        signs = np.hstack([points @ turn > 0 for turn in self.rotations])[:, : 8 * BYTES]
        return np.packbits(signs, axis=1).view(np.uint64)

    def candidates(self, asked: np.ndarray, codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places (asked, found) of codes within the radius; all, for those with under ``least``."""
        found = np.zeros((len(asked), len(codes)), bool)
        ask, have = asked.view(np.uint8), codes.view(np.uint8)
        share, more = divmod(self.radius + 1, BYTES)
        for i in range(BYTES):
            reach = share - 1 + (i < more)
            if reach >= 0:
                found |= (_BITS[ask[:, i]] <= reach)[:, have[:, i]]
        row, at = np.nonzero(found)
        near = np.bitwise_count(asked[row] ^ codes[at]).sum(axis=1) <= self.radius
        row, at = row[near], at[near]
        short = np.flatnonzero(np.bincount(row, minlength=len(asked)) < least)
        keep = ~np.isin(row, short)
        every = np.tile(np.arange(len(codes)), len(short))
        return np.append(row[keep], np.repeat(short, len(codes))), np.append(at[keep], every)


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, sample: int = 5000) -> DataFrame:
    """The ``k`` nearest other vectors of every row of ``vectors`` for which ``is_query`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product in double precision; the smaller id comes first
    among equals. If there are no more than ``k`` other vectors, all are returned.

    Vectors that are null or zero, hold a null or a number that is not finite, or have another
    length than most, take no part; nor do null ids. Equal vectors are searched for once, whatever
    their number. The codes are learnt from ``sample`` vectors, those with the smallest hashes.
    """
    spark = vectors.sparkSession
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>"), F.expr(is_query).alias("asked"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False)))
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths.size).withColumn("vector", F.xxhash64("embedding"))

    # Of equal vectors, only the first k + 1 ids can be among anyone's nearest.
    first = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    base = few.groupBy("vector").agg(F.first("embedding").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where("asked").groupBy("vector").agg(F.first("embedding").alias("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = rows.agg(F.count_distinct("vector"), F.max(norm)).first()
    chosen = rows.select("vector", "embedding").distinct().orderBy("vector").limit(sample).collect()
    points = np.array([r.embedding for r in chosen])
    hashing = spark.sparkContext.broadcast(Hashing(points, longest, max(1, math.ceil(k * len(points) / count))))

    blocks, groups = 1 + count // BLOCK_ROWS, 1 + asked.count() // BLOCK_QUERIES
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    base = base.withColumn("block", F.pmod("vector", F.lit(blocks))).withColumn("group", every(groups))
    asked = asked.withColumn("group", F.pmod("vector", F.lit(groups))).withColumn("block", every(blocks))

    def search(asked: pa.Table, base: pa.Table) -> pa.Table:
        matrix = lambda t: t.column("embedding").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        out = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if asked.num_rows and base.num_rows:
            questions, have = matrix(asked), matrix(base)
            ask, codes = hashing.value.codes(questions, asked=True), hashing.value.codes(have)
            least_id = np.array([x[0] for x in base.column("ids").to_pylist()])
            for i in range(0, len(ask), 128):
                row, at = hashing.value.candidates(ask[i : i + 128], codes, k + 1)
                scores = np.concatenate(
                    [(questions[i + row[j : j + 65536]] * have[at[j : j + 65536]]).sum(axis=1) for j in range(0, len(row), 65536)]
                )
                order = np.lexsort((least_id[at], -scores, row))
                row, at, scores = row[order], at[order], scores[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                best = place <= k
                for column, values in zip(out, (i + row[best], at[best], scores[best]), strict=True):
                    column.append(values)
        row, at, scores = map(np.concatenate, out)
        return pa.table(
            {
                "vector": asked.column("vector").take(pa.array(row)),
                "ids": base.column("ids").take(pa.array(at)).cast(pa.list_(pa.int64())),
                "score": pa.array(scores),
            }
        )

    found = asked.groupBy("group", "block").cogroup(base.groupBy("group", "block"))
    found = found.applyInArrow(search, "vector long, ids array<long>, score double")
    order = [F.desc("score"), "vec_id"]
    best = Window.partitionBy("vector").orderBy(*order)
    found = found.select("vector", "score", F.explode("ids").alias("vec_id"))
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    queries = rows.where("asked").select("vector", F.col("vec_id").alias("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    pairs = queries.join(found, "vector").where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return pairs.select("query_id", "rank", "vec_id", "score")
