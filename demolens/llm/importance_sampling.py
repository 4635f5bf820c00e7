"""Training texts like those of a target, drawn by importance resampling over hashed n-grams.

1. Separators of a text collapse to single spaces. One regular expression for each n, scanned
   with overlaps between borders of words, then finds every run of n words as it stands in the
   text, and its checksum picks one of a fixed number of buckets.
2. A bucket that is more common in the target than in the corpus gains, another loses. A text's
   weight is the mean gain of its n-grams.
3. Every text gets Gumbel noise on top of its weight. Drawing the highest sums is drawing without
   replacement by weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demolens.llm.documents import document_schema, with_document
from demolens.operators.lineage import materialize
from demolens.operators.ordinals import number_rows

#: Makes A-Z lower case, and a space of all other ASCII but letters and digits.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_SPACES = regex.compile(rb"  +")


class NgramBuckets:
    """The buckets of all runs of 1 to ``longest`` words of a text, repeats included."""

    def __init__(self, longest: int, buckets: int):
        if longest < 1 or buckets < 1:
            raise ValueError("there must be an n-gram size and a bucket at least")
        self.buckets = buckets
        # \K looks behind for the space before a run, but lets the search leap from space to space.
        self._runs = [regex.compile(rb" \K[^ ]++(?: [^ ]++){%d}(?= )" % more).finditer for more in range(longest)]

    def __call__(self, text: str | None) -> tuple[np.ndarray, int]:
        """The buckets, and how many of them are those of single words."""
        data = _SPACES.sub(b" ", b" %b " % (text or "").encode().translate(_PLAIN))
        found = [np.fromiter((crc32(run[0]) for run in runs(data, overlapped=True)), np.uint32) for runs in self._runs]
        return np.concatenate(found) % self.buckets, len(found[0])


def scan_texts(texts: DataFrame, grams: NgramBuckets) -> DataFrame:
    """Replaces ``text`` by its n-grams: ``n_features``, ``n_words``, and the ``buckets`` in use with their ``counts``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, buckets, counts = [], [], []
            for text in batch.column("text"):
                own, words = grams(text.as_py())
                sizes.append((len(own), words))
                for out, values in zip((buckets, counts), np.unique(own, return_counts=True), strict=True):
                    out.append(values.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, buckets)]), pa.int32())
            columns = {name: pa.array([x[i] for x in sizes], pa.int64()) for i, name in enumerate(("n_features", "n_words"))}
            for name, values in (("buckets", buckets), ("counts", counts)):
                columns[name] = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *values])))
            yield pa.record_batch({"document": batch.column("document")} | columns)

    return texts.mapInArrow(scan, document_schema(texts, "n_features long, n_words long, buckets array<int>, counts array<int>"))


def bucket_totals(scanned: DataFrame, size: int) -> np.ndarray:
    """How many n-grams of all texts fall into each of ``size`` buckets."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            buckets, counts = (batch.column(i).flatten().to_numpy() for i in range(2))
            total += np.bincount(buckets, counts, size)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used].astype(np.int64))})

    totals = np.zeros(size, np.int64)
    # A row for each bucket at most.
    for row in scanned.select("buckets", "counts").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each count."""
    have, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((t + 1) * have / ((s + 1) * wanted) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def resample_to_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 1
) -> DataFrame:
    """Draw ``percent`` of the long enough ``docs`` so that they are like the ``target`` texts.

    Both need ``text``, ``docs`` also ``doc_id``. Words are ASCII letters and digits and all
    characters beyond ASCII, with A-Z in lower case. Returns for each row of ``docs``:

    - ``document``: struct of the other columns;
    - ``n_features``: its n-grams of 1 to ``longest`` words;
    - ``weight``: the mean gain of these in thousandths, rounded down; 0 without any;
    - ``score``: the weight with noise that depends on ``seed`` and ``doc_id`` alone;
    - ``rank``: from 1, for texts that are drawn; null for others, and for all with fewer than
      ``least_words`` words.

    Equal scores are ranked by ``doc_id``, a null id first. Repeated rows have equal scores and
    may all be drawn. Null and empty texts have no n-grams; without target texts all gains say
    only how rare a bucket is. An empty table gives an empty one.
    """
    grams = NgramBuckets(longest, buckets)
    scanned = materialize(scan_texts(with_document(docs), grams))
    wanted = bucket_totals(scan_texts(with_document(target), grams), buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_totals(scanned, buckets), wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = batch.column("buckets")
            worth = gains.value[used.flatten().to_numpy()] * batch.column("counts").flatten().to_numpy()
            ends = np.append(0, np.cumsum(used.value_lengths().to_numpy()))
            sums = np.diff(np.append(0, np.cumsum(worth))[ends])
            weights = sums // np.maximum(1, batch.column("n_features").to_numpy())
            columns = {name: batch.column(name) for name in ("document", "n_features", "n_words")}
            yield pa.record_batch(columns | {"weight": pa.array(weights)})

    columns = "n_features long, n_words long, weight long"
    weighed = scanned.mapInArrow(weigh, document_schema(scanned, columns))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("document.doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.left(F.sha2(name, 256), F.lit(8)), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = materialize(scored.withColumn("long_enough", F.col("n_words") >= least_words))
    drawn = scored.where("long_enough").count() * percent // 100
    ranked = number_rows(scored, F.desc("long_enough"), F.desc("score"), "document.doc_id", name="rank").rows
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select("document", "n_features", "weight", "score", rank)
