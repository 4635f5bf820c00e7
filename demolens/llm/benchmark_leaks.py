"""Benchmark passages in training texts, found by word n-grams.

Texts are compared by their words: ASCII letters in lower case, ASCII digits and all characters
beyond ASCII; everything else separates words. Benchmark items are cut into windows of
consecutive words; an item shorter than a window is one window by itself.

The windows are broadcast as a hash set. Each text is scanned once: a table of hash prefixes
turns nearly all positions away, and every hit is verified word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demolens.llm.documents import document_schema, with_document
from demolens.llm.words import ALPHANUMERIC, LOWER, Words, text_chunks, window_hashes

PREFIX_BITS = 20


class _Grams:
    """The windows of some benchmark items, by their words and by their hashes."""

    def __init__(self, items: pa.RecordBatch, window: int):
        ids = items.column("item_id").to_pylist()
        found: dict[bytes, set] = defaultdict(set)
        hashes = defaultdict(list)
        for row, _, data, bounds in text_chunks(items, most=1):  # one item at a time
            words = Words(LOWER[data], bounds, ALPHANUMERIC)
            if size := min(window, len(words)):
                for at in range(len(words) - size + 1):
                    found[words.window(at, size)].add(ids[row])
                hashes[size].append(window_hashes(words.hashes(), size))
        self.items = {gram: sorted(x for x in own if x is not None) for gram, own in found.items()}
        self.hashes = {size: np.unique(np.concatenate(own)) for size, own in hashes.items()}
        self.prefixes = {}
        for size, own in self.hashes.items():
            self.prefixes[size] = np.zeros(1 << PREFIX_BITS, bool)
            self.prefixes[size][own >> np.uint64(64 - PREFIX_BITS)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """Each occurrence of a window: its first word, its size and the items that have it."""
        own = words.hashes()
        for size, known in self.hashes.items():
            hashes = window_hashes(own, size)
            maybe = np.flatnonzero(self.prefixes[size][hashes >> np.uint64(64 - PREFIX_BITS)])
            maybe = maybe[np.isin(hashes[maybe], known) & words.room(size)[maybe]]
            for at in maybe.tolist():
                items = self.items.get(words.window(at, size))
                if items is not None:
                    yield at, size, items


def _scan(grams, batches: Iterator[pa.RecordBatch], all_rows: bool) -> Iterator[pa.RecordBatch]:
    """Adds each text's number of words, the places of hit words and the items found."""
    for batch in batches:
        for row, end, data, bounds in text_chunks(batch):
            words = Words(LOWER[data], bounds, ALPHANUMERIC)
            hit = np.zeros(len(words) + 1, np.int64)
            items: dict[int, set[str]] = defaultdict(set)
            hits = list(grams.value.hits(words))
            texts = np.searchsorted(words.first, [at for at, _, _ in hits], "right") - 1
            for text, (at, size, own) in zip(texts.tolist(), hits, strict=True):
                hit[at] += 1
                hit[at + size] -= 1
                items[text].update(own)
            at = np.flatnonzero(np.cumsum(hit[:-1]))
            edges = np.searchsorted(at, words.first)
            places = at - np.repeat(words.first[:-1], np.diff(edges))
            part = batch.slice(row, end - row)
            out = pa.RecordBatch.from_arrays(
                [
                    *part.columns,
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.ListArray.from_arrays(edges.astype(np.int32), places.astype(np.int32)),
                    pa.array([sorted(items.get(i, ())) for i in range(end - row)], pa.list_(pa.string())),
                ],
                [*part.schema.names, "n_words", "hit_words", "items"],
            )
            yield out if all_rows else out.filter(pa.array(np.diff(edges) > 0)).drop_columns(["text", "n_words"])


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, broadcast_bytes: int = 4 << 20
) -> DataFrame:
    """Occurrences of benchmark passages of ``window`` words in the texts of ``docs``.

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``. Returns a row per
    input row: ``document`` (struct of the other columns), ``text``, ``n_words``, ``hit_words``
    (sorted places of the words inside any occurrence, from 0) and ``items`` (the ids of items
    with an occurring window, as sorted strings).

    A null or empty text has no words and no hits. Items without words, and null ids, count for
    nothing; repeated items count once. An empty benchmark leaves every text clean.

    The windows of at most ``broadcast_bytes`` of benchmark text are broadcast at once. A larger
    benchmark is scanned for in several passes, whose hits are then joined to the texts.
    """
    if window < 1:
        raise ValueError("a window has a word or more")
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // broadcast_bytes

    def grams(part: int):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        items = pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], pa.string()) for i in range(2)], ["item_id", "text"]
        )
        return spark.sparkContext.broadcast(_Grams(items, window))

    keyed = with_document(docs)
    columns = "text string, n_words long, hit_words array<int>, items array<string>"
    if parts == 1:
        own = grams(0)
        return keyed.mapInArrow(lambda b: _scan(own, b, True), document_schema(keyed, columns))

    keyed = keyed.withColumn("key", F.xxhash64("document", "text"))
    passes = []
    for part in range(parts):
        own = grams(part)
        passes.append(
            keyed.select("key", "text").mapInArrow(
                lambda b, own=own: _scan(own, b, False), "key long, hit_words array<int>, items array<string>"
            )
        )
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hit_words", "items")]
    hits = reduce(DataFrame.unionAll, passes).groupBy("key").agg(*merged)
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return keyed.join(hits, "key", "left").select(
        "document",
        "text",
        F.regexp_count("text", F.lit(word)).cast("long").alias("n_words"),
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def cut_benchmark_leaks(found: DataFrame) -> DataFrame:
    """The result of ``find_benchmark_leaks`` with the hit words cut out of ``text``.

    The text around a run of hit words stays as it is; the separators within the run go too.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("hit_words")
            for row, end, data, bounds in text_chunks(batch):
                own = places.slice(row, end - row)
                words = Words(data, bounds, ALPHANUMERIC)
                at = own.flatten().to_numpy(zero_copy_only=False)
                at = at + np.repeat(words.first[:-1], own.value_lengths().to_numpy(zero_copy_only=False))
                text = np.searchsorted(words.first, at, "right")
                joins = np.flatnonzero((np.diff(at) == 1) & (np.diff(text) == 0))
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, words.starts[at], 1)
                np.add.at(edges, words.ends[at], -1)
                np.add.at(edges, words.ends[at[joins]], 1)
                np.add.at(edges, words.starts[at[joins + 1]], -1)
                kept = np.cumsum(edges[:-1]) == 0
                offsets = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
                part = batch.slice(row, end - row)
                texts = pa.StringArray.from_buffers(end - row, pa.py_buffer(offsets), pa.py_buffer(data[kept]))
                yield part.set_column(part.schema.get_field_index("text"), "text", texts)

    return found.mapInArrow(cut, found.schema)
