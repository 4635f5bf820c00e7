"""Removal of word passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Every word covered by a window whose word
sequence also starts somewhere else, in another document or the same one, is removed.

1. Each window holds a shorter *anchor*: of the word sequences of ``ANCHOR`` words in it, the
   one with the smallest hash. Equal windows have equal anchors, so a window occurs at most as
   often as its anchor. Anchors are about a twelfth of all positions.
2. Each partition counts its anchors in a count-min sketch of fixed size. The merged sketch
   never counts an anchor too low, so windows whose anchor it estimates at one are unique.
3. Only the other windows are shuffled and counted exactly, by 96-bit hash. Very common ones need
   no counting: a sample of the texts has them more than once already. So they never meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demolens.llm.documents import document_schema, with_document
from demolens.llm.words import SPACED, Words, mix, text_chunks, window_hashes
from demolens.operators.lineage import materialize

ROWS = 2  # rows of the sketch
PART_BITS = 20  # cells of a sketch row travel in parts of 2**20
SAMPLE = 64  # one text in so many is looked at for common windows
COMMON = 1000  # a window is common if it is more than one in so many repeated ones; so there are fewer than that


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` consecutive values."""
    reach = 1
    while reach * 2 <= size:
        values, reach = pick(values[:-reach], values[reach:]), reach * 2
    rest = size - reach
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


class _Windows:
    """The windows of some texts: their first words, and the anchor of each."""

    def __init__(self, words: Words, size: int):
        anchor = (size + 2) // 3
        self.hashes = words.hashes()
        self.starts = np.flatnonzero(words.room(size))
        self.grams = window_hashes(self.hashes, anchor)
        self.span = size - anchor + 1
        least = _slide(self.grams, self.span, np.minimum) if len(self.starts) else self.grams
        self.anchors = least[self.starts]

    def anchor_places(self) -> np.ndarray:
        """Hashes of all places that are an anchor of some window, once per place."""
        if not len(self.starts):
            return self.anchors
        # A place is an anchor if its hash is the least of a window around it: the greatest of
        # those windows' least hashes. Zero stands for starts that have no window.
        least = np.zeros(len(self.grams) + self.span - 1, np.uint64)
        least[self.starts + self.span - 1] = self.anchors
        return self.grams[_slide(least, self.span, np.maximum) == self.grams]


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """Each anchor's cell in every row of the sketch."""
    mask = np.uint64(2**bits - 1)
    return [(anchors >> np.uint64(31 * row)) & mask for row in range(ROWS)]


def _sketch(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """Per row of the sketch, a bitmap of the cells counted twice or more over all texts."""
    part_size = 1 << min(PART_BITS, bits)
    parts = (1 << bits) // part_size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _Windows(Words(data, bounds, SPACED), size).anchor_places()
                for _, _, data, bounds in text_chunks(batch)
            ]
            numbers, cells = [], []
            for row, own in enumerate(_cells(np.concatenate(found), bits) if found else []):
                own = np.sort(own.astype(np.uint32))
                edges = np.searchsorted(own, np.arange(parts + 1, dtype=np.uint64) * part_size)
                for part in np.flatnonzero(np.diff(edges)):
                    numbers.append(row * parts + part)
                    cells.append((own[edges[part] : edges[part + 1]] % part_size).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int32()), pa.array(cells, pa.binary())], ["part", "cells"]
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part not in once:
                    once[part], twice[part] = np.zeros(part_size, bool), np.zeros(part_size, bool)
                own = np.frombuffer(cells, np.uint32)
                twice[part][own[once[part][own]]] = True
                twice[part][own[1:][own[1:] == own[:-1]]] = True
                once[part][own] = True
        maps = [np.packbits(x, bitorder="little").tobytes() for x in twice.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(twice), pa.int32()), pa.array(maps, pa.binary())], ["part", "cells"]
        )

    schema = "part int, cells binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(merge, schema)
    sketch = np.zeros((ROWS * parts, max(1, part_size // 8)), np.uint8)
    for part, cells in merged.collect():
        sketch[part] = np.frombuffer(cells, np.uint8)
    return sketch.reshape(ROWS, -1)


def remove_repeated_passages(docs: DataFrame, window: int = 35, sketch_bits: int = 27) -> DataFrame:
    """Drop every word that lies in a repeated window of ``window`` words.

    ``docs`` needs a column ``text``. Returns one row per input row:

    - ``document``: struct of the input's other columns, whatever their names;
    - ``text``: the text as it was;
    - ``n_words``, ``n_removed``: words in the text, and those removed;
    - ``kept_text``: the kept words joined by single spaces.

    Words are runs of characters other than ASCII white space, unchanged. A null or empty text
    has no words and keeps the empty text; texts shorter than a window lose nothing. Repeated
    rows are copies of each other, so all their windows go. An empty table gives an empty one.

    The sketch has two rows of ``2**sketch_bits`` cells; one bit of each, 32 MB by default, goes
    through the driver to all executors whatever the corpus size. In a corpus that fills the
    sketch more windows are counted exactly; the result is the same.
    """
    if window < 2:
        raise ValueError("a window has two words or more")
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(_sketch(docs, window, sketch_bits))
    # A row's windows depend on its text, so equal ids with different texts stay apart.
    keyed = with_document(docs).withColumn("key", F.xxhash64("document", "text"))

    def candidates(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for row, end, data, bounds in text_chunks(batch):
                words = Words(data, bounds, SPACED)
                own = _Windows(words, window)
                cells = _cells(own.anchors, sketch_bits)
                often = reduce(
                    np.logical_and,
                    (bits[c >> np.uint64(3)] >> (c & np.uint64(7)).astype(np.uint8) & 1 for bits, c in zip(sketch.value, cells, strict=True)),
                ).astype(bool)
                at = own.starts[often]
                first, second = (window_hashes(own.hashes, window, which)[at] for which in (1, 2))
                known = np.isin(first, common)
                text = np.searchsorted(words.first, at, "right") - 1
                place, key = at - words.first[text], keys[row:end][text]
                # Common windows go by a hash of their place, which has no match, to any task.
                first[known] = mix(key.view(np.uint64) + place.astype(np.uint64), 0xD6E8FEB86659FD93)[known]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(first.view(np.int64)),
                        pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                        pa.array(key),
                        pa.array(place.astype(np.int32)),
                        pa.array(known),
                    ],
                    ["hash", "more", "key", "at", "known"],
                )

    schema = "hash long, more int, key long, at int, known boolean"
    texts = keyed.select("key", "text")
    some = texts.where(F.pmod("key", F.lit(SAMPLE)) == 0).mapInArrow(lambda x: candidates(x, np.empty(0, np.uint64)), schema)
    counts = materialize(some.groupBy("hash", "more").count().where("count > 1"))
    least = (counts.agg(F.sum("count")).first()[0] or 0) / COMMON
    common = np.array([r.hash for r in counts.where(F.col("count") > least).select("hash").collect()], np.int64).view(np.uint64)
    windows = texts.mapInArrow(lambda x: candidates(x, common), schema)
    counted = windows.where("not known").groupBy("hash", "more").count().where("count > 1")
    repeated = counted.select("hash", "more", F.lit(True).alias("repeated"))
    # Repeated rows have the same key, and their places count once.
    places = (
        windows.join(repeated, ["hash", "more"], "left")
        .where("known or repeated")
        .groupBy("key")
        .agg(F.collect_set("at").alias("places"))
    )
    joined = keyed.join(places, "key", "left").select("document", "text", "places")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            for row, end, data, bounds in text_chunks(batch):
                words = Words(data, bounds, SPACED)
                own = places.slice(row, end - row)
                counts = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                at = own.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)
                size = len(words) + 1
                cover = np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + window, minlength=size))
                kept = cover[:-1] == 0
                n_words = np.diff(words.first)
                before = np.concatenate([[0], np.cumsum(kept)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(row, end - row) for c in ("document", "text")),
                        pa.array(n_words, pa.int64()),
                        pa.array(n_words - np.diff(before), pa.int64()),
                        words.joined(kept),
                    ],
                    ["document", "text", "n_words", "n_removed", "kept_text"],
                )

    columns = "text string, n_words long, n_removed long, kept_text string"
    return joined.mapInArrow(remove, document_schema(keyed, columns))
