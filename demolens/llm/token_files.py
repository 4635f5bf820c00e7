"""Compressed files of token ids: a corpus encoded, written in id order, and read back.

A folder holds Parquet files whose rows are *pages*: the coded blocks of some whole documents,
with the documents' ids and lengths and the blocks' checksums. Pages are numbered in ascending
order of document id, over all files, so training jobs can find any position in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from demolens.llm.byte_level import ByteLevel
from demolens.llm.id_coder import decode_ids, encode_ids
from demolens.llm.pieces import PieceCache
from demolens.llm.words import text_chunks

PAGE = 2_000_000  # ids in a page, or those of one longer document
PIECES = 1 << 20  # different pieces whose ids a worker keeps: about 100 MB
CHUNK_BYTES = 1 << 20  # text to encode at a time


@lru_cache(maxsize=1)
def _tokenizer(broadcast) -> tuple[PieceCache, int]:
    own = ByteLevel(broadcast.value)
    return PieceCache(own.encode, PIECES), own.size


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole ``text`` of ``docs``, end each with ``end_id``, and write them to ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``folder`` must be new and
    on storage that the whole cluster shares. ``tokenizer_file`` describes a byte-level tokenizer
    of the ``tokenizers`` library; special tokens are neither added nor recognised. Null and empty
    texts are just the end id. A null ``doc_id`` comes first, and rows with equal ids are in the
    order of a hash of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, size = _tokenizer(tokenizer)
        part, number = TaskContext.get().partitionId(), 0
        names, counts, ids, held = [], [], [], 0

        def page() -> pa.RecordBatch:
            blocks, checks = encode_ids(np.concatenate(ids), max(size, end_id + 1))
            columns = {
                "part": pa.array([part], pa.int32()),
                "page": pa.array([number], pa.int32()),
                "vocabulary": pa.array([max(size, end_id + 1)], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays([0, sum(map(len, names))], pa.concat_arrays(names)),
                "counts": pa.array([np.concatenate(counts)], pa.list_(pa.int64())),
                "blocks": pa.array([blocks], pa.list_(pa.binary())),
                "checks": pa.array([checks], pa.list_(pa.int64())),
            }
            return pa.record_batch(columns)

        for batch in batches:
            for row, end, data, bounds in text_chunks(batch, most=CHUNK_BYTES):
                own, ends = cache.ids(data, bounds)
                ids.append(np.insert(own, ends[1:], end_id))
                counts.append(np.diff(ends) + 1)
                names.append(batch.column("doc_id").slice(row, end - row))
                held += len(ids[-1])
                if held >= PAGE:
                    yield page()
                    number += 1
                    names, counts, ids, held = [], [], [], 0
        if names:
            yield page()

    schema = f"part int, page int, vocabulary int, doc_ids array<{doc_id}>, counts array<bigint>, blocks array<binary>, checks array<bigint>"
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of ids of all documents before; ``ids`` holds the document's ids, end
    id included, as little-endian unsigned 32-bit integers. A damaged block raises an error.
    """
    pages = spark.read.parquet(folder)
    # One small row for each page of millions of ids.
    sizes = pages.select("part", "page", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    before = Window.orderBy("part", "page").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "page", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    doc_id = pages.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch.column(name)[row] for name in batch.schema.names}
                counts = own["counts"].values.to_numpy()
                ids = decode_ids(own["blocks"].as_py(), own["checks"].as_py(), int(counts.sum()), own["vocabulary"].as_py())
                ends = np.append(0, np.cumsum(counts))
                offsets = pa.py_buffer((ends * 4).astype(np.int32))
                texts = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                start = pa.array(own["start"].as_py() + ends[:-1])
                yield pa.RecordBatch.from_arrays([own["doc_ids"].values, start, texts], ["doc_id", "start", "ids"])

    return pages.join(starts, ["part", "page"]).mapInArrow(decode, f"doc_id {doc_id}, start long, ids binary")
