"""Byte-level BPE by rank files, run by a sentencepiece model made from the vocabulary.

A rank file has a line for each token: its bytes in base64 and its rank, which is its id. The
vocabulary is written out as a sentencepiece BPE model: each byte becomes one character, a token's
score is its negative rank, and the normaliser changes nothing. The model then merges the same
pairs in the same order as the rank file asks for.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from demolens.llm.documents import document_schema, with_document
from demolens.llm.pieces import CHUNK_BYTES, PieceCache
from demolens.llm.words import text_chunks

#: How texts are split before merging: contractions, words, numbers, symbols and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Each byte's character in the model.
_CHARACTERS = {byte: chr(0x100 + byte) for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file by id."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(pairs))) or len(set(tokens.values())) != len(pairs):
        raise ValueError("ranks must run from 0 on, each with a token of its own")
    return [tokens[i] for i in range(len(tokens))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """A field in protocol-buffer form: bytes, a whole number or a 32-bit float."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + np.float32(value).tobytes()
    return varint(number << 3) + varint(value)


def model_of(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model of the tokens; the id after the last is for unknowns."""
    texts = [token.decode("latin-1").translate(_CHARACTERS).encode() for token in tokens]
    pieces = [_field(1, text) + _field(2, float(-rank)) for rank, text in enumerate(texts)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))  # BPE, size, unknown id
    normaliser = _field(1, b"identity") + b"".join(_field(i, 0) for i in (3, 4, 5))  # adds and removes nothing
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encodes pieces of text with the tokens of a rank file."""

    def __init__(self, tokens: list[bytes]):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_of(tokens))
        self._whole = {token: i for i, token in enumerate(tokens)}
        self._split = regex.compile(SPLIT).findall

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of each text's ids."""
        parts = [[part.encode() for part in self._split(text)] for text in texts]
        # A part that is a token is that token, whether or not merges lead to it.
        new = list({part for own in parts for part in own if part not in self._whole})
        mapped = [part.decode("latin-1").translate(_CHARACTERS) for part in new]
        merged = dict(zip(new, self._model.encode(mapped, num_threads=1), strict=True))
        whole = self._whole
        lists = [[i for part in own for i in ((whole[part],) if part in whole else merged[part])] for own in parts]
        return np.array(list(chain.from_iterable(lists)), np.int32), np.array([len(x) for x in lists], np.int64)


@lru_cache(maxsize=1)
def _cache(broadcast) -> PieceCache:
    """One cache for each Python worker, kept from task to task."""
    return PieceCache(ByteBpe(broadcast.value).encode)


def _decoded(ids: np.ndarray, ends: np.ndarray, tokens: list[bytes]) -> pa.Array:
    """The bytes that each text's ids stand for."""
    token = tokens.__getitem__
    return pa.array([b"".join(map(token, ids[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())


def encode_texts(docs: DataFrame, rank_file: str, decode: bool = False) -> DataFrame:
    """Encode ``text`` by a rank file, without special tokens.

    Returns ``document`` (struct of the other columns) and ``ids`` (array of int) for each input
    row. Null and empty texts have no ids. Texts of any length are encoded whole. The file is
    read by the driver and broadcast; its size does not depend on the data. With ``decode``, a
    column ``decoded`` holds the bytes that the ids stand for, so that a caller can check them.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(tokens)
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch, most=CHUNK_BYTES):
                ids, ends = cache.ids(data, bounds)
                columns = {
                    "document": batch.column("document").slice(row, end - row),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                }
                if decode:
                    columns["decoded"] = _decoded(ids, ends, tokens.value)
                yield pa.record_batch(columns)

    docs = with_document(docs)
    return docs.mapInArrow(encode, document_schema(docs, "ids array<int>" + ", decoded binary" * decode))


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to any columns but one of that name.

    No ids, or null, give no bytes. An id outside the vocabulary is an error.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            if len(ids) and ids.min() < 0:
                raise ValueError("ids are 0 or more")
            yield batch.append_column("decoded", _decoded(ids, ends, tokens.value))

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
