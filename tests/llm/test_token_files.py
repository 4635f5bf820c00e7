"""Token files: exact round trips, order, and damage."""

from __future__ import annotations

import os
import tempfile
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demolens.llm.id_coder import BLOCK, decode_ids, encode_ids
from demolens.llm.token_files import _tokenizer, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 3 * BLOCK), st.sampled_from([1, 2, 300, 50_257, 1 << 18]), st.floats(0, 8), st.integers(0, 99))
def test_ids_survive_coding(count, vocabulary, skew, seed):
    ids = (np.random.default_rng(seed).random(count) ** (1 + skew) * vocabulary).astype(np.int32)
    blocks, checks = encode_ids(ids, vocabulary)
    assert (decode_ids(blocks, checks, count, vocabulary) == ids).all()


def test_repetition_is_short_and_damage_is_found():
    ids = np.tile(np.arange(50, dtype=np.int32), 200)
    blocks, checks = encode_ids(ids, 50_257)
    assert sum(map(len, blocks)) < len(ids) / 4
    damaged = [blocks[0][:50] + bytes([blocks[0][50] ^ 1]) + blocks[0][51:], *blocks[1:]]
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(damaged, checks, len(ids), 50_257)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_ids(np.array([7]), 7)


def test_stored_files_stay_readable():
    # The coder must not change: files that it wrote earlier would be lost.
    ids = np.arange(5000, dtype=np.int64) ** 2 % 997 % 300
    blocks, checks = encode_ids(ids.astype(np.int32), 50_257)
    assert ([len(b) for b in blocks], zlib.crc32(b"".join(blocks)), checks[0]) == ([2118, 2152, 1334], 646885731, 3041021709)


def test_many_different_words_are_encoded_once():
    with open(TOKENIZER, encoding="utf-8") as file:
        cache, _ = _tokenizer.__wrapped__(SimpleNamespace(value=file.read()))
    encoded, encode = [], cache._encode
    cache._encode = lambda pieces: encoded.append(len(pieces)) or encode(pieces)
    texts = [" ".join(f"w{i}" for i in range(first, first + 50_000)).encode() for first in range(0, 150_000, 50_000)]
    found = [[cache.ids(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts] for _ in range(2)]
    assert all((a == b).all() for a, b in zip(*found, strict=True))
    # The first word of a text has no space before it.
    assert sum(encoded) == 150_000


def test_files_hold_the_corpus_in_order(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    texts = ["Hello there,  world\n", None, "", "<|endoftext|> é🙂", " \n ", "same", "same", "x y " * 3000]
    texts += [f"text {i} " * (i % 9) for i in range(80)]
    rows = [(1000 - i if i else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(7)
    folder = f"{tempfile.mkdtemp(prefix='run-')}/tokens"
    write_token_files(docs, folder, TOKENIZER, end_id=2)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(r[0] for r in rows[1:])]
    start = 0
    by_id = {r[0]: r[1] for r in rows}
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*tokenizer.encode(by_id[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert row.start == start
        start += len(ids)


def test_empty_table(spark):
    folder = f"{tempfile.mkdtemp(prefix='run-')}/tokens"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, TOKENIZER, end_id=2)
    assert read_token_files(spark, folder).count() == 0
