"""Byte-level BPE against the tiktoken library, and back to the bytes."""

from __future__ import annotations

import os

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from demolens.llm.byte_bpe import SPLIT, ByteBpe, decode_ids, encode_texts, read_ranks
from demolens.llm.pieces import PieceCache
from demolens.llm.words import text_chunks

import numpy as np
import pyarrow as pa

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENS = read_ranks(RANKS)
REFERENCE = tiktoken.Encoding(
    "own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(TOKENS)}, special_tokens={}
)
CACHE = PieceCache(ByteBpe(TOKENS).encode, most=500)
ODD = ["", " ", "  a", "a  ", "a   b", "  b", "x　  y  z", "\x1c a\x85  b", "It's we'll'd", "١٢ 3½", "ab" * 3000, "🙂🙂 é́", "<unk> ▁a", "\x00\x00 \x00"]


def encode(texts: list[str]) -> list[list[int]]:
    out = []
    for _, _, data, bounds in text_chunks(pa.record_batch({"text": pa.array(texts, pa.string())}), most=40):
        ids, ends = CACHE.ids(data, bounds)
        out += [x.tolist() for x in np.split(ids, ends[1:-1])]
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \t\n  　ab'sé1."), st.characters(exclude_categories=["Cs"]))), min_size=1))
def test_ids_equal_the_library(texts):
    assert encode(texts) == [REFERENCE.encode_ordinary(t) for t in texts]


def test_round_trip_with_odd_rows(spark):
    texts = [*ODD, None, *ODD]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    got = decode_ids(encode_texts(docs, RANKS), RANKS).orderBy("document.doc_id").collect()
    assert [r.ids for r in got] == [REFERENCE.encode_ordinary(t or "") for t in texts]
    assert [r.decoded.decode() for r in got] == [t or "" for t in texts]
    at_once = encode_texts(docs, RANKS, decode=True).orderBy("document.doc_id").collect()
    assert [(r.ids, r.decoded) for r in at_once] == [(r.ids, r.decoded) for r in got]
    assert decode_ids(encode_texts(docs.limit(0), RANKS), RANKS).count() == 0
