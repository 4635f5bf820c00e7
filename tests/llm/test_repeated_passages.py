"""Removal of repeated passages against a direct count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from demolens.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if count[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, copies, runs of one word and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    shared = [" ".join(rng.choices(words, k=n)) for n in (9, 12, 40)]
    texts: list[str | None] = []
    for i in range(60):
        own = [" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(shared), " ".join(rng.choices(words, k=5))]
        texts.append(rng.choice([" ", "\n", "\t \r\n"]).join(own[: rng.randint(1, 3)]))
    return [*texts, texts[0], None, "", "   ", "a " * 50, "b " * 9, "c\x0bd e f", "x" * 5000, " ".join(words) * 30]


@pytest.mark.parametrize(("window", "bits"), [(10, 27), (10, 6), (2, 20), (35, 27)])
def test_equals_a_direct_count(spark, window, bits):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    got = remove_repeated_passages(docs, window, bits).orderBy("document.doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept_text) for r in got] == by_hand(texts, window)
    assert got[0].document.n_words == "clash"


def test_a_passage_in_most_texts(spark):
    passage = " ".join(f"p{i}" for i in range(14))
    rows = [(i, f"own{i} {passage} end{i}" if i % 3 else f"only{i} " * 12) for i in range(3000)] + [(1, f"own1 {passage} end1")] * 500
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 10)
    assert {(r.n_removed, len(r.kept_text.split())) for r in got.collect() if r.document.doc_id % 3} == {(14, 2), (16, 0)}
    assert {(r.n_removed, r.n_words) for r in got.collect() if r.document.doc_id % 3 == 0} == {(12, 12)}


def test_repeated_and_null_ids(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(1, passage), (1, passage), (1, "only here " * 2), (None, passage + " tail"), (None, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    assert sorted((r.n_words, r.n_removed, r.kept_text) for r in got) == [
        (0, 0, ""), (4, 0, "only here only here"), (12, 12, ""), (12, 12, ""), (13, 12, "tail"),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
