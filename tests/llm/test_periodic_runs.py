"""Runs of repeated words against a direct search of every start and period."""

from __future__ import annotations

import random
import re

import pytest

from demolens.llm.periodic_runs import find_runs


def by_hand(text: str | None, times: int, shortest: int) -> tuple[list[tuple[int, int, int]], str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            # Smaller periods come first, so they have taken the stretches that they explain.
            if length >= max(shortest, times * period):
                own = words[start : start + length]
                if not any(own[q:] == own[:-q] for q in range(1, period)):
                    found[start, period] = length
            start = end + 1
    runs = sorted((start, length, period) for (start, period), length in found.items())
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    """Random words around runs of all kinds of periods, some nested in longer ones."""
    rng = random.Random(11)
    texts: list[str | None] = []
    for _ in range(250):
        few = [f"w{i}é" for i in range(rng.randint(1, 12))]
        parts = []
        for _ in range(rng.randint(1, 4)):
            unit = rng.choices(few, k=rng.randint(1, 9))
            if rng.random() < 0.3:
                unit = unit * 5 + rng.choices(few, k=3)
            parts += unit * rng.randint(1, 7) + unit[: rng.randint(0, len(unit))] + rng.choices(few, k=rng.randint(0, 6))
        texts.append(rng.choice([" ", "\n", "\t \r\n"]).join(parts))
    long = [f"x{i}" for i in range(700)]
    return [*texts, texts[0], None, "", "  ", "a " * 5, "a " * 6, "a\x0bb " * 4, "a a b b " * 4, " ".join(long * 5 + long[:50]), "y " * 30_000]


@pytest.mark.parametrize(("times", "shortest"), [(4, 6), (3, 3), (5, 12)])
def test_equals_a_direct_search(spark, times, shortest):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts) if times == 4 or len(t or "") < 5000]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = find_runs(docs, times, shortest).orderBy("document.doc_id").collect()
    for row, (_, text, _) in zip(got, rows, strict=True):
        if text and len(text) > 50_000:
            assert [tuple(r) for r in row.runs] == [(0, 30_000, 1)] and row.collapsed_text == "y"
            continue
        runs, collapsed = by_hand(text, times, shortest)
        assert ([tuple(r) for r in row.runs], row.collapsed_text) == (runs, collapsed), text
        assert row.n_words == len((text or "").split()) and row.document.runs == "clash"


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
