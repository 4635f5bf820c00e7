"""Benchmark passages found and cut, against a direct comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from demolens.llm.benchmark_leaks import cut_benchmark_leaks, find_benchmark_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(window, len(own))
        grams = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in grams:
                hit.update(range(i, i + size))
                if item is not None:
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("broadcast_bytes", [4 << 20, 200])
def test_equals_a_direct_comparison(spark, broadcast_bytes):
    rng = random.Random(3)
    vocabulary = ["Äpfel", "b2", "C", "d", "eé", "F0", "g", "h", "ı", "j"]
    passage = lambda n: rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=n))
    items = [(i, passage(rng.randint(5, 14))) for i in range(10)]
    items += [(20, passage(3)), (21, None), (22, ""), (None, passage(8)), items[0], (100, items[0][1])]
    texts = [passage(rng.randint(0, 30)) for _ in range(40)]
    texts += [f"{passage(4)} {rng.choice(items[:10])[1].upper()}. {passage(4)}" for _ in range(40)]
    texts += [None, "", "...", items[3][1]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, items int")
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = find_benchmark_leaks(docs, bench, window=5, broadcast_bytes=broadcast_bytes)
    got = found.orderBy("document.doc_id").collect()
    assert [(r.n_words, r.hit_words, r["items"]) for r in got] == [by_hand(t, items, 5) for t in texts]


def test_cut_leaves_the_rest_as_it_was(spark):
    docs = spark.createDataFrame(
        [(1, "Keep, this! One two\nTHREE four. And that."), (2, "nothing here"), (3, "one two three four"), (4, None)],
        "doc_id int, text string",
    )
    bench = spark.createDataFrame([(1, "one two three"), (2, "two three four")], "item_id int, text string")
    got = cut_benchmark_leaks(find_benchmark_leaks(docs, bench, window=3)).orderBy("document.doc_id").collect()
    assert [r.text for r in got] == ["Keep, this! . And that.", "nothing here", "", ""]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_benchmark_leaks(docs, none).first().hit_words == []
    assert find_benchmark_leaks(docs.limit(0), none).count() == 0
