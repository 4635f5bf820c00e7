"""Importance resampling against a plain computation in Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from demolens.llm.importance_sampling import resample_to_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, longest: int) -> tuple[list[int], int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 50 for run in runs], len(words)


def by_hand(rows, target, longest, percent, least):
    own = [features(text, longest) for _, text in rows]
    s, t = Counter(x for f, _ in own for x in f), Counter(x for text in target for x in features(text, longest)[0])
    total_s, total_t = sum(s.values()) + 50, sum(t.values()) + 50
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(50)]
    out = []
    for (doc_id, _), (found, words) in zip(rows, own, strict=True):
        weight = math.floor(sum(gain[x] for x in found) / len(found)) if found else 0
        chance = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), words >= least])
    eligible = sorted((x for x in out if x[4]), key=lambda x: (-x[3], x[0]))
    rank = {x[0]: i for i, x in enumerate(eligible[: len(eligible) * percent // 100], 1)}
    return [(*x[:4], rank.get(x[0])) for x in out]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_a_plain_computation(spark, longest):
    rng = random.Random(2)
    words = ["Alpha", "beta", "ÄB", "été", "x9", "don't", "42", "gamma_delta", "İ"]
    texts = [rng.choice([" ", ", ", "\n\n", " - "]).join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " .,;", "a", texts[0], texts[0], "word " * 20_000]
    target = ["beta beta x9 42", "Beta, x9!", None, ""]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, rank int").repartition(4)
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    got = resample_to_target(docs, goal, percent=30, longest=longest, buckets=50, least_words=10, seed=7)
    got = got.orderBy("document.doc_id").select("document.doc_id", "n_features", "weight", "score", "rank").collect()
    assert [tuple(r) for r in got] == by_hand(rows, target, longest, 30, 10)
    assert 0 < sum(r.rank is not None for r in got) < 100


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "one two three"), (1, "one two three"), (None, "one"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resample_to_target(docs, docs.limit(0), percent=100, least_words=1).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
    assert len({r.score for r in got if r.document.doc_id == 1}) == 1
    assert resample_to_target(docs.limit(0), docs).count() == 0
