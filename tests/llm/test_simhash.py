"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from demolens.llm.components import component_of
from demolens.llm.simhash import gray_rank, near_fingerprints, simhash_groups, upper_masks


def fingerprint(text: str | None, shingle: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """The least node reachable from each, by searching."""
    out = {}
    for node in sorted(nodes):
        todo = [] if node in out else [node]
        while todo:
            at = todo.pop()
            if at not in out:
                out[at] = node
                todo += [x for x in nodes if x not in out and linked(at, x)]
    return out


def test_groups_equal_those_found_pair_by_pair(spark):
    rng = random.Random(11)
    words = [f"Wörd{i}" for i in range(500)]
    base = [rng.choices(words, k=n) for n in (3, 30, 400, 900, 60)]
    texts = [None, "", " \n"]
    for _ in range(60):
        own = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(rng.choice([" ", "\n\t"]).join(own))
    rows = [(100 - i, t, "clash") for i, t in enumerate(texts)]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    codes = {i: fingerprint(t, 4) for i, t, _ in rows}
    expected = components(codes, lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 4)
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {
        i: (codes[i], expected[i]) for i in codes
    }


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_no_near_pair_is_missed(spark, distance):
    rng = np.random.default_rng(distance)
    codes = {int(x) for x in rng.integers(0, 2**63, 300, np.uint64)}
    for code in sorted(codes)[:150]:
        for bits in (1, 4, 9, 10):
            codes.add(code ^ sum(1 << int(b) for b in rng.choice(64, bits, replace=False)))
    signed = lambda x: x - 2**64 if x >> 63 else x
    frame = spark.createDataFrame([(signed(c),) for c in codes], "fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in near_fingerprints(frame, distance).collect()]
    near = components(codes, lambda a, b: (a ^ b).bit_count() <= distance)
    found = {c: {c} for c in codes}
    for a, b in links:
        assert near[a] == near[b]
        if found[a] is not found[b]:
            found[a] |= found[b]
            for x in found[a]:
                found[x] = found[a]
    assert {c: min(own) for c, own in found.items()} == near


@pytest.mark.parametrize("count", [10, 10**8, 10**10])
def test_upper_masks_leave_no_way_to_differ_in_all(count):
    masks = upper_masks(4, count)
    rng = random.Random(count)
    for _ in range(500):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not change & m for m in masks)


def test_gray_rank_inverts_the_gray_code():
    ranks = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(200, i) for i in range(100, 150)] + [(7, 7), (300, 300)]
    got = dict(component_of(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in [*range(101, 150), 200]}}


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
