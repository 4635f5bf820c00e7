"""Near-duplicate texts by SimHash, linked through a Gray-order hierarchical index.

A fingerprint has 64 bits: each is the majority of that bit over the hashes of the text's word
shingles. Texts are linked when their fingerprints differ in a few bits at most.

The index factors bit patterns that fingerprints share into nodes, from the top down:

1. Upper nodes fix some of a few equal blocks of bits. If two fingerprints differ in at most d
   bits and there are d + k blocks, then at least k blocks agree, so the two meet below an upper
   node that fixes those k. Upper nodes are dealt out over the cluster; more blocks, which make
   smaller nodes, are used as the number of different fingerprints grows.
2. Below them fingerprints are sorted by Gray rank, which puts those that share leading bits
   side by side, and runs of them form nodes that hold the bits on which the run agrees.

A search compares nodes by the bits that both fix. These differences only add up on the way
down, so a pair of nodes is dropped, with all below it, once there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demolens.llm.components import component_of
from demolens.llm.words import LOWER, SPACED, Words, text_chunks
from demolens.operators.lineage import materialize

FAN = 16  # children of a node
PAIRS = 1 << 12  # pairs of nodes opened at a time
NODE_ROWS = 2_000  # fingerprints below an upper node, on average, at which blocks are made smaller
PART_ROWS = 100_000  # fingerprints that one task searches at a time
#: Spreads the bits of a byte over the bytes of a 64-bit number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def _fingerprints(data: np.ndarray, bounds: np.ndarray, shingle: int) -> np.ndarray:
    words = Words(LOWER[data], bounds, SPACED)
    out = np.zeros(len(bounds) - 1, np.uint64)
    if not len(words):
        return out
    joined = words.joined(np.ones(len(words), bool))
    counts = np.diff(words.first)
    last = np.repeat(words.first[1:], counts) - 1
    sizes = words.ends - words.starts + 1
    sizes[words.first[1:][counts > 0] - 1] -= 1  # no space after a text's last word
    ends = np.cumsum(sizes)
    starts = ends - sizes
    ends[np.arange(len(words)) != last] -= 1
    number = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(number)])
    first = np.arange(begins[-1]) + np.repeat(words.first[:-1] - begins[:-1], number)
    final = np.minimum(first + shingle - 1, last[first])
    text, digest = joined.buffers()[2].to_pybytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], 42) for a, b in zip(starts[first].tolist(), ends[final].tolist(), strict=True)),
        np.uint64,
        len(first),
    ).view(np.uint8).reshape(-1, 8)
    # Bits are summed in bytes over up to 255 shingles, then those sums for each text.
    full = number > 0
    blocks = np.unique(np.concatenate([begins[:-1][full], np.arange(0, len(first), 255)]))
    sums = [np.add.reduceat(_SPREAD[hashes[:, i]], blocks).view(np.uint8).reshape(-1, 8) for i in range(8)]
    bits = np.add.reduceat(np.hstack(sums).astype(np.int64), np.searchsorted(blocks, begins[:-1][full]), axis=0)
    out[full] = np.packbits(bits * 2 > number[full][:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the SimHash ``fingerprint`` (long) of ``text``.

    Shingles are ``shingle`` consecutive words, repeats included, with A-Z in lower case and
    single spaces; a shorter text is one shingle, and one without words has fingerprint zero.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_fingerprints(data, bounds, shingle) for _, _, data, bounds in text_chunks(batch)]
            own = np.concatenate(own) if own else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(own.view(np.int64))], ["doc_id", "fingerprint"]
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {doc_id}, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def upper_masks(distance: int, count: int) -> list[int]:
    """Bit masks such that codes at ``distance`` or less agree on all bits of at least one."""
    for spare in range(1, 64 - distance + 1):
        blocks = distance + spare
        if count >> (64 * spare // blocks) < NODE_ROWS or blocks >= distance + 4:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    fixed = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(fixed, spare)]


class _Level:
    """Nodes side by side: the bits each fixes, their values, and its children's range."""

    def __init__(self, fixed: np.ndarray, values: np.ndarray, group: np.ndarray, first: np.ndarray, end: np.ndarray):
        self.fixed, self.values, self.group, self.first, self.end = fixed, values, group, first, end

    def above(self) -> _Level:
        """Nodes over runs of up to FAN of these, within their groups."""
        new = np.flatnonzero(np.concatenate([[True], self.group[1:] != self.group[:-1]]))
        place = np.arange(len(self.group)) - np.repeat(new, np.diff(np.append(new, len(self.group))))
        first = np.flatnonzero(place % FAN == 0)
        ones = np.bitwise_and.reduceat(self.values & self.fixed, first)
        zeros = np.bitwise_and.reduceat(~self.values & self.fixed, first)
        return _Level(ones | zeros, ones, self.group[first], first, np.append(first[1:], len(self.group)))


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of linked places; every tree points at its least place."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _search(codes: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """For codes sorted by group and Gray rank, the least place each is linked to in its group."""
    places = np.arange(len(codes))
    levels = [_Level(np.full(len(codes), 2**64 - 1, np.uint64), codes, group, places, places)]
    while len(levels[-1].group) > len(np.unique(levels[-1].group)):
        levels.append(levels[-1].above())
    root = places.copy()
    top = np.arange(len(levels[-1].group))
    open_pairs = [(len(levels) - 1, top, top)]
    while open_pairs:
        depth, a, b = open_pairs.pop()
        if depth == 0:
            _unite(root, a, b)
            continue
        if len(a) > PAIRS:
            open_pairs += [(depth, a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
            continue
        level, below = levels[depth], levels[depth - 1]
        wide, high = level.end[b] - level.first[b], level.end[a] - level.first[a]
        number = wide * high
        pair = np.repeat(np.arange(len(a)), number)
        cell = np.arange(len(pair)) - np.repeat(np.cumsum(number) - number, number)
        x, y = level.first[a][pair] + cell // wide[pair], level.first[b][pair] + cell % wide[pair]
        keep = x < y if depth == 1 else x <= y
        x, y = x[keep], y[keep]
        fixed = below.fixed[x] & below.fixed[y]
        near = np.bitwise_count((below.values[x] ^ below.values[y]) & fixed) <= distance
        open_pairs.append((depth - 1, x[near], y[near]))
    return root


def near_fingerprints(codes: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all different ``fingerprint`` values ``distance`` bits apart or less.

    Below each upper node a connected set is returned as links to one member, not as all pairs.
    """
    codes = codes.select("fingerprint").distinct()
    count = codes.count()
    masks = upper_masks(distance, count)
    parts = 1 + count * len(masks) // PART_ROWS

    def search(table: pa.Table) -> pa.Table:
        codes = table.column("fingerprint").to_numpy().view(np.uint64)
        node = table.column("node").to_numpy()
        fixed = codes & np.array(masks, np.uint64)[node]
        order = np.lexsort((gray_rank(codes), fixed, node))
        codes, node, fixed = codes[order], node[order], fixed[order]
        new = np.concatenate([[True], (node[1:] != node[:-1]) | (fixed[1:] != fixed[:-1])]) if len(codes) else []
        root = _search(codes, np.cumsum(new), distance)
        linked = root != np.arange(len(root))
        ends = [pa.array(codes[at].view(np.int64)) for at in (np.flatnonzero(linked), root[linked])]
        return pa.Table.from_arrays(ends, ["a", "b"])

    number = F.explode(F.array(*(F.lit(i) for i in range(len(masks)))))
    fixed = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks))
    return (
        codes.select("fingerprint", number.alias("node"))
        .withColumn("part", F.pmod(F.xxhash64("node", F.col("fingerprint").bitwiseAND(fixed[F.col("node")])), F.lit(parts)))
        .groupBy("part")
        .applyInArrow(search, "a long, b long")
    )


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per input
    row: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` of its
    group. Null and empty texts have fingerprint zero and are linked like any other. Rows with
    a null id belong to groups but never name one, unless all its ids are null.
    """
    if not 0 <= distance < 60:
        raise ValueError("the distance is from 0 to 59 bits")
    marked = materialize(fingerprints(docs, shingle))
    groups = component_of(near_fingerprints(marked, distance)).withColumnRenamed("node", "fingerprint")
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(groups, "fingerprint", "left")
    least = materialize(least.withColumn("component", F.coalesce("component", "fingerprint")))
    named = least.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(least.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
