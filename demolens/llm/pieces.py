"""Token ids of whole texts from a cache of encoded pieces.

A piece is a run of white space with what follows it up to the next white space. Byte-level
tokenizers that split by the usual pattern never merge across the border between two pieces, so
texts can be encoded piece by piece, and each different piece needs to be encoded only once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from demolens.llm.words import SPACED, mix, powers

CHUNK_BYTES = 256 << 10  # text to encode at a time; keeps a worker's memory small
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
#: UTF-8 of the white space beyond ASCII, as numbers of two and of three bytes.
_WIDE_SPACES = np.array(
    [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
)


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First bytes of the pieces of consecutive texts."""
    space = ~SPACED[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    # White space may begin with a wide character; the border is before that.
    after = np.flatnonzero(begins)
    after = after[data[after - 1] >= 0x80]
    tail = sum(data[np.maximum(after - i - 1, 0)].astype(np.int64) << 8 * i for i in range(3))
    begins[after[np.isin(tail, _WIDE_SPACES) | np.isin(tail & 0xFFFF, _WIDE_SPACES)]] = False
    begins[bounds] = True
    begins[len(data)] = False
    return np.flatnonzero(begins)


class PieceCache:
    """Encodes texts with ``encode``: from a list of pieces to all their ids and how many each has.

    Holds at most ``most`` different pieces, and those of the texts at hand.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1 << 17):
        self._encode, self._most = encode, most
        self._clear()

    def _clear(self) -> None:
        #: A hash table of the pieces: each one's hash and its number in order of arrival, or -1.
        self._hashes, self._places = np.zeros(1 << 12, np.uint64), np.full(1 << 12, -1, np.int32)
        self._ids, self._first = np.empty(1 << 16, np.int32), np.zeros(1, np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece; -1 for those that are not there."""
        last = len(self._hashes) - 1
        slots = (hashes & np.uint64(last)).view(np.int64)
        places = self._places.take(slots)
        far = np.flatnonzero((self._hashes.take(slots) != hashes) & (places >= 0))
        while len(far):
            slots[far] = slots[far] + 1 & last
            at = slots[far]
            places[far] = self._places[at]
            far = far[(self._hashes[at] != hashes[far]) & (places[far] >= 0)]
        return places

    def _enter(self, hashes: np.ndarray, places: np.ndarray) -> None:
        """Put different new pieces into the table."""
        slots = (hashes & np.uint64(len(self._hashes) - 1)).view(np.int64)
        while len(slots):
            free = np.flatnonzero(self._places[slots] < 0)
            # Of several pieces for one slot, the last gets it.
            self._places[slots[free]], self._hashes[slots[free]] = places[free], hashes[free]
            left = self._places[slots] != places
            slots, hashes, places = slots[left] + 1 & len(self._hashes) - 1, hashes[left], places[left]

    def _add(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids, counts = self._encode(pieces)
        ends = self._first[-1] + np.cumsum(counts)
        if ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty(max(len(self._ids), ends[-1]), np.int32)])
        self._ids[self._first[-1] : ends[-1]] = ids
        known = len(self._first) - 1
        self._first = np.concatenate([self._first, ends])
        if 2 * (known + len(hashes)) > len(self._hashes):  # keep half of it free
            old = np.flatnonzero(self._places >= 0)
            old_hashes, old_places = self._hashes[old], self._places[old]
            size = 1 << (2 * (known + len(hashes))).bit_length()
            self._hashes, self._places = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
            self._enter(old_hashes, old_places)
        self._enter(hashes, np.arange(known, known + len(hashes), dtype=np.int32))

    def ids(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids begin and end."""
        starts = piece_starts(data, bounds)
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(bounds), np.int64)
        up, down = powers(0x9E3779B97F4A7C15, len(data))
        hashes = mix(np.add.reduceat(_BYTES.take(data) * up, starts) * down[starts], 0xE7037ED1A0B428DB)
        if len(self._first) > self._most:
            self._clear()
        place = self._find(hashes)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new, example = np.unique(hashes[missing], return_index=True)
            at = missing[example]
            ends = np.append(starts, len(data))[at + 1]
            text = data.tobytes()
            self._add(new, [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends.tolist(), strict=True)])
            place[missing] = self._find(hashes[missing])
        first = self._first.take(place)
        counts = self._first.take(place + 1) - first
        ends = np.cumsum(counts)
        ids = self._ids.take(np.repeat(first - ends + counts, counts) + np.arange(ends[-1]))
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]
