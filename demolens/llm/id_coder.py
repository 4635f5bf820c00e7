"""An adaptive context-mixing range coder for token ids, run on many blocks at once.

Ids are cut into blocks. Every block is coded on its own, from a model that knows nothing, so any
block can be decoded alone. Three predictions compete for each id:

- order 2: the id that followed the last two ids when they last stood together;
- order 1: the id that last followed the last id;
- order 0: how often each id occurred in the block so far, up to the last power of two; an id
  that did not occur may be any.

Each gets a share of the code space. Shares are learnt as coding goes on, from how often each
prediction came true when it was trusted as much as now. Coder and decoder learn the same.

All blocks advance together by one id at a time, each a lane of numpy arrays. The coder knows all
ids beforehand, so it leaves to these steps only what depends on the step before.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np

BLOCK = 2048  # ids in a block
SPACE = 24  # bits of the code space that predictions share
WHOLE = 1 << SPACE
UNIT = SPACE - 12  # shares are counted in 1/4096 of it
LEAST = 1 << 18  # code space always left for ids that are new, and as much for those that are not
SLOTS = 10  # bits of the hash tables of contexts
FIRST = 32  # ids after which order 0 begins
LOW_RANGE = np.uint64(1 << 40)
MAX_ID = 1 << 18
STRETCH = 2 * FIRST  # places that the coder prepares together
#: Numbers for unsigned arrays; making them anew in each step would take longer than the sums.
ONE_64, FOUR, SPACE_64, TOP, TOP_UNIT = (np.uint64(n) for n in (1, 4, SPACE, 48, 1 << 48))
HASH_SHIFT, LAST_IN_ONE, LAST_IN_TWO, BEFORE_IN_TWO = (
    np.uint32(n) for n in (32 - SLOTS, 0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
)

TWO, ONE, OLD, NEW = range(4)  # by which prediction an id came: order 2, order 1, order 0, none
EACH = 1 | 1 << 16 | 1 << 32  # the shares of order 2, order 1 and new ids are 16 bits each of one number
GAINS = np.array([248, 248 << 16, 0, 248 << 32])  # what a share gains when its prediction comes true


class _Contexts:
    """For each lane, what last followed each last id (order 1) and each last two (order 2)."""

    def __init__(self, lanes: int):
        self.table = np.zeros(2 * lanes << SLOTS, np.int32)  # id * 4 + trust
        self.slots = np.arange(2 * lanes) << SLOTS
        self.hashes, self.before = np.zeros((2, lanes), np.uint32), np.zeros(lanes, np.uint32)

    def predict(self) -> np.ndarray:
        """The entries of both orders."""
        self.at = self.slots + (self.hashes >> HASH_SHIFT).reshape(-1)
        return self.table.take(self.at).reshape(2, -1)

    def learn(self, entries: np.ndarray, ids: np.ndarray) -> None:
        """A prediction that came true is trusted more, up to 3; another id takes its place at 0."""
        first = ids << 2
        trust = entries - first  # of the same id: 0 to 3
        same = trust.view(np.uint32) < 4
        trust += 1
        np.minimum(trust, 3, out=trust)
        trust *= same
        trust += first
        self.table[self.at] = trust.reshape(-1)
        last = ids.view(np.uint32)
        np.multiply(last, LAST_IN_ONE, out=self.hashes[0])
        np.add(last * LAST_IN_TWO, self.before, out=self.hashes[1])
        self.before = last * BEFORE_IN_TWO


class _Shares:
    """For each lane, the shares of the code space by how far the predictions are trusted."""

    def __init__(self, lanes: int):
        trust = np.arange(32)
        first = (64 + 700 * (trust >> 2 & 3)) + (64 + 250 * (trust & 3) << 16) + (500 << 32)
        self.table, self.rows = np.tile(first, lanes), np.arange(lanes, dtype=np.int32) << 5

    def places(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Where the shares are that hold for some entries of both orders."""
        same = (one ^ two) < 4
        return ((same * np.int32(4) + (two & 3)) << 2) + (one & 3) + self.rows

    def learn(self, at: np.ndarray, shares: np.ndarray, gains: np.ndarray) -> None:
        """Shares move a sixteenth of the way; together they stay below 4096 - 128."""
        self.table[at] = shares - (shares + 15 * EACH >> 4 & 0xFFF * EACH) + gains


def _borders(shares: np.ndarray, steps: np.ndarray, vocabulary: int) -> tuple[np.ndarray, ...]:
    """Where order 2, order 1 and order 0 end in the code space, and the size of one new id."""
    after_two = (shares & 0xFFFF) + 1 << UNIT
    after_one = after_two + ((shares >> 16 & 0xFFFF) + 1 << UNIT)
    step = steps.take(shares >> 32)
    return after_two, after_one, WHOLE - step * vocabulary, step


def _steps(vocabulary: int) -> np.ndarray:
    """The code space of one new id, by the share of all."""
    return ((np.arange(4096) << UNIT) + LEAST) // vocabulary


class _Interval:
    """The range coder's interval of each lane, and where its next 16 bits are in ``words``."""

    def __init__(self, words: np.ndarray, used: int):
        self.words = words.reshape(-1)
        self.at = np.arange(len(words)) * words.shape[1] + used
        self.low, self.range = np.zeros(len(words), np.uint64), np.full(len(words), 2**64 - 1, np.uint64)

    def narrow(self, part: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Take a part of the interval; returns how far its lower end moved."""
        moved = part * start
        self.low += moved
        self.range = part * size
        return moved

    def shift(self, move: Callable[[slice | np.ndarray, np.ndarray, np.ndarray], None]) -> None:
        """Move narrow intervals on by 16 bits until none is.

        ``move`` gets the lanes at hand, their lower ends and whether each moves (1) or not (0).
        """
        lanes, low, width = slice(None), self.low, self.range
        while True:
            narrow = width < LOW_RANGE
            # A narrow interval across a border of the upper 16 bits is cut there.
            across = np.flatnonzero(((low ^ (low + width - ONE_64)) >= TOP_UNIT) & narrow)
            if len(across):
                width[across] = (~low[across] + ONE_64) & (LOW_RANGE - ONE_64)
            moves = narrow.astype(np.uint64)
            move(lanes, low, moves)
            bits = moves << FOUR
            self.low[lanes], self.range[lanes] = low << bits, width << bits
            self.at[lanes] += moves.view(np.int64)
            lanes = np.flatnonzero(self.range < LOW_RANGE)
            if not len(lanes):
                return
            low, width = self.low[lanes], self.range[lanes]


def _levels() -> list[int]:
    """The places at which order 0 takes in the ids before."""
    return [1 << bit for bit in range(FIRST.bit_length() - 1, BLOCK.bit_length() - 1)]


def _runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal ids begin in rows of sorted ids, all rows in one, and how long they are."""
    new = np.ones(ids.shape, bool)
    np.not_equal(ids[:, 1:], ids[:, :-1], out=new[:, 1:])
    starts = np.flatnonzero(new)
    return starts, np.diff(starts, append=ids.size)


def _ranks(table: np.ndarray) -> np.ndarray:
    """For each place and lane, how many ids that order 0 knows are smaller, * 4096, and how many are not larger."""
    lanes = len(table)
    out, rows = np.empty(table.shape, np.int32), np.arange(lanes)[:, None] * BLOCK
    ids = np.sort(table * BLOCK + np.arange(BLOCK, dtype=np.int32), axis=1)
    for level in reversed(_levels()):
        if 2 * level < BLOCK:
            ids = ids[(ids & BLOCK - 1) < 2 * level].reshape(lanes, -1)
        places = ids & BLOCK - 1
        known = places < level
        upto = np.cumsum(known, axis=1, dtype=np.int32)
        starts, sizes = _runs(ids // BLOCK)
        smaller = upto.reshape(-1)[starts] - known.reshape(-1)[starts]
        ranks = upto + np.repeat(smaller << 12, sizes).reshape(lanes, -1)
        # What this puts at the places before, the next levels replace.
        out.reshape(-1)[(places + rows).reshape(-1)] = ranks.reshape(-1)
    out[:, :FIRST] = 0
    return np.ascontiguousarray(out.T)


def _history(ids: np.ndarray) -> np.ndarray:
    """Each lane's ids in order, * 2**24, with where the run of equal ids around each begins, * 4096, and ends."""
    lanes, count = ids.shape
    ids = np.sort(ids, axis=1)
    starts, sizes = _runs(ids)
    first = starts & count - 1  # a power of two
    return np.repeat((ids.reshape(-1)[starts].astype(np.int64) << 24) + (first << 12) + first + sizes, sizes)


def encode_ids(ids: np.ndarray, vocabulary: int) -> tuple[list[bytes], list[int]]:
    """The coded blocks of some ids, each below ``vocabulary``, and the CRC-32 of each block's ids."""
    if not len(ids):
        return [], []
    if not 0 <= ids.min() <= ids.max() < vocabulary <= MAX_ID:
        raise ValueError("ids are from 0 to below the size of the vocabulary")
    blocks = -(-len(ids) // BLOCK)
    table = np.zeros((blocks, BLOCK), np.int32)
    table.reshape(-1)[: len(ids)] = ids
    checks = [zlib.crc32(ids[i : i + BLOCK].astype("<u4")) for i in range(0, len(ids), BLOCK)]
    ranks, across = _ranks(table), np.ascontiguousarray(table.T)
    contexts, shares, steps = _Contexts(blocks), _Shares(blocks), _steps(vocabulary)
    words = np.zeros((blocks, 2 * BLOCK + 8), np.uint16)
    interval = _Interval(words, 0)

    def move(lanes: slice | np.ndarray, low: np.ndarray, _) -> None:
        interval.words[interval.at[lanes]] = low >> TOP

    for place in range(0, BLOCK, STRETCH):
        own, rank = across[place : place + STRETCH], ranks[place : place + STRETCH]
        entries = np.empty((STRETCH, 2, blocks), np.int32)
        for i in range(STRETCH):
            entries[i] = contexts.predict()
            contexts.learn(entries[i], own[i])
        one, two = entries[:, 0], entries[:, 1]
        lower, upper = rank >> 12, rank & 4095
        is_two = two >> 2 == own
        is_one = (one >> 2 == own) & ~is_two
        is_new = (lower == upper) & ~is_two & ~is_one
        kinds = OLD - 2 * is_two - is_one + is_new
        at, gains = shares.places(one, two), GAINS.take(kinds)
        held = np.empty((STRETCH, blocks), np.int64)
        for i in range(STRETCH):
            held[i] = shares.table.take(at[i])
            shares.learn(at[i], held[i], gains[i])
        after_two, after_one, new, step = _borders(held, steps, vocabulary)
        # From FIRST on, the last power of two up to a place is the same in a whole stretch.
        bits = max(place, FIRST).bit_length() - 1
        seen = new - after_one
        start = after_one + (lower * seen >> bits)
        size = after_one + (upper * seen >> bits) - start
        is_old = ~(is_two | is_one | is_new)
        start = start * is_old + after_two * is_one + (new + own * step) * is_new
        size = size * is_old + after_two * is_two + (after_one - after_two) * is_one + step * is_new
        start, size = start.view(np.uint64), size.view(np.uint64)
        for i in range(STRETCH):
            interval.narrow(interval.range >> SPACE_64, start[i], size[i])
            interval.shift(move)
    # The least multiple of 2**40 in the interval ends the block in 32 bits.
    final = (interval.low + LOW_RANGE - ONE_64) >> np.uint64(40)
    interval.words[interval.at] = final >> np.uint64(8)
    interval.words[interval.at + 1] = (final & np.uint64(255)) << np.uint64(8)
    used = interval.at - np.arange(blocks) * words.shape[1]
    return [row[: n + 2].astype(">u2").tobytes() for row, n in zip(words, used.tolist(), strict=True)], checks


def decode_ids(blocks: list[bytes], checks: list[int], count: int, vocabulary: int) -> np.ndarray:
    """The ``count`` ids of coded blocks; raises ValueError if one doesn't match its checksum."""
    if not blocks:
        return np.empty(0, np.int32)
    lanes = len(blocks)
    # Four words of zeros follow each block, and as many more as the decoder may ask for.
    words = np.zeros((lanes, max(map(len, blocks)) // 2 + 8), ">u2")
    for row, block in zip(words, blocks, strict=True):
        row[: len(block) // 2] = np.frombuffer(block, ">u2")
    # The coded number, from the interval's lower end on.
    code = sum(words[:, i].astype(np.uint64) << np.uint64(48 - 16 * i) for i in range(4))
    words = words.astype(np.uint16)
    contexts, shares, steps = _Contexts(lanes), _Shares(lanes), _steps(vocabulary)
    interval = _Interval(words, 4)
    across = np.zeros((BLOCK, lanes), np.int32)
    level, bits, history = 1, 0, np.ones(lanes, np.int64)
    lane = rows = np.arange(lanes)
    # By order 2, order 1 and order 0: where the id's part of the code space starts and stops, and the id.
    starts, stops, choices = (np.zeros((3, lanes), kind) for kind in (np.int64, np.int64, np.int32))

    def move(lanes: slice | np.ndarray, _, moves: np.ndarray) -> None:
        following = interval.words.take(interval.at[lanes], mode="clip").astype(np.uint64)
        code[lanes] = (code[lanes] << (moves << FOUR)) + following * moves

    levels = _levels()
    for place in range(BLOCK):
        if place in levels:
            level, bits = place, place.bit_length() - 1
            history, rows = _history(np.ascontiguousarray(across[:place].T)), lane * place
        entries = contexts.predict()
        at = shares.places(entries[0], entries[1])
        held = shares.table.take(at)
        after_two, after_one, new, step = _borders(held, steps, vocabulary)
        part = interval.range >> SPACE_64
        value = np.minimum((code // part).view(np.int64), WHOLE - 1)
        seen = new - after_one
        order = (((value - after_one + 1 << bits) - 1) / seen).astype(np.int64)
        found = history.take(rows + np.minimum(np.maximum(order, 0), level - 1))
        starts[ONE], starts[OLD] = after_two, after_one + ((found >> 12 & 4095) * seen >> bits)
        stops[TWO], stops[ONE], stops[OLD] = after_two, after_one, after_one + ((found & 4095) * seen >> bits)
        choices[TWO], choices[ONE], choices[OLD] = entries[1] >> 2, entries[0] >> 2, found >> 24
        kinds = np.add(value >= after_two, value >= after_one, dtype=np.int64)
        pick = kinds * lanes + lane
        start, ids = starts.take(pick), choices.take(pick)
        size = stops.take(pick) - start
        gains = GAINS.take(kinds)
        if len(fresh := np.flatnonzero(value >= new)):
            own_step, own_new = step[fresh], new[fresh]
            own = (value[fresh] - own_new) // own_step
            ids[fresh], start[fresh], size[fresh], gains[fresh] = own, own_new + own * own_step, own_step, GAINS[NEW]
        across[place] = ids
        contexts.learn(entries, ids)
        shares.learn(at, held, gains)
        code -= interval.narrow(part, start.view(np.uint64), size.view(np.uint64))
        interval.shift(move)
    ids = across.T.reshape(-1)[:count]
    for i, check in enumerate(checks):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4")) != check:
            raise ValueError(f"block {i} is damaged: its ids do not match their checksum")
    return ids
