"""Words and word windows of whole texts, found on Arrow's UTF-8 buffers with numpy.

A batch of texts is handled as one byte array, so no Python string is made for a word.
Hashes are sums of random values times powers of an odd number, modulo 2**64: the hash of
any window comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20


def _is_word(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words between ASCII white space.
SPACED = _is_word(bytes([0x20, *range(0x09, 0x0E)]))
#: Words of ASCII letters, ASCII digits and any characters beyond ASCII.
ALPHANUMERIC = _is_word(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Maps A-Z to a-z and leaves other bytes.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_random = np.random.default_rng(20240229)
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_STEPS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


@lru_cache(maxsize=8)
def _powers(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse modulo 2**64."""
    both = []
    for base in (step, pow(step, -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def powers(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As many powers as asked for, from a cached table whose size is a power of two."""
    up, down = _powers(step, 1 << max(16, int(size).bit_length()))
    return up[:size], down[:size]


def mix(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of consecutive texts: byte ranges, and where each text's words begin."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray):
        inside = is_word[data]
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        full = bounds[:-1] < bounds[1:]
        before[bounds[:-1][full]] = False
        after[bounds[1:][full] - 1] = False
        self.data = data
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        #: Words of text i are first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, bounds)
        self._is_word = is_word

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self):
            return np.empty(0, np.uint64)
        up, down = powers(_STEPS[0], len(self.data))
        values = np.where(self._is_word, _BYTES, np.uint64(0))[self.data] * up
        return mix(np.add.reduceat(values, self.starts) * down[self.starts], 0xE7037ED1A0B428DB)

    def room(self, size: int) -> np.ndarray:
        """Whether a window of so many words that begins at each word ends in the same text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(len(self)) + size <= last

    def window(self, at: int, size: int) -> bytes:
        """The ``size`` words from one on, with a single space between them."""
        ends = self.ends[at : at + size].tolist()
        return b" ".join(
            self.data[start:end].tobytes() for start, end in zip(self.starts[at : at + size].tolist(), ends, strict=True)
        )

    def joined(self, kept: np.ndarray) -> pa.StringArray:
        """Each text's kept words, with a single space between them."""
        starts, ends = self.starts[kept], self.ends[kept]
        first = np.concatenate([[0], np.cumsum(kept)])[self.first]
        spaced = np.ones(len(starts), bool)  # all but the last word of each text
        spaced[first[1:][first[1:] > first[:-1]] - 1] = False
        data = self.data.copy()
        data[ends[spaced]] = 0x20
        ends = ends + spaced
        edges = np.zeros(len(data) + 1, np.int8)
        edges[starts] += 1
        edges[ends] -= 1
        out = data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])[first].astype(np.int32)
        return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets), pa.py_buffer(out))


def window_hashes(words: np.ndarray, size: int, which: int = 1) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each word on; ``which`` picks one of two."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    up, down = powers(_STEPS[which], len(words))
    if which > 1:
        words = mix(words, 0x8EBC6AF09C88C6E3)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
    return mix((sums[size:] - sums[:count]) * down[:count], 0x589965CC75374CC3)


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", most: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a batch with about ``most`` bytes of text, as (first row, end row, bytes, bounds).

    Null texts are empty. Bounds are each text's byte offsets within the part.
    """
    texts = batch.column(column)
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
