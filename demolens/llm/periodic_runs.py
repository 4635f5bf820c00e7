"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a period: words that far apart are identical, several times over.

1. Every word of a run occurs in it at least once per whole period. A word that is too rare within
   its segment to be part of any run there splits the segment, and what is left is split again,
   until no segment has a rare word. Of ordinary text hardly anything is left.
2. The surviving segments are scanned for lags: the distance from each window of words to the
   next equal one. Where it stays the same, the words repeat with that period. Windows double in
   size, so that every period is found by windows that are at least as long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demolens.llm.documents import document_schema, with_document
from demolens.llm.words import SPACED, Words, text_chunks


def _sizes(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal numbers begins, and its length."""
    first = np.flatnonzero(np.diff(segments, prepend=-1))
    return first, np.diff(np.append(first, len(segments)))


def surviving_segments(words: np.ndarray, texts: np.ndarray, times: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in segments of ``shortest`` words or more where every word occurs ``times`` times, and the first place of each one's segment."""
    places, segments = np.arange(len(words)), texts
    done, starts = [places[:0]], [places[:0]]
    while len(places):
        _, which, counts = np.unique(segments * (len(words) + 1) + words[places], return_inverse=True, return_counts=True)
        rare = counts[which] < times
        first, sizes = _sizes(segments)
        splits = np.logical_or.reduceat(rare, first)
        whole = (sizes >= shortest) & ~splits
        done.append(places[np.repeat(whole, sizes)])
        starts.append(np.repeat(places[first[whole]], sizes[whole]))
        left = np.repeat((sizes >= shortest) & splits, sizes) & ~rare
        places, segments = places[left], segments[left]
        segments = np.cumsum((np.diff(places, prepend=-2) != 1) | (np.diff(segments, prepend=-1) != 0))
    done, starts = np.concatenate(done), np.concatenate(starts)
    order = np.argsort(done)
    return done[order], starts[order]


def find_periods(words: np.ndarray, texts: np.ndarray, times: int, shortest: int) -> np.ndarray:
    """All runs in consecutive texts: rows of first place, length and period, by place and then period.

    ``words`` are numbers from 0, equal for equal words; ``texts`` is the number of each one's text.
    """
    places, segments = surviving_segments(words, texts, times, shortest)
    ranks, size, found = words[places], 1, [np.empty((0, 3), np.int64)]
    while len(places):
        first, sizes = _sizes(segments)
        ends = np.repeat(first + sizes, sizes)
        at = np.flatnonzero(np.arange(len(places)) + size <= ends)
        if size > 1:  # number the windows by their two halves
            keys = ranks[at] * (ranks.max() + 1) + ranks[at + size // 2]
            ranks[at] = np.unique(keys, return_inverse=True)[1]
        at = at[np.argsort(ranks[at], kind="stable")]
        here, lag = at[:-1], np.diff(at)
        # Smaller lags were found by shorter windows; for greater ones these are too short.
        near = (ranks[at[1:]] == ranks[here]) & (lag > size // 2) & (lag <= size) & (here + lag + size <= ends[here])
        lags = np.zeros(len(places) + 1, np.int64)
        lags[here[near]] = lag[near]
        change = np.flatnonzero(np.diff(lags, prepend=0))
        period = lags[change[:-1]]
        length = np.diff(change) - 1 + period + size
        runs = (period > 0) & (length >= np.maximum(shortest, times * period))
        found.append(np.column_stack([places[change[:-1][runs]], length[runs], period[runs]]))
        long = np.repeat(sizes > times * size, sizes)
        places, segments, ranks = places[long], segments[long], ranks[long]
        size *= 2
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(docs: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """Find the runs of repeated words in every whole ``text``, and what is left with each run cut to one period.

    A run has the period q if words q apart are identical and no smaller number has that property.
    It counts if it is at least ``shortest`` words and ``times`` periods long, and is as long as
    its neighbours allow. Returns for each row of ``docs``:

    - ``document``: struct of the other columns, whatever their names;
    - ``n_words``: the words of the text, runs of characters other than ASCII white space;
    - ``runs``: array of (``start``, ``length``, ``period``) in words from 0, by start and then period;
    - ``collapsed_text``: the words, joined by single spaces, that no run holds after its first period.

    Null, empty and short texts have no runs. Rows don't affect each other, so repeated rows have
    equal results. An empty table gives an empty one.
    """
    if times < 3:
        raise ValueError("a run is three periods long or more")  # a window and its lag must fit into it

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch):
                words = Words(data, bounds, SPACED)
                texts = np.repeat(np.arange(end - row), np.diff(words.first))
                numbers = np.unique(words.hashes(), return_inverse=True)[1]
                start, length, period = find_periods(numbers, texts, times, shortest).T
                size = len(words) + 1
                again = np.bincount(start + period, minlength=size) - np.bincount(start + length, minlength=size)
                text = np.searchsorted(words.first, start, "right") - 1
                parts = {"start": start - words.first[text], "length": length, "period": period}
                runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in parts.values()], list(parts))
                columns = {
                    "document": batch.column("document").slice(row, end - row),
                    "n_words": pa.array(np.diff(words.first)),
                    "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first), pa.int32()), runs),
                    "collapsed_text": words.joined(np.cumsum(again)[:-1] == 0),
                }
                yield pa.record_batch(columns)

    docs = with_document(docs)
    runs = "array<struct<start: int, length: int, period: int>>"
    return docs.mapInArrow(find, document_schema(docs, f"n_words long, runs {runs}, collapsed_text string"))
