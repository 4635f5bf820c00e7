"""Fast encoding with byte-level tokenizers of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os

import numpy as np
from tokenizers import Tokenizer

GROUP = 2000  # pieces encoded as one text


class ByteLevel:
    """Encodes pieces of text, as ``PieceCache`` cuts them, with a tokenizer's JSON description.

    Pieces that begin with white space and end without are joined into longer texts, which the
    library encodes much faster than many short ones; the lengths of the tokens tell whose they are.
    """

    def __init__(self, description: str):
        parts = json.loads(description)
        splits = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if parts["normalizer"] or not splits.items() <= (parts["pre_tokenizer"] or {}).items():
            raise ValueError("only byte-level tokenizers that split by the usual pattern are supported")
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.encode_special_tokens = True  # as ordinary text
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self._bytes = np.zeros(self.size, np.int64)
        # A token is written with one character for each of its bytes.
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and the number of each piece's ids."""
        texts: list[list[str]] = [[]]
        joins = False
        for piece in pieces:
            inner = piece[0] in " \t\n\v\f\r" and not piece[-1].isspace()
            if not (inner and joins) or len(texts[-1]) == GROUP:
                texts.append([])
            texts[-1].append(piece)
            joins = not piece[-1].isspace()
        found = self._tokenizer.encode_batch_fast(["".join(text) for text in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.int32) for x in found])
        ends = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum([len(p.encode()) for p in pieces])) + 1
        return ids, np.diff(ends, prepend=0)
