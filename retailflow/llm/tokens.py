"""Token ids of whole text columns, for tokenizers that drop white space.

Such a tokenizer gives each run of other characters the same ids wherever it
stands, so every distinct word is encoded once per Python worker and texts are
put together from the stored ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from retailflow.llm.hashing import CHUNK_BYTES, SOLID, chunks, split_words, text_bytes

TOKENIZER = "word_bpe_49k.json"
SEPARATOR = 0  # the id that ends every document
MOST_WORDS = 1_000_000  # words remembered before the store starts anew


class Encoder:
    """Encodes texts with one tokenizer file and remembers its words."""

    _made: dict[str, Encoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The worker's encoder for a file; made on first use."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted word hashes, with the place and number of their ids
        self.start = self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        line = b" ".join(words).decode("utf-8", "replace")
        coded = self.tokenizer.encode(line, add_special_tokens=False)
        begins = np.array([a for a, _ in coded.offsets], np.int64)
        lengths = np.array([len(w.decode("utf-8", "replace")) for w in words]) + 1
        cuts = np.searchsorted(begins, np.concatenate([[0], np.cumsum(lengths)]))
        start, size = (cuts[:-1] + len(self.ids)).astype(np.int32), np.diff(cuts).astype(np.int32)
        self.ids = np.concatenate([self.ids, np.array(coded.ids, np.int32)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.start = np.concatenate([self.start, start])[order]
        self.size = np.concatenate([self.size, size])[order]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(index of the first text, ids, bounds of each text's ids), some texts at a time.

        Every text ends with the separator; null is an empty text.
        """
        data, bounds = text_bytes(texts)
        for first, last in chunks(bounds, 2 * CHUNK_BYTES):
            words = split_words(data, bounds[first:last + 1], SOLID)
            distinct, where, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.known) + len(distinct) > MOST_WORDS:
                self.forget()
            at = np.searchsorted(self.known, distinct)
            new = at == len(self.known)
            new[~new] = self.known[at[~new]] != distinct[~new]
            if new.any():
                self._learn(distinct[new], [data[words.starts[i]:words.ends[i]].tobytes() for i in where[new]])
                at = np.searchsorted(self.known, distinct)
            # One more "word" per text stands for its separator.
            ends = np.cumsum(words.counts)
            size = np.insert(self.size[at][back], ends, 1)
            start = np.insert(self.start[at][back], ends, -1)
            total = np.concatenate([[0], np.cumsum(size)])
            place = np.repeat(start - total[:-1], size) + np.arange(total[-1])
            marks = total[ends + np.arange(len(ends))]
            place[marks] = 0
            ids = self.ids[place] if len(self.ids) else np.zeros(len(place), np.int32)
            ids[marks] = SEPARATOR
            yield first, ids, np.concatenate([[0], marks + 1])


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in a folder; the environment variable TOKENIZER_DIR names the default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
