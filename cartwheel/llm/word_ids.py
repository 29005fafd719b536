"""Token ids of many texts, coding every distinct word once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class Places(dict):
    """Numbers words in the order in which they are first asked for, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = place = len(self)
        return place


class WordMemo:
    """Remembers the ids of words. ``encode`` gives all ids of a list of new words, and the number of ids of each."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_words: int = 1_000_000) -> None:
        self.encode, self.most_words = encode, most_words
        self.clear()

    def clear(self) -> None:
        self.places = Places()
        self.counts = np.zeros(1024, np.int64)
        self.begins = np.zeros(1024, np.int64)
        self.pool = np.zeros(1024, np.int32)
        self.used = 0

    def _learn(self, words: list[str]) -> None:
        known, (ids, counts) = len(self.places) - len(words), self.encode(words)
        while len(self.places) > len(self.counts):
            self.counts, self.begins = (np.concatenate([x, np.zeros_like(x)]) for x in (self.counts, self.begins))
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.counts[known:known + len(words)] = counts
        self.begins[known:known + len(words)] = self.used + np.cumsum(counts) - counts
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)

    def ids(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, given as lists of words, in one array, and the number of ids of each text."""
        if len(self.places) > self.most_words:
            self.clear()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        place = np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
        if self.places.new:
            self._learn(self.places.new)
            self.places.new = []
        counts = self.counts[place]
        ends = np.cumsum(counts)
        shift = (self.begins[place] - (ends - counts)).astype(np.int32)  # a run of texts and the pool stay below 2 ** 31 ids
        source = np.repeat(shift, counts) + np.arange(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
        bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes))]
        return self.pool[source], np.diff(bounds)
