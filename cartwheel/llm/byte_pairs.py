"""Byte-level BPE: encode texts to ids and ids back to bytes, in time linear in the text.

Instead of merging pairs step by step, an encoder takes the longest token at each place and goes back where two
neighbours could not stand next to each other after all merges. The result is that of the merges.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.llm.word_ids import WordMemo

#: How a text is cut into words before each is encoded by itself.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same cut for texts within Latin-1, by a faster library: letters, numbers and white space in full.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_SPLIT = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                         rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Words, and pairs of tokens, that a task remembers.
MOST_WORDS = 500_000
MOST_PAIRS = 1_000_000
#: Characters of texts, and words of one text, that are coded at once.
RUN_CHARS = 1 << 20
RUN_WORDS = 1 << 18
#: Stands between words in the automaton's input; no byte maps to it.
BORDER = "Ā"
NEVER = float("inf")


def read_ranks(path: str) -> bytes:
    """The content of a rank file: per line a token in base64 and its rank, which is its id."""
    with open(path, "rb") as file:
        return file.read()


class BytePairs:
    """The tokens of a vocabulary as Latin-1 strings, one character per byte, and how merges join them."""

    def __init__(self, ranks: bytes) -> None:
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines}
        self.tokens = [""] * (1 + max(self.ranks.values()))
        self.shorter = [-1] * len(self.tokens)  # the longest token that a token starts with
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            if len(token) > 1:
                self.automaton.add_word(token, (len(token) - 1, rank))
                starts = (self.ranks.get(token[:end]) for end in range(len(token) - 1, 0, -1))
                self.shorter[rank] = next((start for start in starts if start is not None), -1)
        self.automaton.make_automaton()
        self.sizes = list(map(len, self.tokens))
        self.single = {chr(byte): self.ranks.get(chr(byte), -1) for byte in range(256)}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.pairs: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self.memo = WordMemo(self.encode_words, MOST_WORDS)

    def last_merge(self, token: str) -> tuple[str, str] | None:
        """The two tokens that the merges join last to make ``token``; None if they never make it."""
        if token not in self.halves:
            parts, last = list(token), ("", token)
            while len(parts) > 1:
                joined = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                i = joined.index(min(joined))
                if joined[i] == NEVER:
                    break
                last = parts[i], parts[i + 1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = last if len(parts) == 1 else None
        return self.halves[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merges can leave these tokens side by side; ``left`` is -1 for the start of a word.

        The merges that made both are undone from the latest on. If the tokens that then meet at the border could
        have been joined before the merge just undone, merging would have taken that way.
        """
        ranks, b = self.ranks, self.tokens[right]
        if left < 0 or self.last_merge(b) is None:
            return self.last_merge(b) is not None
        a, before = self.tokens[left], NEVER
        while ranks.get(a + b, NEVER) >= before:
            made_a, made_b = ranks[a] if len(a) > 1 else -1, ranks[b] if len(b) > 1 else -1
            if made_a == made_b == -1:
                return True
            if made_a > made_b:
                before, a = made_a, self.last_merge(a)[1]
            else:  # of equal ranks the merge further left comes first, hence the half step
                before, b = made_b + 0.5, self.last_merge(b)[0]
        return False

    def encode_word(self, longest: list[int], begin: int, end: int) -> list[int]:
        """Ids of the word from ``begin`` to ``end``, given the longest token that starts at each place."""
        found: list[int] = []
        at, last, token = begin, -1, longest[begin]
        dead: set[int] = set()
        sizes, shorter = self.sizes, self.shorter
        while True:
            beside = self.pairs[last]
            while token >= 0:
                to = at + sizes[token]
                if to not in dead:
                    fits = beside.get(token)
                    if fits is None:
                        fits = beside[token] = self.compatible(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                if to == end:
                    return found
                at, last, token = to, token, longest[to]
            elif found:  # no token fits here, so the last one was wrong
                dead.add(at)
                token = found.pop()
                at -= sizes[token]
                last = found[-1] if found else -1
            else:
                raise ValueError("the vocabulary lacks a byte")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and the number of ids of each."""
        if sum(map(len, self.pairs.values())) > MOST_PAIRS:
            self.pairs.clear()
        mapped = [word.encode().decode("latin-1") for word in words]
        joined = BORDER.join(mapped)
        longest = list(map(self.single.get, joined))
        for end, (back, token) in self.automaton.iter(joined):  # of tokens that start at one place, the longest ends last
            longest[end - back] = token
        ids, counts, at = [], [], 0
        for word in mapped:
            whole = self.ranks.get(word)
            new = [whole] if whole is not None else self.encode_word(longest, at, at + len(word))
            ids += new
            counts.append(len(new))
            at += len(word) + 1
        return np.array(ids, np.int32), np.array(counts, np.int64)


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> BytePairs:
    """The vocabulary and its memory of words, kept for as long as a Python worker lives."""
    return BytePairs(ranks)


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in one array, and where each id's bytes begin and how many they are."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
    return np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8), np.cumsum(sizes) - sizes, sizes


def words_of(text: str) -> list[str]:
    """The words of a text, each to be encoded by itself."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT.findall(text)
    return LATIN_SPLIT.findall(text)


def coded_runs(texts: list[str], ranks: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and number of ids per text, for runs of whole texts that are small enough to code at once."""
    memo = vocabulary(ranks).memo
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > RUN_CHARS:
            yield memo.ids(held)
            held, size = [], 0
        if len(text) > RUN_CHARS:
            words = (match.group() for match in SPLIT.finditer(text))
            parts = [memo.ids([run])[0] for run in iter(lambda: list(islice(words, RUN_WORDS)), [])]
            yield np.concatenate(parts), np.array([sum(map(len, parts))])
        else:
            held.append(words_of(text))
            size += len(text)
    if held:
        yield memo.ids(held)


def byte_pair_ids(text: Column | str, ranks: bytes) -> Column:
    """The ids of every whole text, as an array of int; ``ranks`` is the content of a rank file.

    Names of special tokens are ordinary text. Null and empty texts have no ids.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coded = list(coded_runs([t or "" for t in texts.to_pylist()], ranks))
        ids, counts = (np.concatenate(x) for x in zip(*coded)) if coded else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids, pa.int32()))

    return encode(F.col(text) if isinstance(text, str) else text)


def decoded_bytes(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that every array of ids stands for; null for a null array. Unknown ids raise an error."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        pool, begins, sizes = token_bytes(ranks)
        out = []
        for begin in range(0, len(lists), 256):
            part = lists.slice(begin, 256)
            flat = part.flatten().to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(sizes[flat]))
            source = np.repeat(begins[flat] - ends[:-1], sizes[flat]) + np.arange(ends[-1])
            data = pool[source].tobytes()
            bounds = ends[np.append(0, np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))].tolist()
            out += [data[a:b] if known else None for a, b, known in zip(bounds, bounds[1:], part.is_valid().to_pylist())]
        return pa.array(out, pa.binary())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
