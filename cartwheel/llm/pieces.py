"""SentencePiece encoding and decoding of whole batches by suffix-array matching.

For a byte-pair vocabulary (pieces with distinct scores, byte fallback, white space as a prefix). The result is
that of merging pairs in the order of their scores, found without merging: a cut of a text into pieces is the merged one
if every two neighbours would also stay apart if they stood alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.llm.word_ids import WordMemo

SPACE = "▁"
NEVER = np.int64(1) << 40
#: Texts are coded in runs of about so many characters.
RUN_CHARS = 500_000
WORD_PARTS = re.compile(rf"{SPACE}*[^\W\d_]+|{SPACE}+|[^{SPACE}a-zA-ZÀ-ÿ]+|.", re.S)
#: Characters of new words that are indexed at once.
BATCH_CHARS = 100_000
CACHE = 1 << 20
#: Words that a task remembers, and as many parts of words. Fewer take less memory and more time.
MOST_WORDS = 300_000


@dataclass
class Vocabulary:
    """Pieces that texts can hold, in arrays; the last place stands for a character without a piece."""

    texts: list[str]
    ids: np.ndarray
    made_at: np.ndarray      # rank of the merge that makes a piece; -1 for single characters
    left: np.ndarray         # the two parts that this merge joins
    right: np.ndarray
    pairs: np.ndarray        # left part * len(ids) + right part of every possible merge, sorted, and its rank
    pair_rank: np.ndarray
    byte_ids: np.ndarray
    decoded: list[str]

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        """Read a model. Each piece is merged once from its characters to learn its two parts."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = len(processor)
        special = [processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) for i in range(size)]
        ids = [i for i in range(size) if not special[i]]
        texts = [processor.id_to_piece(i) for i in ids]
        place = {text: i for i, text in enumerate(texts)}
        rank = [-processor.get_score(i) for i in ids]
        order = {value: i for i, value in enumerate(sorted(set(rank)))}
        rank = [order[value] for value in rank]
        left, right, made_at = (np.full(len(ids) + 1, -1, np.int64) for _ in range(3))
        pairs = {}
        for i, text in enumerate(texts):
            for cut in range(1, len(text)):
                a, b = place.get(text[:cut]), place.get(text[cut:])
                if a is not None and b is not None:
                    pairs[a * (len(ids) + 1) + b] = rank[i]
            parts = list(text)
            while len(parts) > 1:
                joined = [(rank[place[a + b]], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in place]
                if not joined:
                    raise ValueError(f"merges never make the piece {text!r}")
                at = min(joined)[1]
                if len(parts) == 2:
                    left[i], right[i], made_at[i] = place.get(parts[0], len(ids)), place.get(parts[1], len(ids)), rank[i]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
        keys = np.array(sorted(pairs), np.int64)
        byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        return cls(texts, np.array([*ids, -1], np.int32), made_at, left, right, keys,
                   np.array([pairs[k] for k in keys.tolist()], np.int64), byte_ids,
                   ["" if special[i] else processor.id_to_piece(i).replace(SPACE, " ") for i in range(size)])

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the pieces a and b, standing alone side by side, are not merged across their border.

        Goes back in time from the finished pieces, undoing the later of the merges next to the border, and
        looks each time whether a merge across it would have come first. Of equal merges the left one comes first.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        apart, open_pairs = np.ones(len(a), bool), np.arange(len(a))
        until, on_right = np.full(len(a), NEVER), np.zeros(len(a), bool)
        while len(open_pairs):
            key = a * len(self.ids) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            across = np.where(self.pairs[at] == key, self.pair_rank[at], NEVER + 1)
            merged = (across < until) | (on_right & (across == until))
            apart[open_pairs[merged]] = False
            made_a, made_b = self.made_at[a], self.made_at[b]
            keep = ~merged & ((made_a >= 0) | (made_b >= 0))
            on_right = made_b >= made_a
            until = np.where(on_right, made_b, made_a)
            a, b = np.where(on_right, a, self.right[a]), np.where(on_right, self.left[b], b)
            a, b, until, on_right, open_pairs = (x[keep] for x in (a, b, until, on_right, open_pairs))
        return apart


class Matcher:
    """Codes words by a vocabulary."""

    def __init__(self, vocabulary: Vocabulary, most_words: int = MOST_WORDS) -> None:
        self.v = vocabulary
        self.letters = np.unique(np.array([ord(c) for text in vocabulary.texts for c in text], np.uint32))
        self.lengths = np.array([len(text) for text in vocabulary.texts])
        self.spelled = np.full((len(vocabulary.texts), self.lengths.max()), -1, np.int64)
        flat = np.searchsorted(self.letters, np.frombuffer("".join(vocabulary.texts).encode("utf-32-le"), np.uint32))
        self.spelled[np.arange(self.spelled.shape[1]) < self.lengths[:, None]] = flat
        self.asked = np.full(CACHE, -1, np.int64)
        self.answer = np.zeros(CACHE, bool)
        self.inside = {text[i:i + 2] for text in vocabulary.texts for i in range(len(text) - 1)}
        self.parts = WordMemo(self.encode, most_words)
        self.memo = WordMemo(lambda words: self.parts.ids([self.parts_of(word) for word in words]), most_words)

    def parts_of(self, word: str) -> list[str]:
        """Cut a word where no piece holds the two characters at the cut side by side."""
        parts = WORD_PARTS.findall(word)
        if len(parts) == 1:
            return parts
        out = [parts[0]]
        for part in parts[1:]:
            if out[-1][-1] + part[0] in self.inside:
                out[-1] += part
            else:
                out.append(part)
        return out

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a piece occurs: positions and pieces. ``codes`` are places in ``letters``, -1 elsewhere.

        Sorts all suffixes as far as the longest piece reaches, several characters in one number, then finds the
        range of suffixes that begin with each piece by bisection.
        """
        depth = self.spelled.shape[1]
        used = np.unique(codes[codes >= 0])
        dense = np.zeros(len(self.letters) + 1, np.int64)
        dense[used] = np.arange(1, len(used) + 1)
        bits = max(1, int(len(used)).bit_length())
        per_key = 62 // bits
        text = np.concatenate([dense[codes], np.zeros(depth + per_key, np.int64)])

        def packed(columns: list[np.ndarray]) -> np.ndarray:
            out = np.zeros_like(columns[0])
            for column in columns:
                out = (out << bits) | column
            return out

        starts = range(0, depth, per_key)
        keys = [packed([text[i + j:i + j + len(codes)] for j in range(per_key)]) for i in starts]
        order = np.lexsort(keys[::-1])
        keys = [key[order] for key in keys]
        known = np.flatnonzero(((self.spelled < 0) | (dense[self.spelled] > 0)).all(axis=1))
        spelled = np.where(self.spelled[known] >= 0, dense[self.spelled[known]], 0)
        beyond = np.where(self.spelled[known] >= 0, spelled, (1 << bits) - 1)
        column = lambda m, fill, i: m[:, i] if i < depth else np.full(len(m), fill, np.int64)
        bound = lambda m, fill: [packed([column(m, fill, i + j) for j in range(per_key)]) for i in starts]

        def bisect(wanted: list[np.ndarray], after: bool) -> np.ndarray:
            low, high = np.zeros(len(known), np.int64), np.full(len(known), len(order))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(order) - 1)
                less, same = np.zeros(len(known), bool), np.ones(len(known), bool)
                for key, value in zip(keys, wanted):
                    there = key[middle]
                    less |= same & (there < value)
                    same &= there == value
                less |= same & after
                less &= low < high
                low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
            return low

        low, high = bisect(bound(spelled, 0), False), bisect(bound(beyond, (1 << bits) - 1), True)
        counts = high - low
        ends = np.cumsum(counts)
        where = np.repeat(low - (ends - counts), counts) + np.arange(int(ends[-1]) if len(ends) else 0)
        return order[where], np.repeat(known, counts)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`Vocabulary.stay_apart`, with a memory of earlier answers."""
        key = a.astype(np.int64) * len(self.v.ids) + b
        slot = (key * 0x9E3779B1 >> 12) & (CACHE - 1)
        new = np.flatnonzero(self.asked[slot] != key)
        out = self.answer[slot]
        if len(new):
            out[new] = self.v.stay_apart(a[new], b[new])
            self.asked[slot[new]], self.answer[slot[new]] = key[new], out[new]
            # Two new pairs may share a slot: only the one whose key stayed may leave its answer.
            lost = new[self.asked[slot[new]] != key[new]]
            self.asked[slot[lost]] = -1
        return out

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words and the number of ids of each."""
        sizes = np.cumsum([len(w) + 1 for w in words])
        cuts = np.unique(np.searchsorted(sizes, np.arange(BATCH_CHARS, (sizes[-1] if words else 0) + BATCH_CHARS, BATCH_CHARS)))
        parts = [self._encode(part) for a, b in zip([0, *(cuts + 1)], [*(cuts + 1)]) if (part := words[a:b])]
        return (np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])) if parts else (
            np.zeros(0, np.int32), np.zeros(0, np.int64))

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        begins = ends - lengths
        codes = np.searchsorted(self.letters, text)
        codes[self.letters[np.minimum(codes, len(self.letters) - 1)] != text] = -1
        codes[ends] = -1
        begin, piece = self.occurrences(codes)
        unknown = np.setdiff1d(np.flatnonzero(codes < 0), ends)
        begin = np.concatenate([begin, unknown])
        piece = np.concatenate([piece, np.full(len(unknown), len(self.v.texts))])
        end = begin + np.append(self.lengths, 1)[piece]
        # Sort the edges by how far into their word they end, and relax all words together.
        far = end - np.repeat(begins, lengths + 1)[begin]
        order = np.argsort(far.astype(np.uint16) if len(far) and far.max() < 1 << 16 else far, kind="stable")
        begin, piece, end = begin[order].astype(np.int32), piece[order].astype(np.int32), end[order].astype(np.int32)
        steps = np.flatnonzero(np.diff(far[order], prepend=-1, append=-1))
        last, came = np.full(len(text), -2, np.int32), np.zeros(len(text), np.int32)
        last[begins] = -1
        for a, b in zip(steps, steps[1:]):
            before = last[begin[a:b]]
            good = before == -1
            inner = np.flatnonzero(before >= 0)
            good[inner] = self.apart(before[inner], piece[a:b][inner])
            to = end[a:b][good]
            last[to], came[to] = piece[a:b][good], begin[a:b][good]
        found, owner, at, open_words = [], [], ends.copy(), np.arange(len(words))
        while True:
            going = at > begins[open_words]
            at, open_words = at[going], open_words[going]
            if not len(at):
                break
            found.append(at)
            owner.append(open_words)
            at = came[at]
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        at = np.sort(np.concatenate(found))
        ids = self.v.ids[last[at]]
        word = np.searchsorted(ends, at)
        if not (ids < 0).any():
            return ids, np.bincount(word, minlength=len(words))
        spread = [[i] if i >= 0 else self.v.byte_ids[list(chr(text[p - 1]).encode())] for i, p in zip(ids.tolist(), at)]
        sizes = np.fromiter(map(len, spread), np.int64, len(spread))
        return np.concatenate(spread).astype(np.int32), np.bincount(word, sizes, len(words)).astype(np.int64)


def words_of(text: str) -> list[str]:
    """Cut a text before every run of blanks; no piece reaches across such a cut. A first blank is added."""
    if not text:
        return []
    parts = text.replace(SPACE, " ").split(" ")
    if "" not in parts:
        return [SPACE + part for part in parts]
    words, blanks = [], ""
    for part in parts:
        blanks += SPACE
        if part:
            words.append(blanks + part)
            blanks = ""
    return words + [blanks] * bool(blanks)


class Decoder:
    """Turns ids back into texts, many at a time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.decoded = vocabulary.decoded
        self.bytes_of = {int(i): bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.is_byte = np.isin(np.arange(len(self.decoded)), vocabulary.byte_ids)
        self.counts = np.array([len(text) for text in self.decoded])
        self.begins = np.cumsum(self.counts) - self.counts
        self.pool = np.frombuffer("".join(self.decoded).encode("utf-32-le"), np.uint32)

    def one(self, ids: list[int]) -> str:
        """The text of some ids, without the blank that encoding adds. Bytes that are no UTF-8 become U+FFFD."""
        parts = (self.bytes_of.get(i) or self.decoded[i].encode() for i in ids)
        return b"".join(parts).decode(errors="replace")[1:]

    def many(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of consecutive runs of ids; those with pieces for single bytes are decoded one by one."""
        sizes = self.counts[ids]
        ends = np.cumsum(sizes)
        source = np.repeat(self.begins[ids] - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
        everything = self.pool[source].tobytes().decode("utf-32-le")
        bounds = np.append(0, np.cumsum(counts))
        chars = np.append(0, ends)[bounds].tolist()
        odd = np.diff(np.append(0, np.cumsum(self.is_byte[ids]))[bounds]) > 0
        return [self.one(ids[bounds[i]:bounds[i + 1]].tolist()) if odd[i] else everything[chars[i] + 1:chars[i + 1]]
                for i in range(len(counts))]


MATCHERS: dict[tuple[bytes, int], tuple[Matcher, Decoder]] = {}


def tools(name: bytes, vocabulary: Vocabulary, most_words: int) -> tuple[Matcher, Decoder]:
    """The matcher and decoder of a model; the last ones stay for as long as a Python worker lives, with their memory."""
    key = name, most_words
    if key not in MATCHERS:
        MATCHERS.clear()
        MATCHERS[key] = Matcher(vocabulary, most_words), Decoder(vocabulary)
    return MATCHERS[key]


def runs(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in runs of about RUN_CHARS characters, one run at a time in memory. Null texts are empty."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def piece_ids(text: Column | str, model: bytes, most_words: int = MOST_WORDS) -> Column:
    """A struct (ids, decoded_same) per text: its ids, and whether decoding them gives the text back.

    Whole texts are coded. A null or empty text has no ids. U+2581 in a text is decoded as a blank.
    """
    vocabulary, name = Vocabulary.load(model), hashlib.md5(model).digest()
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded_same", pa.bool_())])

    @F.arrow_udf("struct<ids:array<int>,decoded_same:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        matcher, decoder = tools(name, vocabulary, most_words)
        found, sizes, same = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], []
        for run in runs(texts):
            ids, counts = matcher.memo.ids([words_of(t) for t in run])
            same += [decoded == t for decoded, t in zip(decoder.many(ids, counts), run)]
            found.append(ids)
            sizes.append(counts)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(found)))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], fields=list(kind))

    return encode(F.col(text) if isinstance(text, str) else text)
