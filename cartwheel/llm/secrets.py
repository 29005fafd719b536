"""Secret scans: known patterns, and a linear-chain conditional random field for secrets that no pattern knows.

The field tags every token of a text as begin of a secret, inside or outside. It learns from excerpts of a bounded
sample: what the patterns find there, what they leave alone, and made-up secrets of many shapes planted in between,
so that it also knows secrets without a pattern.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_RUN = b"x" * 24
HEX_TABLE = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
KINDS = ("assign", "access", "hex", "crf")

#: Characters by code, all beyond ASCII as one: kind of character (tokens are runs of the first four), and letter.
CODES = 129
OTHER, LOWER, UPPER, NUMBER, SYMBOL, FOREIGN = range(6)
CLASS = np.array([LOWER if c in string.ascii_lowercase else UPPER if c in string.ascii_uppercase else NUMBER
                  if c in string.digits else SYMBOL if c in "+/_=-" else OTHER for c in map(chr, range(128))] + [FOREIGN], np.uint8)
LETTER = np.array([ord(chr(c).lower()) - 97 if CLASS[c] in (LOWER, UPPER) else -1 for c in range(CODES)])
_IS_LETTER, _IS_NUMBER = LETTER >= 0, CLASS == NUMBER
#: By pair of codes: a letter next to a digit, and a capital after a small letter.
SWITCH = ((_IS_LETTER[:, None] & _IS_NUMBER) | (_IS_NUMBER[:, None] & _IS_LETTER)).ravel()
RISE = ((CLASS == LOWER)[:, None] & (CLASS == UPPER)).ravel()
HINTS = (b"pass", b"secret", b"token", b"key", b"credential", b"auth", b"bearer", b"pwd")
#: A quoted value that a hint names.
NAMED = re.compile(r"""(pass|secret|token|key|credential|auth|bearer|pwd)[\w-]{0,12}["']?\s{0,2}[:=]\s{0,2}["']$""", re.I | re.A)
HINT_REACH = 24
OUTSIDE, BEGIN, INSIDE = range(3)
#: Texts of the sample that the field learns from.
SAMPLE_TEXTS = 4000
ALLOWED = np.array([[0, 0, -1e9], [0, 0, 0], [0, 0, 0]])  # inside never follows outside

Span = tuple[int, int, int]  # start, place in KINDS, end


def pattern_spans(text: str) -> list[Span]:
    """All matches of the known patterns, by start."""
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if HEX_RUN in text.encode().translate(HEX_TABLE):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def coded(text: str) -> np.ndarray:
    """The code of every character."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), CODES - 1).astype(np.uint8)


def tokens_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every token."""
    kind = CLASS[codes]
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (kind != OTHER) & (kind != FOREIGN)
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def new_chains(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether more than one character lies between a token and the one before."""
    return np.append(True, starts[1:] - ends[:-1] > 1)[:len(starts)]


def pair_codes(codes: np.ndarray) -> np.ndarray:
    """One number for each character and the next."""
    return codes[:-1].astype(np.int32) * CODES + codes[1:]


def letter_oddness(pairs: np.ndarray) -> np.ndarray:
    """By pair of codes, how much likelier random letters make it than texts with these counts, in hundredths of a nat.

    Few texts say little, so their values are near zero. Whole numbers add up alike at any place of a text.
    """
    a, b = np.divmod(np.flatnonzero(_IS_LETTER[:, None] & _IS_LETTER), CODES)
    seen = np.zeros((26, 26))
    np.add.at(seen, (LETTER[a], LETTER[b]), pairs[a * CODES + b])
    odd = np.log((seen.sum(axis=1, keepdims=True) + 52) / (26 * seen + 52))
    out = np.zeros(CODES * CODES, np.int32)
    out[a * CODES + b] = np.round(100 * np.clip(odd, -3, 3))[LETTER[a], LETTER[b]]
    return out


def features(text: str, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, oddness: np.ndarray) -> np.ndarray:
    """Shape and context of each token, as zeros and ones."""
    def count(marks: np.ndarray, first: int = 0) -> np.ndarray:
        total = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(marks, out=total[1 + first:])
        return total[ends] - total[starts]

    kind, pairs = CLASS[codes], pair_codes(codes)
    size, lower, upper, digits = ends - starts, count(kind == LOWER), count(kind == UPPER), count(kind == NUMBER)
    switches, rises, odd = count(SWITCH[pairs], 1), count(RISE[pairs], 1), count(oddness[pairs], 1)
    letters = lower + upper
    around = np.concatenate(([0], codes, [0]))
    ahead = around[starts]
    hinted = np.zeros(len(starts) + 1, np.int64)
    small = codes.tobytes().lower()
    for hint in HINTS:
        at = small.find(hint)
        while at >= 0:
            low, high = np.searchsorted(starts, (at + len(hint), at + HINT_REACH + 1))
            hinted[low] += 1
            hinted[high] -= 1
            at = small.find(hint, at + 1)
    fresh = new_chains(starts, ends)
    named = np.zeros(len(starts), bool)
    quoted = (ahead == 34) | (ahead == 39)
    for i in np.flatnonzero(quoted):
        named[i] = NAMED.search(text[max(0, starts[i] - 40):starts[i]]) is not None
    named = named[np.maximum.accumulate(np.where(fresh | named, np.arange(len(starts)), 0))]
    hint = np.cumsum(hinted[:-1]) > 0
    return np.stack([
        np.ones(len(starts), bool), size >= 6, size >= 8, size >= 12, size >= 16, size >= 24, size >= 36,
        digits == size, digits > 0, lower > 0, upper > 0, (lower > 0) & (upper > 1), size > letters + digits,
        (letters > 0) & (digits > 0) & (size >= 16), switches >= 3, switches >= 6, switches * 4 >= size, rises >= 2, rises >= 4,
        odd >= -100, odd >= 200, odd >= 500, odd >= 1000, odd >= 2000, odd * 2 >= 100 * letters,
        (ahead == CODES - 1) | (around[ends + 1] == CODES - 1),
        hint, hint & (size >= 10), hint & (odd >= 200), hint & (size >= 14) & (size > letters + digits),
        quoted | (ahead == 58) | (ahead == 61), ~fresh, named], axis=1)


FEATURES = 33


@dataclass
class Field:
    """Weights of the features per tag, and of each tag after each other; and the oddness of letter pairs."""

    tags: np.ndarray
    moves: np.ndarray
    oddness: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Each token's score per tag. Only a quoted value that a hint names goes on over several tokens."""
        here = rows @ self.tags
        here[..., INSIDE] -= 1e9 * (rows[..., -1] == 0)
        return here

    def decode(self, here: np.ndarray) -> list[int]:
        """The best tags of a chain between two outside tokens, by each token's score per tag (Viterbi)."""
        moves = self.moves + ALLOWED
        score, back = moves[OUTSIDE] + here[0], []
        for now in here[1:]:
            ways = score[:, None] + moves
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + now
        tag = int((score + moves[:, OUTSIDE]).argmax())
        path = [tag]
        for step in reversed(back):
            path.append(tag := int(step[tag]))
        return path[::-1]

    def open_tokens(self, here: np.ndarray) -> np.ndarray:
        """Whether a token may be part of a secret in the best tags of its chain.

        A secret can be the best choice only if it gains on the same tokens outside. The gain of each token with the
        best way into its tag bounds that, so tokens that no run of positive gain covers are outside.
        """
        moves, plain = self.moves + ALLOWED, self.moves[OUTSIDE, OUTSIDE]
        gain = (here[:, BEGIN:] + moves[:, BEGIN:].max(axis=0)).max(axis=1).astype(float) - here[:, OUTSIDE] - plain
        leaving = moves[BEGIN:, OUTSIDE].max() - plain
        total = np.append(0, np.cumsum(gain))
        most = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
        return most + leaving > -1e-6

    def secret_runs(self, here: np.ndarray, fresh: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """First token and tags of every run that may hold secrets; ``fresh`` tokens start a new chain."""
        at = np.flatnonzero(self.open_tokens(here))
        if len(at):
            for run in np.split(at, np.flatnonzero((np.diff(at) > 1) | fresh[at[1:]]) + 1):
                yield int(run[0]), self.decode(here[run])


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + np.squeeze(most, axis)


def train(examples: Counter, oddness: np.ndarray, rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Fit a field to chains by the gradient of their conditional likelihood.

    ``examples`` counts the chains; each is the bytes of its features and of its tags. Without examples all weights
    are zero, and every token is outside.
    """
    field = Field(np.zeros((FEATURES, 3)), np.zeros((3, 3)), oddness)
    by_length: dict[int, list] = {}
    for (rows, tags), times in examples.items():
        by_length.setdefault(len(tags), []).append((rows, tags, times))
    groups = [(np.frombuffer(b"".join(rows for rows, _, _ in g), np.uint8).reshape(len(g), n, FEATURES).astype(float),
               np.eye(3)[np.frombuffer(b"".join(tags for _, tags, _ in g), np.uint8).reshape(len(g), n)],
               np.array([times for _, _, times in g], float)[:, None]) for n, g in by_length.items()]
    total_times = sum(examples.values())
    mean = [np.zeros((FEATURES, 3)), np.zeros((3, 3))]
    spread = [np.zeros((FEATURES, 3)), np.zeros((3, 3))]
    for step in range(1, rounds + 1 if groups else 0):
        slopes = [-decay * total_times * field.tags, -decay * total_times * field.moves]
        moves = field.moves + ALLOWED
        for x, tagged, times in groups:
            here, n = field.scores(x), x.shape[1]
            ahead = [moves[OUTSIDE] + here[:, 0]]
            for i in range(1, n):
                ahead.append(log_sum(ahead[-1][:, :, None] + moves, 1) + here[:, i])
            after = [np.broadcast_to(moves[:, OUTSIDE], here[:, 0].shape)]
            for i in range(n - 1, 0, -1):
                after.insert(0, log_sum(moves + (here[:, i] + after[0])[:, None, :], 2))
            total = log_sum(ahead[-1] + after[-1], 1)[:, None]
            share = np.exp(np.stack(ahead, 1) + np.stack(after, 1) - total[:, :, None])
            missed = (tagged - share) * times[:, :, None]
            slopes[0] += x.reshape(-1, FEATURES).T @ missed.reshape(-1, 3)
            slopes[1][OUTSIDE] += missed[:, 0].sum(axis=0)
            slopes[1][:, OUTSIDE] += missed[:, -1].sum(axis=0)
            for i in range(1, n):
                pair = np.exp(ahead[i - 1][:, :, None] + moves + (here[:, i] + after[i])[:, None, :] - total[:, :, None])
                slopes[1] += (tagged[:, i - 1] * times).T @ tagged[:, i] - (pair * times[:, :, None]).sum(axis=0)
        for k, weights in enumerate((field.tags, field.moves)):
            slope = slopes[k] / total_times
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope * slope
            weights += rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    return field


#: Alphabets and lead-ins of the made-up secrets.
ALPHABETS = (string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase, string.ascii_uppercase + "234567",
             string.ascii_lowercase + string.digits, string.ascii_letters + string.digits,
             string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_")
LEADS = ("Authorization: Bearer ", "auth ", "credential: ", "my password is ", "key ", "secret key: ", "pwd=", "access key '")
WORDS_LEADS = ('passphrase: "', 'passphrase="', 'pass_phrase = "', "credentials: '", 'key phrase: "')
EXCERPT = 48
#: Tokens after which a chain to learn from may be cut.
LONGEST = 4


def planted(before: str, after: str, words: list[str], r: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A text with a made-up secret between two others, and where it lies: random characters or a passphrase."""
    lead = r.choice(LEADS) if r.random() < 0.5 else ""
    if len(words) > 3 and r.random() < 0.25:
        secret = r.choice("-_ ").join(r.choices(words, k=r.randint(4, 7)))
        lead = r.choice(WORDS_LEADS) if " " in secret else lead or r.choice(LEADS)
    else:
        secret = "".join(r.choices(r.choice(ALPHABETS), k=r.randint(12 if lead else 20, 48)))
    start, close = len(before) + 1 + len(lead), lead[-1:] if lead[-1:] in ("'", '"') else ""
    return f"{before} {lead}{secret}{close} {after}", [(start, start + len(secret))]


def excerpts(text: str, r: random.Random) -> list[tuple[str, list[tuple[int, int]]]]:
    """Short parts of a text with the secrets in them: around known patterns, odd tokens and any place; some planted."""
    starts, ends = tokens_of(coded(text))
    if not len(starts):
        return []

    def part(first: int, last: int) -> str:
        low, high = np.searchsorted(starts, first - EXCERPT), np.searchsorted(ends, last + EXCERPT, "right") - 1
        return text[min(first, starts[min(low, len(starts) - 1)]):max(last, ends[high])]

    known = pattern_spans(text)
    longest = int((ends - starts).argmax())
    places = [(s[0], s[2]) for s in r.sample(known, min(2, len(known)))] + [(int(starts[longest]), int(ends[longest]))]
    places += [(int(starts[i]), int(ends[i])) for i in r.choices(range(len(starts)), k=3)]
    found = []
    for piece in (part(*place) for place in places):
        values = [m.span(2) for m in ASSIGN.finditer(piece) if len(m[2]) >= 6]
        found.append((piece, values + [m.span() for pattern in (ACCESS, HEX) for m in pattern.finditer(piece)]))
    for i in r.choices(range(len(starts)), k=2):
        low, high = max(0, i - 6), min(len(starts), i + 7)
        words = [w for w in (text[a:b] for a, b in zip(starts[low:high], ends[low:high])) if w.isalpha() and len(w) > 2]
        found.append(planted(text[starts[low]:ends[i]], text[ends[i]:ends[high - 1]].lstrip(), words, r))
    return found


def labelled_chains(text: str, secrets: list[tuple[int, int]], oddness: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Features and tags of a text's chains: tokens with one character between them. Secrets do not reach further.

    Long chains are cut between tokens outside, as a chain always lies between two of those.
    """
    codes = coded(text)
    starts, ends = tokens_of(codes)
    rows = features(text, codes, starts, ends, oddness).astype(np.uint8)
    fresh = new_chains(starts, ends)
    inside = [next((s for s in secrets if s[0] < end and start < s[1]), None) for start, end in zip(starts, ends)]
    tags = [OUTSIDE if now is None else INSIDE if i and rows[i, -1] and not fresh[i] and inside[i - 1] is not None else BEGIN
            for i, now in enumerate(inside)]
    begin = 0
    for i in range(1, len(tags) + 1):
        if i == len(tags) or fresh[i] or i - begin >= LONGEST and tags[i - 1] == tags[i] == OUTSIDE:
            yield rows[begin:i].tobytes(), bytes(tags[begin:i])
            begin = i


def fit_field(docs: DataFrame, text: str = "text", texts: int = SAMPLE_TEXTS) -> Field:
    """Train a field on excerpts of the ``texts`` distinct texts with the smallest hash. A rerun gives the same field."""
    hashed = docs.select(F.col(text).alias("text")).filter("text is not null").withColumn("h", F.xxhash64("text"))
    last = hashed.select("h").distinct().orderBy("h").limit(texts).agg(F.max("h")).first()[0]
    sample = hashed.filter(F.col("h") <= F.lit(last)).distinct().sortWithinPartitions("h")
    found, pairs = [], np.zeros(CODES * CODES, np.int64)
    for row in sample.toLocalIterator():
        pairs += np.bincount(pair_codes(coded(row["text"])), minlength=CODES * CODES)
        found += excerpts(row["text"], random.Random(row["h"]))
    oddness = letter_oddness(pairs)
    return train(Counter(chain for piece, secrets in found for chain in labelled_chains(piece, secrets, oddness)), oddness)


def all_spans(text: str, field: Field) -> list[Span]:
    """Spans of the patterns, and what the field adds outside them."""
    spans, codes = pattern_spans(text), coded(text)
    starts, ends = tokens_of(codes)
    if not len(starts):
        return spans
    here = field.scores(features(text, codes, starts, ends, field.oddness).astype(float))
    added: list[list[int]] = []
    for first, tags in field.secret_runs(here, new_chains(starts, ends)):
        going = False
        for i, tag in enumerate(tags, first):
            start, end = int(starts[i]), int(ends[i])
            if tag == OUTSIDE or any(s[0] < end and start < s[2] for s in spans):
                going = False
            elif tag == INSIDE and going:
                added[-1][2] = end
            else:
                added.append([start, 3, end])
                going = True
    return sorted(spans + [tuple(a) for a in added])


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(text: Column | str, field: Field) -> Column:
    """A struct (n_assign, n_access, n_hex, base_sha256, spans) per whole text.

    Spans are written kind:start:end, in code points with the end exclusive, joined by commas in order of start and
    kind. The counts and the hash cover the patterns alone. Null texts are empty: no spans.
    """
    kind = pa.struct([*((f"n_{k}", pa.int64()) for k in KINDS[:3]), ("base_sha256", pa.string()), ("spans", pa.string())])

    def one(value: str) -> dict:
        spans = all_spans(value, field)
        base = [s for s in spans if s[1] < 3]
        return {**{f"n_{k}": sum(s[1] == i for s in base) for i, k in enumerate(KINDS[:3])},
                "base_sha256": hashlib.sha256(listed(base).encode()).hexdigest(), "spans": listed(spans)}

    @F.arrow_udf("struct<n_assign:long,n_access:long,n_hex:long,base_sha256:string,spans:string>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([one(t.as_py() or "") for t in texts], type=kind)

    return scan(F.col(text) if isinstance(text, str) else text)


def without_secrets(text: Column | str, field: Field, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping spans are replaced together. Null stays null."""
    def one(value: str | None) -> str | None:
        if value is None:
            return None
        out, at = [], 0
        for start, _, end in all_spans(value, field):
            if start >= at:
                out += [value[at:start], mark]
            at = max(at, end)
        return "".join(out) + value[at:]

    @F.arrow_udf("string")
    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([one(t.as_py()) for t in batch], type=pa.string())

    return clean(F.col(text) if isinstance(text, str) else text)
