"""Near-duplicate texts by SimHash: fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import component_roots, min_labels, stored

SEED = 42
#: The 64 bits fall into so many blocks; two fingerprints that differ in d bits agree in at least BLOCKS - d of them.
BLOCKS = 5
EDGES = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
#: Node pairs of the trie walk that are expanded at once; more wait on a stack.
FRONTIER = 1 << 20


def simhash(data: bytes, shingle_words: int) -> int:
    """The unsigned fingerprint of one text: bit i is set if it is set in over half the shingle hashes."""
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text as a signed long.

    Words are runs without ASCII white space, lower-cased in A-Z only. A text of fewer words than a shingle
    counts as one shingle; a null text or one without words has fingerprint zero.
    """
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash((t.as_py() or "").encode(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(F.col(text) if isinstance(text, str) else text)


def trie_links(codes: np.ndarray, shared_bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct 64-bit codes that share their first bits and differ in ``max_bits`` at most.

    The sorted array is the binary trie: a node is a range of it. The walk goes down in pairs of nodes of equal
    depth, adds up the bits in which their paths differ, and drops a pair once it exceeds the budget.
    """
    if len(codes) < 2:
        return
    heads = codes >> np.uint64(64 - shared_bits)
    cuts = np.flatnonzero(np.diff(heads)) + 1
    lo, hi = np.append(0, cuts), np.append(cuts, len(codes))
    wide = hi - lo > 1
    stack = [(shared_bits, lo[wide], hi[wide], lo[wide], hi[wide], np.zeros(wide.sum(), np.int8))]
    ones = np.zeros(len(codes) + 1, np.int64)
    while stack:
        depth, a0, a1, b0, b1, spent = stack.pop()
        if not len(a0):
            continue
        if depth == 64:
            yield a0, b0
            continue
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(depth, *(x[part] for x in (a0, a1, b0, b1, spent))) for part in (slice(half), slice(half, None))]
            continue
        np.cumsum((codes >> np.uint64(63 - depth)) & np.uint64(1), out=ones[1:])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0  # of a node with itself, the pair (1, 0) repeats the pair (0, 1)
        children = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
                    tuple(x[other] for x in (am, a1, b0, bm, spent + 1))]
        merged = [np.concatenate(x) for x in zip(*children)]
        a0, a1, b0, b1, spent = merged
        keep = (a1 > a0) & (b1 > b0) & (spent <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        stack.append((depth + 1, *(x[keep] for x in merged)))


def arranged(codes: np.ndarray, first: tuple[int, ...]) -> np.ndarray:
    """The codes with the chosen blocks of bits moved to the front."""
    out = np.zeros_like(codes)
    for i in (*first, *(j for j in range(BLOCKS) if j not in first)):
        size = EDGES[i + 1] - EDGES[i]
        out = (out << np.uint64(size)) | ((codes >> np.uint64(64 - EDGES[i + 1])) & np.uint64((1 << size) - 1))
    return out


def near_links(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``code`` at ``max_bits`` or fewer differing bits.

    Fingerprints that close agree in all but ``max_bits`` blocks, so every choice of agreeing blocks is
    a key that brings them into one task, where they share a subtree of the trie. A task returns a star for
    each connected set instead of all its pairs, so a large group of near copies costs one link per member.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    choices = list(combinations(range(BLOCKS), BLOCKS - max_bits))

    def block(i: int) -> Column:
        size = EDGES[i + 1] - EDGES[i]
        return F.shiftrightunsigned("code", 64 - EDGES[i + 1]).bitwiseAND((1 << size) - 1)

    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.xxhash64(F.lit(i), *map(block, choice)).alias("key"))
                     for i, choice in enumerate(choices)))
    keyed = codes.select("code", F.explode(keys).alias("k")).select("code", "k.choice", "k.key")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        code = table["code"].to_numpy().view(np.uint64)
        choice = table["choice"].to_numpy()
        for i, first in enumerate(choices):
            own = np.unique(arranged(code[choice == i], first))
            shared = sum(EDGES[j + 1] - EDGES[j] for j in first)
            label = np.arange(len(own))
            for a, b in trie_links(own, shared, max_bits):
                label = min_labels(len(own), np.concatenate([np.arange(len(own)), a]), np.concatenate([label, b]))
            plain = restored(own, first).view(np.int64)
            linked = np.flatnonzero(label != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(plain[linked]), pa.array(plain[label[linked]])], ["a", "b"])

    return keyed.repartition("key").select("code", "choice").mapInArrow(walk, "a long, b long")


def restored(codes: np.ndarray, first: tuple[int, ...]) -> np.ndarray:
    """Undo :func:`arranged`."""
    out, at = np.zeros_like(codes), 64
    for i in (*first, *(j for j in range(BLOCKS) if j not in first)):
        size = EDGES[i + 1] - EDGES[i]
        at -= size
        out |= ((codes >> np.uint64(at)) & np.uint64((1 << size) - 1)) << np.uint64(64 - EDGES[i + 1])
    return out


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    ``component_id`` is the smallest doc_id that links of ``max_bits`` or fewer differing bits reach, the
    document itself included. ``fingerprint`` is a signed long. Repeated rows stay repeated and share a
    component; null ids never name a component unless it has no other. An empty table gives no rows.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("code")))
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("least"))
    roots = component_roots(near_links(codes.select("code"), max_bits))
    named = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "least", F.coalesce("root", "code").alias("root"))
    lowest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    members = stored(named.join(lowest, "root").select("code", "component_id"))
    return prints.join(members, "code").select("doc_id", F.col("code").alias("fingerprint"), "component_id")
