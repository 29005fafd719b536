"""Remove passages that occur more than once, byte for byte, with suffix arrays over the places that can repeat.

A passage of LENGTH bytes holds, among its strings of ANCHOR bytes, one with the smallest hash: its anchor. Equal
passages have equal anchors, so only passages around anchors that occur again need sorting. Stretches that repeat
whole are told by a cryptographic digest of their bytes; where a repeat begins or ends, a suffix array says which
passages are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import broadcast_if_small, stored

LENGTH = 400
ANCHOR = 128
#: Passage starts of one text that are hashed at once.
PART = 1 << 22
#: Bytes that are sorted at once. Groups of stretches with more are first split by what they have in common.
SORT_BYTES = 1 << 18
SPLIT = 7

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LETTERS = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


class Powers:
    """Powers of the hash's factor and of its inverse, as many as were needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            full = lambda factor: np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, factor)]), dtype=np.uint64)
            self.up, self.down = full(FACTOR), full(INVERSE)
        return self.up, self.down


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def stretches(text: np.ndarray, powers: Powers, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut the passage starts of a text into stretches with one anchor each.

    Returns each stretch's anchor hash, digest of all its bytes, first passage start, number of starts, and the
    distance from its first start to the anchor. Anchor hashes only bring stretches together; digests tell them apart.
    """
    starts = len(text) - length + 1
    up, down = powers.to(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(LETTERS[text] * up[:len(text)], out=sums[1:])
    grams = mixed((sums[anchor:] - sums[:-anchor]) * down[:len(text) - anchor + 1])
    width = length - anchor + 1
    places = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64(PART * 2 - 1)
    ranked = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max)
    ranked[:len(grams)] = (grams & ~low) | places
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts])
    first = np.flatnonzero(np.diff(least, prepend=np.uint64(0)))
    first = first if len(first) and first[0] == 0 else np.append(0, first)
    count = np.diff(np.append(first, starts))
    at = (least[first] & low).astype(np.int64)
    data, ends = memoryview(text), first + count + length - 1
    whole = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(first.tolist(), ends.tolist())]
    return grams[at], np.array(whole, "S16").view("V16"), first, count, at - first


def anchored(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """The stretches of every text: anchor, whole, key, first, n, back. ``docs`` has key and data."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            found, rows = [], []
            for row, data in enumerate(batch["data"]):
                text = np.frombuffer(data.as_buffer(), np.uint8)
                for begin in range(0, max(0, len(text) - length + 1), PART):
                    a, w, first, n, back = stretches(text[begin:begin + PART + length - 1], powers, length, anchor)
                    found.append((a, w, first + begin, n, back))
                    rows.append(np.full(len(a), row))
            if found:
                a, w, first, n, back = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(w.tolist(), pa.binary()), batch["key"].take(pa.array(np.concatenate(rows))),
                     pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(back.astype(np.int32))],
                    ["anchor", "whole", "key", "first", "n", "back"])

    return docs.select("key", "data").mapInArrow(cut, "anchor long, whole binary, key binary, first int, n int, back int")


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a text in the order of their first ``depth`` bytes at least, by two-stage sorting.

    Only suffixes smaller than their successor are sorted directly. Each other one follows from its successor:
    going through the buckets of first bytes in order, the suffix one place before an entry is the next in its own bucket.
    """
    n = len(text)
    rise = np.append(np.diff(text.astype(np.int16)), -1)
    decides = np.where(rise != 0, np.arange(n), n)
    decides = np.minimum.accumulate(decides[::-1])[::-1]
    smaller = rise[decides] > 0
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    direct = np.flatnonzero(smaller)
    views = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(views).view(f"S{depth}").ravel(), kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))  # the last suffix follows from the empty one
    out = []
    for byte in range(256):
        bucket, i = induced[byte], 0
        while i < len(bucket):  # runs of one byte are induced from their own bucket
            before = bucket[i] - 1
            before = before[before >= 0]
            before = before[(text[before] == byte) & ~smaller[before]]
            if len(before):
                bucket.append(before)
            i += 1
        here = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]]).astype(np.int64)
        out.append(here)
        before = here - 1
        before = before[before >= 0]
        before = before[(text[before] > byte) & ~smaller[before]]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            heads = np.flatnonzero(np.diff(text[before].astype(np.int16), prepend=-1))
            for part in np.split(before, heads[1:]):
                induced[text[part[0]]].append(part)
    return np.concatenate(out)


def repeated_starts(texts: list[np.ndarray], counts: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text, which of its first ``counts`` places start a passage that starts at another place too."""
    joined = np.concatenate(texts)
    begins = np.cumsum([0, *map(len, texts[:-1])])
    asked = np.zeros(len(joined), bool)
    for begin, count in zip(begins, counts):
        asked[begin:begin + count] = True
    order = suffix_order(joined, length)
    order = order[asked[order]]
    views = np.lib.stride_tricks.sliding_window_view(joined, length)
    found = np.zeros(len(joined), bool)
    for i in range(0, len(order) - 1, 1 << 16):
        a, b = order[i:i + (1 << 16)], order[i + 1:i + 1 + (1 << 16)]
        a = a[:len(b)]
        differs = views[a] != views[b]
        common = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
        equal = common >= length
        found[a[equal]] = True
        found[b[equal]] = True
    return [found[begin:begin + count] for begin, count in zip(begins, counts)]


def sorted_groups(groups: DataFrame, length: int) -> DataFrame:
    """Repeated passages (key, start, end) of groups that fit in one sort each."""
    kind = pa.schema([("key", pa.binary()), ("start", pa.int32()), ("end", pa.int32())])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def flush() -> pa.RecordBatch:
            keys, starts, ends = [], [], []
            marks = repeated_starts([np.frombuffer(h[3], np.uint8) for h in held], np.array([h[2] for h in held]), length)
            for (key, first, _, _), mark in zip(held, marks):
                edges = np.flatnonzero(np.diff(mark.astype(np.int8), prepend=0, append=0))
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                    keys.append(key)
                    starts.append(first + a)
                    ends.append(first + b - 1 + length)
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(starts, pa.int32()),
                                               pa.array(ends, pa.int32())], schema=kind)

        for batch in batches:
            for group, *row in zip(*(batch[c].to_pylist() for c in ("group", "key", "first", "n", "data"))):
                if group != last and size >= SORT_BYTES // 2:
                    yield flush()
                    held, size = [], 0
                held.append(tuple(row))
                size += len(row[3])
                last = group
        if held:
            yield flush()

    dealt = groups.repartition("group").sortWithinPartitions("group").select("group", "key", "first", "n", "data")
    return dealt.mapInArrow(sort, "key binary, start int, end int")


def split(groups: DataFrame, length: int) -> DataFrame:
    """Split each group's passages in SPLIT parts by their distance to the anchor, ``low`` to ``high``, and then by content.

    Equal passages have equal distances, and all passages of a part have some bytes around the anchor in common, so
    these bytes tell the new groups apart. After a few splits a group has one distance and is one passage.
    """
    step = F.expr(f"int(ceil((high - low + 1) / {SPLIT}))")
    sides = F.explode(F.array(*(F.struct((F.col("low") + i * step).alias("low"),
                                         F.least("high", F.col("low") + (i + 1) * step - 1).alias("high"))
                                for i in range(SPLIT))))
    parts = (groups.select("group", "key", "first", "n", "back", "known", "data", sides.alias("side"))
             .withColumn("skip", F.expr("greatest(0, back - side.high)"))
             .withColumn("m", F.expr("least(n - 1, back - side.low) - skip + 1")).filter("m > 0")
             .select("group", "key", (F.col("first") + F.col("skip")).alias("first"), F.col("m").alias("n"),
                     (F.col("back") - F.col("skip")).alias("back"), "known", "side.low", "side.high",
                     F.expr(f"substring(data, skip + 1, m + {length - 1})").alias("data")))
    shared = F.expr(f"substring(data, back - low + 1, {length} - high + low)")
    return parts.withColumn("group", F.xxhash64("group", "low", shared))


def partial_repeats(groups: DataFrame, length: int) -> DataFrame:
    """Repeated passages (key, start, end) in ``groups``: group, key, first, n, back, low, high, data, known.

    ``known`` stretches repeat as a whole; they are there for others to be compared with.
    """
    found = None
    while True:
        sizes = groups.groupBy("group").agg(F.sum(F.octet_length("data")).alias("size"))
        large = stored(sizes.filter(F.col("size") > SORT_BYTES).select("group"))
        n_large = large.count()
        few = groups.join(broadcast_if_small(large, n_large), "group", "left_anti") if n_large else groups
        here = stored(sorted_groups(few, length))
        found = here if found is None else found.unionByName(here)
        if not n_large:
            return found
        parts = stored(split(groups.join(broadcast_if_small(large, n_large), "group"), length)
                       .withColumn("whole", F.sha2(F.concat("data", F.col("back").cast("string").cast("binary")), 256)))
        classes = (parts.groupBy("group", "whole").agg(F.count("*").alias("copies"), F.max("known").alias("any"),
                                                       F.min(F.struct("key", "first")).alias("one")))
        spread = classes.groupBy("group").agg(F.count("*").alias("classes"))
        classes = stored(classes.join(spread, "group").filter("copies > 1 or classes > 1 or any"))
        joined = parts.join(classes, ["group", "whole"])
        whole = joined.filter("copies > 1 or any").select(
            "key", F.col("first").alias("start"), F.expr(f"int(first + n - 1 + {length})").alias("end"))
        found = found.unionByName(stored(whole))
        groups = stored(joined.filter("classes > 1 and one.key = key and one.first = first")
                        .select("group", "key", "first", "n", "back", "low", "high", F.expr("copies > 1 or any").alias("known"), "data"))


def repeated_passages(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Stretches of bytes (key, start, end) that are covered by passages which start somewhere else too.

    ``docs`` has key, which equal texts share, and data.
    """
    cut = stored(anchored(docs, length, anchor))
    classes = cut.groupBy("anchor", "whole").agg(F.count("*").alias("copies"),
                                                 F.min(F.struct("key", "first", "n", "back")).alias("one"))
    classes = stored(classes.join(classes.groupBy("anchor").agg(F.count("*").alias("classes")), "anchor")
                     .filter("copies > 1 or classes > 1"))
    whole = (cut.join(classes.filter("copies > 1").select("anchor", "whole"), ["anchor", "whole"])
             .select("key", F.col("first").alias("start"), F.expr(f"int(first + n - 1 + {length})").alias("end")).distinct())
    edge = (classes.filter("classes > 1").groupBy("one.key")
            .agg(F.collect_list(F.struct(F.col("anchor").alias("group"), "one.first", "one.n", "one.back",
                                         (F.col("copies") > 1).alias("known"))).alias("edges")))
    edge = stored(edge)
    data = F.expr(f"substring(data, e.first + 1, e.n + {length - 1})").alias("data")
    groups = (docs.join(broadcast_if_small(edge, edge.count()), "key").select("key", "data", F.explode("edges").alias("e"))
              .select("e.group", "key", "e.first", "e.n", "e.back", "e.known", data).dropDuplicates(["group", "key", "first"]))
    groups = stored(groups.withColumns({"low": F.lit(0), "high": F.lit(length - anchor)}))
    return whole.unionByName(partial_repeats(groups, length))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Removed is each byte of the text's UTF-8 that lies in a string of ``length`` bytes which also starts anywhere
    else, in any text or in the same one, overlaps included. ``kept`` has the other bytes in order. Null texts are
    empty. Rows that repeat a text of ``length`` bytes or more lose all of it.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    rows = rows.withColumn("key", F.substring(F.unhex(F.sha2("data", 256)), 1, 16))
    spans = (repeated_passages(rows.select("key", "data"), length).groupBy("key")
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    spans = stored(spans)
    kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def one(data: bytes, spans: list[dict] | None) -> dict:
        kept, at, removed, n = [], 0, 0, 0
        for span in spans or ():
            start, end = span["start"], span["end"]
            if start > at or not n:
                kept.append(data[at:start])
                n += 1
                at = start
            removed += max(0, end - at)
            at = max(at, end)
        return {"n_removed": removed, "n_spans": n, "kept": b"".join([*kept, data[at:]])}

    @F.arrow_udf("struct<n_removed:long,n_spans:long,kept:binary>")
    def cut(data: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([one(d.as_py(), s.as_py()) for d, s in zip(data, spans)], type=kind)

    out = (rows.join(broadcast_if_small(spans, spans.count()), "key", "left")
           .select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "spans").alias("c")))
    return out.select("doc_id", "n_bytes", "c.n_removed", "c.n_spans", F.sha2("c.kept", 256).alias("kept_sha256"), "c.kept")
