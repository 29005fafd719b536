"""Rank documents by the words that they share with a query, exactly, through bit-sliced Bloom signatures.

Documents of similar size share a block. A block is a table of bits with a column per document and many rows; each
term sets a few rows of its document's column, and further ones when it occurs more often. So a query's terms say,
by their rows alone, how high a document can score at most. Only documents that could be among the best are read.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from hashlib import md5
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import broadcast_if_small, stored
from cartwheel.llm.word_ids import Places

#: Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else c + 32 if 65 <= c < 91 else 32 for c in range(256))
#: A term sets further rows when it occurs this often.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 40, 80])
#: Rows that a term sets per level, and rows of a block per term of its longest document.
HASHES, ROWS_PER_TERM = 12, 18
#: Bounds of a block: documents, bits, and rows. Texts with more terms set bits more densely, so they are read more often.
BLOCK_DOCS, BLOCK_BITS, BLOCK_ROWS = 4096, 1 << 26, 1 << 22
#: Bytes of a text that are cut into terms at once, and terms that a task remembers.
RUN_BYTES, MOST_TERMS = 1 << 22, 400_000
#: Queries that are searched together.
QUERIES = 2_000


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    data, at = (text or "").encode().translate(TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + RUN_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def rows_of(hashes: np.ndarray, level: int, n_rows: int) -> Iterator[np.ndarray]:
    """The rows that terms set for a level, one array per hash function."""
    x = hashes + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    low, half = np.uint64(0xFFFFFFFF), np.uint64(32)
    at, step = x & low, x >> half | np.uint64(1)
    for _ in range(HASHES):
        yield (at * np.uint64(n_rows) >> half).astype(np.int64)
        at = at + step & low


class Signer:
    """Turns documents into blocks of signatures."""

    def __init__(self, asked: dict[bytes, int]) -> None:
        self.asked = asked
        self.held: defaultdict[int, list[tuple]] = defaultdict(list)
        self.forget()

    def forget(self) -> None:
        self.places = Places()
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def learn(self) -> None:
        new, self.places.new = self.places.new, []
        self.hashes = np.append(self.hashes, np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)))
        self.numbers = np.append(self.numbers, np.fromiter((self.asked.get(t, -1) for t in new), np.int64, len(new)))

    def add(self, doc_id: int | None, text: str | None) -> dict | None:
        """Add a document. Returns a block once one is full."""
        if len(self.places) > MOST_TERMS:
            self.forget()
        runs = [np.fromiter(map(self.places.__getitem__, run), np.int64, len(run)) for run in terms_of(text)]
        if self.places.new:
            self.learn()
        found, counts = np.unique(np.concatenate(runs) if runs else np.zeros(0, np.int64), return_counts=True)
        levels = np.searchsorted(LEVELS, counts, "right").astype(np.int8)
        asked = self.numbers[found]
        size = int(levels.sum())
        group = size.bit_length()
        held = self.held[group]
        held.append((doc_id, int(counts.sum()), md5((text or "").encode()).digest(), size, self.hashes[found], levels, asked[asked >= 0]))
        full = len(held) >= BLOCK_DOCS or len(held) * ROWS_PER_TERM << group >= BLOCK_BITS
        return self.block(group) if full else None

    def block(self, group: int) -> dict:
        """Take the documents of a size group out as one block."""
        doc_ids, sizes, digests, postings, hashes, levels, asked = zip(*self.held.pop(group))
        n_rows = min(BLOCK_ROWS, max(8, ROWS_PER_TERM * max(postings)))
        width = -(-len(doc_ids) // 8) * 8
        column = np.repeat(np.arange(len(doc_ids)), list(map(len, hashes)))
        hashes, levels = np.concatenate(hashes), np.concatenate(levels)
        bits = np.zeros(n_rows * width, bool)
        for level in range(int(levels.max(initial=0))):
            here = levels > level
            for rows in rows_of(hashes[here], level, n_rows):
                bits[rows * width + column[here]] = True
        terms, n_docs = np.unique(np.concatenate(asked), return_counts=True)
        return {"doc_ids": list(doc_ids), "sizes": list(sizes), "digests": b"".join(digests), "n_rows": n_rows,
                "slices": np.packbits(bits).tobytes(), "terms": terms.tolist(), "n_docs": n_docs.tolist()}


BLOCK = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("digests", pa.binary()),
                   ("n_rows", pa.int64()), ("slices", pa.binary()), ("terms", pa.list_(pa.int64())), ("n_docs", pa.list_(pa.int64()))])


def signature_blocks(docs: DataFrame, asked: dict[bytes, int]) -> DataFrame:
    """Blocks of signatures of all documents (doc_id, text), and how many of each block's documents hold each asked term."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(asked)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                block = signer.add(doc_id, text.as_py())
                if block:
                    yield pa.RecordBatch.from_pylist([block], schema=BLOCK)
        for group in list(signer.held):
            yield pa.RecordBatch.from_pylist([signer.block(group)], schema=BLOCK)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, (
        "doc_ids array<long>, sizes array<long>, digests binary, n_rows long, slices binary, terms array<long>, n_docs array<long>"))


class Ranking:
    """The weights of the queries' terms in a corpus, and with them a document's score and its upper bound."""

    def __init__(self, asked: dict[bytes, int], queries: dict[int | None, set[bytes]], n_docs: int, n_terms: int,
                 frequency: dict[int, int]) -> None:
        self.n_docs, self.n_terms = n_docs, n_terms
        self.asked = asked
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, asked), np.uint64, len(asked))
        self.weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[i] + 1))) if i in frequency else 0
                        for i in range(len(asked))]
        self.ids = list(queries)
        self.terms = [[i for i in sorted(asked[t] for t in terms) if self.weights[i]] for terms in queries.values()]

    def length(self, size: int) -> int:
        """A document's length against the mean, in parts of 100, half of it levelled out."""
        return 50 + 50 * size * self.n_docs // self.n_terms

    def scores(self, text: str | None, queries: list[int]) -> list[int]:
        """The exact scores of a text for some queries."""
        counts, size = np.zeros(len(self.asked) + 1, np.int64), 0
        for run in terms_of(text):
            found = np.fromiter((self.asked.get(t, -1) for t in run), np.int64, len(run))
            counts += np.bincount(found + 1, minlength=len(counts))
            size += len(run)
        tf, length = counts[1:].tolist(), self.length(size) if size else 0
        return [sum(self.weights[t] * (1_000_000_000 * tf[t] // (1000 * tf[t] + 20 * length)) for t in self.terms[q] if tf[t])
                for q in queries]

    def bounds(self, block: dict) -> Iterator[tuple[int, np.ndarray]]:
        """Per query, what each document of a block can score at most."""
        n, n_rows = len(block["sizes"]), block["n_rows"]
        slices = np.frombuffer(block["slices"], np.uint8).reshape(n_rows, -1)
        length = np.array([self.length(size) for size in block["sizes"]], np.int64)
        most = np.append(LEVELS[1:] - 1, 1 << 32)  # the largest count within each level
        gain = 1_000_000_000 * most[:, None] // (1000 * most[:, None] + 20 * length)
        gain[-1] = 1_000_000
        gain = np.diff(gain, axis=0, prepend=0).astype(np.float64)
        terms, present = np.flatnonzero(self.weights), []
        for level in range(len(LEVELS)):
            rows = rows_of(self.hashes[terms], level, n_rows)
            held = slices[next(rows)]
            for row in rows:
                held &= slices[row]
            some = held.any(axis=1)
            terms, held = terms[some], held[some]
            if not len(terms):
                break
            place = np.full(len(self.weights), -1)
            place[terms] = np.arange(len(terms))
            present.append((place, held))
        weights = np.array(self.weights, np.float64)
        for query, wanted in enumerate(self.terms):
            bound, wanted = np.zeros(n), np.array(wanted, np.int64)
            for (place, held), more in zip(present, gain):
                wanted = wanted[place[wanted] >= 0]
                if not len(wanted):
                    break
                bound += weights[wanted] @ np.unpackbits(held[place[wanted]], axis=1, count=n) * more
            yield query, bound


def possible(blocks: DataFrame, ranking: Ranking, k: int, least: list[int] | None = None) -> DataFrame:
    """Documents that can be among the ``k`` best, by their upper bounds: query, doc_id, digest, bound.

    With ``least``, a score per query that the ``k`` best are known to reach, these are all that can reach it; without,
    the ``k`` highest bounds per block. Of equal texts, which score alike, the ``k`` smallest ids are enough.
    """
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("digest", pa.string()), ("bound", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                digests = np.array([block["digests"][i:i + 16].hex() for i in range(0, len(block["digests"]), 16)])
                _, text = np.unique(digests, return_inverse=True)
                ids = np.array([-1 << 63 if i is None else i for i in block["doc_ids"]])
                out = []
                for query, bound in ranking.bounds(block):
                    found = np.flatnonzero(bound >= max(1, least[query] if least else 1))
                    if not least and len(found) > k:
                        found = found[np.argpartition(-bound[found], k)[:k]]
                    if len(found) > k:
                        found = found[np.lexsort((ids[found], text[found]))]
                        heads = np.flatnonzero(np.diff(text[found], prepend=-1))
                        nth = np.arange(len(found)) - np.repeat(heads, np.diff(np.append(heads, len(found))))
                        found = found[nth < k]
                    out += [(query, block["doc_ids"][i], digests[i], int(bound[i])) for i in found.tolist()]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return blocks.mapInArrow(search, "query int, doc_id long, digest string, bound long")


def exact_scores(docs: DataFrame, found: DataFrame, ranking: Ranking) -> DataFrame:
    """Read the documents found and score them: query, doc_id, score."""
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, queries in zip(*(batch[c] for c in ("doc_id", "text", "queries"))):
                queries = queries.as_py()
                out += [(q, doc_id.as_py(), s) for q, s in zip(queries, ranking.scores(text.as_py(), queries))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    wanted = stored(found.groupBy("doc_id").agg(F.collect_set("query").alias("queries")).withColumnRenamed("doc_id", "wanted"))
    rows = docs.join(broadcast_if_small(wanted, wanted.count()), F.col("doc_id").eqNullSafe(F.col("wanted")))
    return rows.select("doc_id", "text", "queries").mapInArrow(score, "query int, doc_id long, score long").filter("score > 0")


def search_together(docs: DataFrame, queries: dict[int | None, set[bytes]], k: int) -> DataFrame:
    asked = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    blocks = stored(signature_blocks(docs, asked))
    total = blocks.select(F.explode("sizes").alias("size")).agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    frequency = blocks.select(F.explode(F.arrays_zip("terms", "n_docs")).alias("t")).groupBy("t.terms").agg(F.sum("t.n_docs"))
    ranking = Ranking(asked, queries, total[0], total[1] or 0, dict(map(tuple, frequency.collect())))

    best = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
    first = possible(blocks, ranking, k).withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k)
    score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = lambda scores: scores.withColumn("rank", F.row_number().over(score)).filter(F.col("rank") <= k)
    reached = ranked(exact_scores(docs, first, ranking)).filter(F.col("rank") == k).select("query", "score").collect()
    least = [1] * len(queries)
    for query, reached_score in reached:
        least[query] = reached_score

    copies = Window.partitionBy("query", "digest").orderBy("doc_id")
    found = possible(blocks, ranking, k, least).withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= k)
    ids = F.lit([-1 if i is None else i for i in ranking.ids])
    item = F.when(F.lit([i is None for i in ranking.ids])[F.col("query")], None).otherwise(ids[F.col("query")])
    return ranked(exact_scores(docs, found, ranking)).select(item.cast("long").alias("item_id"), "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for every item (item_id, text): item_id, rank, doc_id, score.

    A document scores, for each term of the item that it holds, the term's rarity times a share that grows with the
    term's count and falls with the document's length; :class:`Ranking` states both. Only scores above 0 count, ties go
    to the smaller doc_id. Null texts have no terms. Every row of ``docs`` is a document, also where ids repeat; rows of
    ``items`` that share an item_id make one item. Items are searched QUERIES at a time, each time over all documents.
    """
    docs = docs.select("doc_id", "text")
    rows = (items.groupBy("item_id").agg(F.collect_list("text").alias("texts")).orderBy("item_id").toLocalIterator())
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    while part := list(islice(rows, QUERIES)):
        queries = {r["item_id"]: {t for text in r["texts"] for run in terms_of(text) for t in run} for r in part}
        out = out.unionByName(search_together(docs, queries, k))
    return out
