"""Lexical search, byte-pair encoding and hard negatives against brute-force versions, with odd rows."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cartwheel.llm import byte_pairs, hard_negatives, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected_ranks(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item_id, text in items:
        scores = []
        for doc_id, count in counts:
            m = 50 + 50 * count.total() * n_docs // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * count[t] // (1000 * count[t] + 20 * m))
                        for t in set(terms(text)) if count[t])
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.fixture(scope="module")
def library():
    r = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)] + ["Über", "日本", "x9", "A", "a"]
    text = lambda n: "".join(vocabulary[int(305 * r.random() ** 3)] + r.choice([" ", ", ", "\n", "-", "_"]) for _ in range(n))
    docs = [(i, text(r.choice([0, 3, 30, 120, 400]))) for i in range(250)]
    docs += [(1000 + i, docs[3][1] or "w1 w2") for i in range(40)] + [(7, "w1 w299 A"), (7, "w1 w299 A"), (None, text(20)), (2000, None)]
    docs += [(2001, "w5 " * 30_000 + text(5000)), (2002, "  !? \x7f")]
    return docs, [(i, text(25)) for i in range(12)] + [(50, "w299 a"), (51, "nothing known"), (52, None), (53, ""), (None, "w7 w7 Über")]


@pytest.mark.parametrize("k, block_docs, queries", [(50, 4096, 2000), (4, 16, 6)])
def test_lexical_search(spark, monkeypatch, library, k, block_docs, queries):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(lexical_search, "QUERIES", queries)
    docs, items = library
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, queries string")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank long")
    got = [tuple(r) for r in lexical_search.best_documents(table, asked, k).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected_ranks(docs, items, k)))
    assert lexical_search.best_documents(table.limit(0), asked).count() == lexical_search.best_documents(table, asked.limit(0)).count() == 0


def test_bounds_are_never_below_scores(library):
    docs, items = library
    queries = {i: set("\0".join(terms(t)).encode().split(b"\0")) - {b""} for i, t in items}
    asked = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    signer = lexical_search.Signer(asked)
    for doc_id, text in enumerate(text for _, text in docs):
        assert signer.add(doc_id, text) is None
    blocks = [signer.block(group) for group in list(signer.held)]
    sizes = [size for b in blocks for size in b["sizes"]]
    frequency = Counter()
    for b in blocks:
        frequency.update(dict(zip(b["terms"], b["n_docs"])))
    ranking = lexical_search.Ranking(asked, queries, sum(s > 0 for s in sizes), sum(sizes), frequency)
    close = 0
    for b in blocks:
        for query, bound in ranking.bounds(b):
            exact = np.array([ranking.scores(docs[i][1], [query])[0] for i in b["doc_ids"]])
            assert (bound >= exact).all()
            close += (bound <= exact * 1.05).sum()
    assert close > 0.9 * len(docs) * len(items)


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_byte_pairs(spark, rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(rank_file, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(3)
    ascii_tokens = [t.decode() for t in ranks if t.isascii()]
    texts = ["".join(r.choice("aehinost é日\n'.,1²\0\t") for _ in range(r.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(r.choice(ascii_tokens) for _ in range(r.randint(1, 6))) for _ in range(3000)]
    texts += [chr(c) + "x 1" for c in range(0x3100)] + ["a" * 5000, " " * 5000, "=-" * 3000, "<|endoftext|>", "", None]
    texts += ["it's the house " * 100_000]
    content = byte_pairs.read_ranks(rank_file)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    coded = table.select("i", byte_pairs.byte_pair_ids("text", content).alias("ids"))
    for row in coded.select("*", byte_pairs.decoded_bytes("ids", content).alias("data")).toLocalIterator():
        text = texts[row.i] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.data) == text.encode()
    assert coded.limit(0).select(byte_pairs.decoded_bytes("ids", content)).count() == 0


def test_merges_that_never_make_a_token():
    tokens = [*"abcd", "ab", "bc", "cd", "abcd", "bcd"]  # "ab", "cd" join first, so "bcd" never arises after an a
    ranks = {t.encode(): i for i, t in enumerate(tokens)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    own = byte_pairs.BytePairs(b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in ranks.items()))
    r = random.Random(5)
    for word in ["".join(r.choice("abcd") for _ in range(r.randint(1, 12))) for _ in range(3000)]:
        assert own.encode_words([word])[0].tolist() == library.encode_ordinary(word), word


def expected_negatives(rows, anchors, k=5):
    usable = {i: (np.array([math.floor(x * 256) for x in v], object), label) for i, v, label in rows}
    for anchor in anchors:
        own, own_label = usable[anchor]
        scores = sorted((-int(own @ v), i, label) for i, (v, label) in usable.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2] == own_label][:k]:
            fits = [s for s in scores if s[2] != own_label and -80 * positive <= -100 * s[0] <= -100 * positive]
            for rank, (negative, negative_id, _) in enumerate(fits[:k], 1):
                yield anchor, positive_id, rank, negative_id, -positive, -negative


@pytest.mark.parametrize("candidate_values, scale", [(1 << 20, 1.0), (500, 1.0), (500, 1e6)])
def test_hard_negatives(spark, monkeypatch, candidate_values, scale):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_VALUES", candidate_values)
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", candidate_values // 5)
    r = np.random.default_rng(4)
    rows = [(i, (r.normal(size=4) * scale).tolist(), int(r.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, rows[20][1], i % 2) for i in range(60)] + [(400, [0.0] * 4, 1), (410, [-1.0, 0.0, 0.0, 0.0], 2)]
    odd = [(500, None, 1), (510, rows[0][1], None), (520, [1.0, None, 0.0, 0.0], 1), (530, [float("inf")] * 4, 1), (None, rows[0][1], 1),
           (540, [], 1), (550, [1e300] * 4, 1), rows[20]]
    table = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id long, embedding array<double>, label int, score int")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = list(expected_negatives(rows, [i for i, _, _ in rows if i % 10 == 0]))
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 200
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
