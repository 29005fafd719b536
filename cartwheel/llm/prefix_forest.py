"""Approximate nearest neighbours by cosine with a forest of hash prefixes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.vectors import nearest, top

TREES = 32
BITS = 24
#: Entries that a query collects from all trees of a block. Fewer are faster and find less.
CANDIDATES = 10_000


class Forest:
    """Per tree, the rows in the order of their hash strings; a string's bit says on which side of a plane a row lies."""

    def __init__(self, units: np.ndarray, seed: int = 11) -> None:
        planes = np.random.default_rng(seed).standard_normal((units.shape[1], TREES * BITS))
        self.planes = planes
        codes = self.codes(units)
        self.orders = np.argsort(codes, axis=1, kind="stable")
        self.strings = np.take_along_axis(codes, self.orders, axis=1)

    def codes(self, units: np.ndarray) -> np.ndarray:
        """The hash string of every vector in every tree, as a number: trees x vectors."""
        sides = (units @ self.planes > 0).reshape(len(units), TREES, BITS)
        return (sides @ (1 << np.arange(BITS - 1, -1, -1))).T

    def ranges(self, units: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the range of rows under the prefix at which the trees together hold enough.

        Each tree is first entered at the query's longest matching prefix; then all trees go up together, one bit at
        a time, until ``wanted`` entries are reached or the roots are.
        """
        codes = self.codes(units)
        low = np.zeros((TREES, len(units)), np.int64)
        high = np.zeros_like(low)
        open_queries = np.arange(len(units))
        for drop in range(BITS + 1):
            own = codes[:, open_queries] >> drop
            for tree in range(TREES):
                low[tree, open_queries] = np.searchsorted(self.strings[tree], own[tree] << drop)
                high[tree, open_queries] = np.searchsorted(self.strings[tree], (own[tree] + 1) << drop)
            enough = (high - low)[:, open_queries].sum(axis=0) >= wanted
            open_queries = open_queries[~enough]
            if not len(open_queries):
                break
        return low, high


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int = 5, candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` nearest rows by cosine that the forest finds for every query, never the query itself.

    Returns query_id, rank, vec_id, score, where score is the cosine of the original vectors in double precision.
    Every row is indexed. Zero vectors take no part, nor do the rows named in :func:`cartwheel.llm.vectors.usable`.
    A block with at most ``candidates`` rows per tree is searched whole.
    """
    def search(data: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray):
        lengths = np.sqrt((data * data).sum(axis=1))
        units = data / lengths[:, None]
        asked_lengths = np.sqrt((queries * queries).sum(axis=1))
        asked = queries / asked_lengths[:, None]
        forest = Forest(units)
        low, high = forest.ranges(asked, min(candidates, TREES * len(ids)))
        quick = units.astype(np.float32)
        hits, scores = [], []
        for i, own in enumerate(query_ids):
            near = np.zeros(len(ids), bool)
            for tree in range(TREES):
                near[forest.orders[tree, low[tree, i]:high[tree, i]]] = True
            near &= ids != own
            rows = np.flatnonzero(near)
            rough = quick[rows] @ asked[i].astype(np.float32)
            if len(rows) > k:  # single precision only sorts out what is clearly too far
                rows = rows[rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - 1e-4]
            exact = (data[rows] * queries[i]).sum(axis=1) / (lengths[rows] * asked_lengths[i])
            best = top(exact, ids[rows], k)
            hits.append(ids[rows[best]])
            scores.append(exact[best])
        return np.repeat(query_ids, [len(h) for h in hits]), np.concatenate(hits), np.concatenate(scores)

    nonzero = F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    return nearest(vectors.filter(nonzero), is_query, k, search, "double")
