"""Exact top-k by inner product with Fagin's threshold algorithm over sorted lists, one list per dimension."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from cartwheel.llm.vectors import nearest, top

#: List entries that are read first; each further step reads twice as many.
FIRST_STEP = 16


def threshold_top(rows: np.ndarray, lists: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the ``k`` best rows for one query, ``own`` id left out.

    ``lists`` holds, per dimension, the row numbers in ascending order of that component. A list is read from
    the end that favours the query. No unread row can score more than the last entries read would together, so
    reading stops once the k-th best score is above that bound.
    """
    n = len(rows)
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    seen = ids == own
    best, scores = np.zeros(0, np.int64), np.zeros(0)
    depth, step = 0, FIRST_STEP
    while depth < n:
        to = min(n, depth + step)
        read = np.concatenate([lists[up, n - to:n - depth].ravel(), lists[down, depth:to].ravel()])
        fresh = np.zeros(n, bool)
        fresh[read] = True
        fresh &= ~seen
        seen |= fresh
        new = np.flatnonzero(fresh)
        best = np.concatenate([best, new])
        scores = np.concatenate([scores, rows[new] @ query])
        keep = top(scores, ids[best], k)
        best, scores = best[keep], scores[keep]
        bound = rows[lists[up, n - to], up] @ query[up] + rows[lists[down, to - 1], down] @ query[down]
        if len(best) == k and scores[-1] > bound:
            break
        if not len(up) and not len(down):  # a query of zeros scores 0 with every row
            rest = np.flatnonzero(~seen)
            rest = rest[np.argsort(ids[rest])[:k]]
            return rest, np.zeros(len(rest))
        depth, step = to, step * 2
    return best, scores


def exact_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, levels: int = 256) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query, never the query itself.

    Every component x counts as floor(``levels`` * x). Returns query_id, rank, vec_id, score; fewer rows where there
    are fewer candidates. See :func:`cartwheel.llm.vectors.usable` for the rows that take no part.
    """
    def search(data: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray):
        rows, asked = np.floor(data * levels), np.floor(queries * levels)
        lists = np.argsort(rows, axis=0, kind="stable").T.copy()
        found = [threshold_top(rows, lists, ids, q, own, k) for q, own in zip(asked, query_ids)]
        counts = [len(best) for best, _ in found]
        return (np.repeat(query_ids, counts), ids[np.concatenate([best for best, _ in found])],
                np.concatenate([scores for _, scores in found]).astype(np.int64))

    return nearest(vectors, is_query, k, search, "long")
