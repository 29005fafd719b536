"""Model queries without SQL, each checked against a brute-force version on small rows built here."""

from __future__ import annotations

import itertools
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cartwheel.models import  linkage, nmf, series


def _naive_linkage(points: np.ndarray, method: str) -> list[float]:
    """Merge heights by recomputing every cluster distance from the points (O(n^4))."""
    clusters = [[i] for i in range(len(points))]
    heights = []
    while len(clusters) > 1:
        best = None
        for a, b in itertools.combinations(range(len(clusters)), 2):
            pa, pb = points[clusters[a]], points[clusters[b]]
            if method == "average":
                d = np.mean([np.linalg.norm(p - q) for p in pa for q in pb])
            else:
                na, nb = len(pa), len(pb)
                d = np.sqrt(2.0 * na * nb / (na + nb)) * np.linalg.norm(pa.mean(0) - pb.mean(0))
            if best is None or d < best[0]:
                best = (d, a, b)
        d, a, b = best
        heights.append(d)
        clusters[a] = clusters[a] + clusters[b]
        del clusters[b]
    return sorted(heights)


@pytest.mark.parametrize("method", ["average", "ward"])
def test_nn_chain_matches_naive_linkage(method):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(0, 1, (9, 2)), rng.normal(6, 1, (8, 2)), [[0.0, 0.0], [0.0, 0.0]]])
    diff = pts[:, None, :] - pts[None, :, :]
    dist = np.sqrt((diff ** 2).sum(-1))
    if method == "ward":
        dist = dist ** 2   # Ward distance of two singletons, squared: 2*1*1/(1+1) * |a-b|^2
    merges = linkage.nn_chain(dist, np.ones(len(pts)), method)
    assert len(merges) == len(pts) - 1
    np.testing.assert_allclose(sorted(h for h, _ in merges), _naive_linkage(pts, method), atol=1e-9)
    assert max(size for _, size in merges) == len(pts)


def test_kernel_changepoints_match_exhaustive_search():
    y = np.array([1.0, 1.2, 0.9, 1.1, 1.0, 5.0, 5.2, 4.9, 5.1, 5.0, 2.0, 2.1, 1.9, 2.2, 2.0])
    got = series.kernel_changepoints(y, penalty=0.5, min_size=2, jump=5)
    assert got[-1] == len(y) and 5 in got and 10 in got
    # Exhaustive check of the same objective over every admissible set of ends.
    n = len(y)
    d2 = (y[:, None] - y[None, :]) ** 2
    med = np.median(d2[np.triu_indices(n, 1)])
    k = np.exp(-np.clip(d2 / med, 0.01, 100.0))
    np.fill_diagonal(k, 1.0)

    def total(ends):
        cost, start = 0.0, 0
        for e in ends:
            cost += (e - start) - k[start:e, start:e].sum() / (e - start) + 0.5
            start = e
        return cost

    candidates = [e for e in range(5, n, 5)]
    best = min(total([*c, n]) for r in range(len(candidates) + 1)
               for c in itertools.combinations(candidates, r))
    assert total(got) == pytest.approx(best)


def test_nmf_is_as_close_as_dense_multiplicative_updates(spark):
    rng = np.random.default_rng(4)
    n, k = 12, 4
    dense = np.triu(rng.poisson(3.0, (n, n)) * (rng.random((n, n)) < 0.4), 1)
    dense = dense + dense.T + np.diag(rng.integers(1, 9, n))
    cells = [(int(i), int(j), float(dense[i, j])) for i, j in zip(*np.nonzero(dense))]
    w_side, h_side, error = nmf.factorize(spark.createDataFrame(cells, "i long, j long, value double"),
                                          spark.range(n).withColumnRenamed("id", "product_id"), k, tolerance=1e-4)
    w, h = (np.stack(side.rows.orderBy("product_id").toPandas()["f"]) for side in (w_side, h_side))
    assert w.shape == h.shape == (n, k) and (w >= 0).all() and (h >= 0).all()
    v = np.maximum(dense, 1e-6) / dense.max()
    assert error == pytest.approx(((v - w @ h.T) ** 2).sum(), rel=1e-6)

    def multiplicative() -> float:
        a, b = rng.random((n, k)), rng.random((k, n))
        for _ in range(400):
            b *= a.T @ v / np.maximum(a.T @ a @ b, 1e-12)
            a *= v @ b.T / np.maximum(a @ b @ b.T, 1e-12)
        return ((v - a @ b) ** 2).sum()

    assert error <= np.median([multiplicative() for _ in range(9)]) * 1.02


def test_nmf_finds_groups_of_products_bought_together(spark):
    # Made-up catalog: two groups whose products are only bought with each other, and one product nobody buys.
    cells = [(i, j, 5.0 if i < 4 else 3.0) for i in range(8) for j in range(8) if (i < 4) == (j < 4)]
    got = nmf.product_factors(spark.createDataFrame(cells, "i long, j long, value double"),
                              spark.range(9).withColumnRenamed("id", "product_id"), 2).toPandas()
    loading = got.pivot(index="product_id", columns="factor", values="loading").to_numpy()
    assert loading[:4, 0].min() > 0.9 and loading[4:, 0].max() < 0.01
    assert loading[4:8, 1].min() > 0.7 and loading[[0, 1, 2, 3, 8], 1].max() < 0.01
