"""Betweenness of a small graph, in both ways, against a count over all pairs of nodes."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cartwheel.operators import graph


def expected_betweenness(edges: dict[tuple[int, int], float], nodes: list[int]) -> dict[int, float]:
    """Lengths by Floyd and Warshall, then numbers of shortest paths, nearest nodes first."""
    n, at = len(nodes), {node: i for i, node in enumerate(nodes)}
    weight = np.full((n, n), np.inf)
    for (a, b), w in edges.items():
        weight[at[a], at[b]] = weight[at[b], at[a]] = w
    length = weight.copy()
    np.fill_diagonal(length, 0)
    for k in range(n):
        length = np.minimum(length, length[:, k:k + 1] + length[k])
    paths = np.zeros((n, n))
    for s in range(n):
        paths[s, s] = 1
        for t in np.argsort(length[s])[1:]:
            if np.isfinite(length[s, t]):
                paths[s, t] = sum(paths[s, v] for v in range(n) if v != t and length[s, v] + weight[v, t] == length[s, t])
    total = dict.fromkeys(nodes, 0.0)
    for s, t in itertools.permutations(range(n), 2):
        for v in set(range(n)) - {s, t}:
            if np.isfinite(length[s, t]) and length[s, v] + length[v, t] == length[s, t]:
                total[nodes[v]] += paths[s, v] * paths[v, t] / paths[s, t] / ((n - 1) * (n - 2))
    return total


@pytest.mark.parametrize("broadcast_edges", [graph.MAX_BROADCAST_EDGES, 0])
def test_betweenness(spark, monkeypatch, broadcast_edges):
    monkeypatch.setattr(graph, "MAX_BROADCAST_EDGES", broadcast_edges)
    r = random.Random(6)
    pairs = r.sample(list(itertools.combinations(range(10, 20), 2)), 18) + [(30, 31)]  # the last pair stands apart
    edges = {pair: float(r.randint(1, 3)) for pair in pairs}
    nodes = sorted({node for pair in pairs for node in pair})
    frame = spark.createDataFrame([(*pair, w) for pair, w in edges.items()], "product_a_id long, product_b_id long, weight double")
    got = {row.product_id: row.betweenness for row in graph.betweenness(spark, frame).collect()}
    assert got == pytest.approx(expected_betweenness(edges, nodes)) and max(got.values()) > 0
