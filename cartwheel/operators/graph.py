"""The product co-purchase graph: edges, weighted degree, betweenness, top edges.

Edges are product pairs bought together at least ``min_weight`` times. The
edge weight is a *length* for shortest paths, so products bought together
often count as far apart (that is how the centrality has always been read
in this shop's reports).

Betweenness uses Brandes' algorithm with Dijkstra searches. The graph has one
node per product, so its adjacency is mostly small. It is shipped to the tasks
once as a broadcast variable after its size is checked; the single-source
searches, which are the real work (one per node), run in parallel across Spark
tasks and their dependency sums are added up with a grouped aggregation. A
larger graph stays in DataFrames, and its paths are found by repeated joins.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.common import rank_top
from cartwheel.operators.shortest_paths import all_dependencies
from cartwheel.operators.pairs import PRODUCTS_SQL, load_products, pair_counts
from cartwheel.sources.tables import read_table

# With more undirected edges than this, paths are found by joins instead.
MAX_BROADCAST_EDGES = 5_000_000


def graph_edges(pairs: DataFrame, min_weight: int = 5) -> DataFrame:
    """Undirected edges (product_a_id < product_b_id, weight).

    Ordered pairs with a summed count of at least ``min_weight`` and two
    distinct ids qualify. When both directions of a pair qualify, the weight
    of the (larger id, smaller id) row wins.
    """
    qualifying = pairs.filter((F.col("co_purchase_count") >= min_weight)
                              & (F.col("product_a_id") != F.col("product_b_id")))
    lo = F.least("product_a_id", "product_b_id")
    hi = F.greatest("product_a_id", "product_b_id")
    reversed_row = (F.col("product_a_id") > F.col("product_b_id")).cast("int")
    return (qualifying.groupBy(lo.alias("product_a_id"), hi.alias("product_b_id"))
                      .agg(F.max_by(F.col("co_purchase_count"), reversed_row)
                            .cast("double").alias("weight")))


def load_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_edges(pair_counts(read_table(spark, tables_dir, "bought_together")))


def _titles(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.coalesce("title", F.lit("")).alias("title"))


def top_edges(edges: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    """The k heaviest edges with both titles; ties by the two ids ascending."""
    top = rank_top(edges, [F.col("weight").desc(), "product_a_id", "product_b_id"], k)
    titles = _titles(products)
    named = (top.join(titles.select(F.col("product_id").alias("product_a_id"),
                                    F.col("title").alias("product_a")), "product_a_id", "left")
                .join(titles.select(F.col("product_id").alias("product_b_id"),
                                    F.col("title").alias("product_b")), "product_b_id", "left"))
    return named.select("rank", "product_a_id", "product_b_id", "weight",
                        F.coalesce("product_a", F.lit("")).alias("product_a"),
                        F.coalesce("product_b", F.lit("")).alias("product_b"))


def co_purchase_top_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_edges(load_graph_edges(spark, tables_dir), load_products(spark, tables_dir))


def weighted_degree(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("product_a_id").alias("product_id"), "weight").unionByName(
        edges.select(F.col("product_b_id").alias("product_id"), "weight"))
    return ends.groupBy("product_id").agg(F.sum("weight").alias("weighted_degree"))


def _brandes_dependencies(sources: np.ndarray, indptr: np.ndarray, indices: np.ndarray,
                          weights: np.ndarray, n: int) -> np.ndarray:
    """Sum over the given sources of Brandes' dependency of every node."""
    total = np.zeros(n)
    for s in sources:
        dist = np.full(n, np.inf)
        sigma = np.zeros(n)
        preds: list[list[int]] = [[] for _ in range(n)]
        order: list[int] = []
        dist[s] = 0.0
        sigma[s] = 1.0
        heap = [(0.0, int(s))]
        done = np.zeros(n, dtype=bool)
        while heap:
            d, v = heapq.heappop(heap)
            if done[v] or d > dist[v]:
                continue
            done[v] = True
            order.append(v)
            for pos in range(indptr[v], indptr[v + 1]):
                w = int(indices[pos])
                nd = d + weights[pos]
                if nd < dist[w]:
                    dist[w] = nd
                    sigma[w] = sigma[v]
                    preds[w] = [v]
                    heapq.heappush(heap, (nd, w))
                elif nd == dist[w] and not done[w]:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = np.zeros(n)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1.0 + delta[w])
            if w != s:
                total[w] += delta[w]
    return total


def betweenness(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(product_id, betweenness) of every node with an edge, lengths = weights.

    Normalised by 1/((n-1)(n-2)) over all ordered sources, which equals the
    unordered-pair sum times 2/((n-1)(n-2)); 0 when n <= 2.
    """
    n_edges = edges.count()
    if n_edges > MAX_BROADCAST_EDGES:
        links = edges.select(F.col("product_a_id").alias("a"), F.col("product_b_id").alias("b"), "weight")
        sums = all_dependencies(links)
        n = sums.count()
        scale = 1.0 / ((n - 1) * (n - 2)) if n > 2 else 0.0
        return sums.select(F.col("node").alias("product_id"), (F.col("dependency") * scale).alias("betweenness"))
    edge_pdf = edges.select("product_a_id", "product_b_id", "weight").toPandas()
    node_ids = np.unique(np.concatenate([edge_pdf["product_a_id"].to_numpy(),
                                         edge_pdf["product_b_id"].to_numpy()]))
    n = len(node_ids)
    schema = "product_id bigint, betweenness double"
    if n == 0:
        return spark.createDataFrame([], schema)
    a = np.searchsorted(node_ids, edge_pdf["product_a_id"].to_numpy())
    b = np.searchsorted(node_ids, edge_pdf["product_b_id"].to_numpy())
    w = edge_pdf["weight"].to_numpy(dtype=float)
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    ww = np.concatenate([w, w])
    order = np.lexsort((dst, src))
    src, dst, ww = src[order], dst[order], ww[order]
    indptr = np.zeros(n + 1, dtype=np.int64)
    np.add.at(indptr, src + 1, 1)
    indptr = np.cumsum(indptr)
    graph = spark.sparkContext.broadcast((indptr, dst.astype(np.int64), ww, n))
    scale = 1.0 / ((n - 1) * (n - 2)) if n > 2 else 0.0

    def run_sources(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g_indptr, g_indices, g_weights, g_n = graph.value
        for pdf in batches:
            if pdf.empty:
                continue
            dep = _brandes_dependencies(pdf["node"].to_numpy(), g_indptr, g_indices,
                                        g_weights, g_n)
            nz = np.nonzero(dep)[0]
            yield pd.DataFrame({"node": nz.astype(np.int64), "dep": dep[nz]})

    parts = max(1, min(n, spark.sparkContext.defaultParallelism * 4))
    sources = spark.range(n).withColumnRenamed("id", "node").repartition(parts, "node")
    deps = (sources.mapInPandas(run_sources, "node bigint, dep double")
                   .groupBy("node").agg(F.sum("dep").alias("dep")))
    ids = spark.createDataFrame(pd.DataFrame({"node": np.arange(n, dtype=np.int64),
                                              "product_id": node_ids.astype(np.int64)}))
    return (ids.join(deps, "node", "left")
               .select("product_id",
                       (F.coalesce("dep", F.lit(0.0)) * F.lit(scale)).alias("betweenness")))


def graph_nodes(spark: SparkSession, edges: DataFrame, products: DataFrame) -> DataFrame:
    """Per node: title ('' if unknown), weighted degree and betweenness."""
    edges = edges.persist()
    nodes = weighted_degree(edges).join(betweenness(spark, edges), "product_id")
    return (nodes.join(_titles(products), "product_id", "left")
                 .select("product_id", F.coalesce("title", F.lit("")).alias("title"),
                         "weighted_degree", "betweenness"))


def co_purchase_graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_nodes(spark, load_graph_edges(spark, tables_dir), load_products(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the edge table and the top edges.
# ---------------------------------------------------------------------------

EDGES_SQL = PRODUCTS_SQL + """
, q AS (SELECT * FROM pairs WHERE co_purchase_count >= 5 AND product_a_id <> product_b_id)
, edges AS (
  SELECT least(product_a_id, product_b_id) AS product_a_id,
         greatest(product_a_id, product_b_id) AS product_b_id,
         CAST(arg_max(co_purchase_count, CAST(product_a_id > product_b_id AS INT)) AS DOUBLE) AS weight
  FROM q GROUP BY 1, 2
)
"""

CO_PURCHASE_TOP_EDGES_SQL = EDGES_SQL + """
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY weight DESC, product_a_id, product_b_id) AS INT) AS rank, *
  FROM edges ORDER BY weight DESC, product_a_id, product_b_id LIMIT 50
)
SELECT rank, t.product_a_id, t.product_b_id, weight,
       coalesce(a.title, '') AS product_a, coalesce(b.title, '') AS product_b
FROM top t LEFT JOIN products a ON t.product_a_id = a.product_id
           LEFT JOIN products b ON t.product_b_id = b.product_id
"""
