"""Search for a stated set of query vectors among all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096

#: Takes the block's vectors, the queries, and their ids; returns rows of hits (query, vector, score).
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding, width) that can take part, one per vec_id.

    Left out are null ids and vectors that are null, empty or hold null or non-finite components. Of rows that
    repeat a vec_id the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .withColumn("width", F.size("embedding")))


def matrix(table: pa.Table) -> np.ndarray:
    """The table's embeddings as one matrix."""
    column = table["embedding"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def first_copies(rows: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Row numbers without the copies of a vector beyond its ``most`` smallest ids, which can't be among the hits."""
    keys = np.ascontiguousarray(rows + 0.0).view(np.dtype((np.void, rows.itemsize * rows.shape[1]))).ravel()
    _, group = np.unique(keys, return_inverse=True)
    order = np.lexsort((ids, group))
    heads = np.flatnonzero(np.diff(group[order], prepend=-1))
    nth = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    return np.sort(order[nth < most])


def nearest(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """The ``k`` best hits per query by score, ties to the smaller vec_id: query_id, rank, vec_id, score.

    Rows and queries are dealt out over a grid of blocks of bounded size, so every cell fits in one task; each
    cell returns its own ``k`` best, and only those are compared further. Vectors meet queries of their own width.
    """
    rows = stored(usable(vectors))
    queries = rows.filter(is_query)
    n_blocks = 1 + rows.count() // ROWS_PER_BLOCK
    n_parts = 1 + queries.count() // QUERIES_PER_BLOCK
    cells = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["width", "block", "part"]
    data = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"), cells(n_parts).alias("part"))
    asked = queries.select("*", cells(n_blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).cast("int").alias("part"))
    kind = {"long": pa.int64(), "double": pa.float64()}[score_type]
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", kind)])

    def within(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        ids, all_rows = left["vec_id"].to_numpy(), matrix(left)
        keep = first_copies(all_rows, ids, k + 1)
        query, hit, score = search(all_rows[keep], ids[keep], matrix(right), right["vec_id"].to_numpy())
        return pa.table([pa.array(query), pa.array(hit), pa.array(score, type=kind)], schema=schema)

    found = (data.groupBy(*cell).cogroup(asked.groupBy(*cell))
             .applyInArrow(within, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, best first, ties to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]
