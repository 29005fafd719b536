"""Shortest-path dependencies of a weighted graph by repeated joins, for graphs that don't fit in one task.

All steps are joins and grouped sums over rows (source, node). The sources are worked through in blocks, so that
the number of such rows stays bounded however large the graph is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import require_checkpoint_dir

#: Rows (source, node) of one block, about.
BLOCK_ROWS = 50_000_000
PAIR = ["source", "node"]


def shortest_lengths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Length of the shortest path from every source to each node that it reaches: source, node, length.

    Each round extends the paths found last by one link and keeps what is shorter than before.
    """
    best = sources.select(F.col("node").alias("source"), "node", F.lit(0.0).alias("length")).checkpoint()
    changed = best
    while True:
        tried = (changed.join(links, changed["node"] == links["a"]).groupBy("source", F.col("b").alias("node"))
                 .agg(F.min(F.col("length") + F.col("weight")).alias("found")))
        changed = (tried.join(best, PAIR, "left").filter("length is null or found < length")
                   .select(*PAIR, F.col("found").alias("length")).checkpoint())
        if changed.isEmpty():
            return best
        best = best.join(changed.select(*PAIR), PAIR, "left_anti").unionByName(changed).checkpoint()


def carried(values: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Carry values (source, node, value) along the steps of shortest paths until none is left; all of them, by number of steps."""
    out, at = None, 0
    while not values.isEmpty():
        here = values.withColumn("steps", F.lit(at))
        out = here if out is None else out.unionByName(here)
        values, at = step(values).groupBy(*PAIR).agg(F.sum("value").alias("value")).checkpoint(), at + 1
    return out if out is not None else values.withColumn("steps", F.lit(at))


def dependencies(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Per node, the share of shortest paths from the sources to all other nodes that pass through it: node, dependency."""
    lengths = shortest_lengths(links, sources)
    to = lengths.select("source", F.col("node").alias("b"), F.col("length").alias("to_length"))
    steps = (lengths.join(links, lengths["node"] == links["a"]).join(to, ["source", "b"])
             .filter("to_length = length + weight").select("source", "a", "b").checkpoint())
    start = sources.select(F.col("node").alias("source"), "node", F.lit(1.0).alias("value"))
    forward = lambda values: (values.withColumnRenamed("node", "a").join(steps, ["source", "a"])
                              .select("source", F.col("b").alias("node"), "value"))
    paths = carried(start, forward).groupBy(*PAIR).agg(F.sum("value").alias("paths")).checkpoint()
    # A node passes on to its predecessors what it collects, in proportion to their numbers of paths.
    end = lambda name: paths.select("source", F.col("node").alias(name), F.col("paths").alias(f"paths_{name}"))
    shares = (steps.join(end("a"), ["source", "a"]).join(end("b"), ["source", "b"])
              .select("source", "a", "b", (F.col("paths_a") / F.col("paths_b")).alias("share")).checkpoint())
    back = lambda values: (values.withColumnRenamed("node", "b").join(shares, ["source", "b"])
                           .select("source", F.col("a").alias("node"), (F.col("value") * F.col("share")).alias("value")))
    reached = lengths.filter("node <> source").select(*PAIR, F.lit(1.0).alias("value"))
    return (carried(reached, back).filter("steps > 0 and node <> source")
            .groupBy("node").agg(F.sum("value").alias("dependency")))


def all_dependencies(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Dependencies on every node, summed over all sources: node, dependency. ``edges`` has a, b and weight, one row per pair."""
    require_checkpoint_dir(edges.sparkSession)
    links = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")).checkpoint()
    nodes = links.select(F.col("a").alias("node")).distinct().checkpoint()
    n = nodes.count()
    n_blocks = max(1, -(-n * n // block_rows))
    out = nodes.withColumn("dependency", F.lit(0.0))
    for block in range(n_blocks):
        sources = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(n_blocks)) == block)
        out = out.unionByName(dependencies(links, sources).checkpoint())
    return out.groupBy("node").agg(F.sum("dependency").alias("dependency"))
