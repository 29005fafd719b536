"""Shared steps of the training-data operators: intermediate tables, component labels, array helpers."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import require_checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """A fresh path inside the shared checkpoint folder; nothing exists there yet."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that a lost executor costs no recomputation."""
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int, limit: int = 200_000) -> DataFrame:
    """Hint a broadcast for a frame of few, narrow rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if rows <= limit else df


def min_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member index of every node's component, for the links ``a[i] - b[i]`` among ``n`` nodes."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        while True:
            jumped = label[label]
            if np.array_equal(jumped, label):
                break
            label = jumped
        open_links = label[a] != label[b]
        a, b = a[open_links], b[open_links]
    return label


def component_roots(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row (node, root) per node that is not its own root.

    Alternates large-star and small-star contractions (Kiveris et al., 2014): every node first
    hands its larger neighbours to its smallest neighbour, then its smaller ones. Each pass
    is a min per node and one join, so no component is ever gathered in one task. The root
    is the component's smallest node. Self links and repeats are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u <> v").distinct())
    mark = None
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        edges = stored(joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionAll(least.select("u", F.col("m").alias("v")))
                       .filter("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
