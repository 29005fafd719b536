"""Agglomerative clustering by nearest-neighbour chains, and average linkage of postcodes per store.

A store's postcode rows are at most a few hundred, so each store is clustered in one task. Clustering of all
customers, which no task could hold, is in ``ward``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.parsing import log1p_clipped, plain_decimal_or_zero
from cartwheel.operators.common import empty_frame
from cartwheel.sources.tables import COHORT_MEASURES, read_table


def nn_chain(dist: np.ndarray, sizes: np.ndarray, method: str) -> list[tuple[float, int]]:
    """Merge heights and sizes of an agglomerative clustering (nearest-neighbour chain).

    ``dist`` is the full symmetric matrix of cluster distances: plain
    distances for 'average', squared Ward distances for 'ward'. Lance-Williams
    updates keep it current; the returned heights are distances (square root
    taken for Ward).
    """
    n = len(sizes)
    d = dist.astype(float).copy()
    np.fill_diagonal(d, np.inf)
    size = sizes.astype(float).copy()
    active = np.ones(n, dtype=bool)
    merges: list[tuple[float, int]] = []
    chain: list[int] = []
    remaining = n
    while remaining > 1:
        if not chain:
            chain.append(int(np.flatnonzero(active)[0]))
        a = chain[-1]
        row = np.where(active, d[a], np.inf)
        row[a] = np.inf
        b = int(np.argmin(row))
        if len(chain) > 1 and row[chain[-2]] <= row[b]:
            b = chain[-2]
        if len(chain) > 1 and b == chain[-2]:
            chain.pop()
            chain.pop()
            h = d[a, b]
            sa, sb = size[a], size[b]
            if method == "ward":
                sk = size
                new = ((sa + sk) * d[a] + (sb + sk) * d[b] - sk * h) / (sa + sb + sk)
                merges.append((float(np.sqrt(max(h, 0.0))), int(sa + sb)))
            else:
                new = (sa * d[a] + sb * d[b]) / (sa + sb)
                merges.append((float(h), int(sa + sb)))
            d[a, :] = new
            d[:, a] = new
            d[a, a] = np.inf
            active[b] = False
            d[b, :] = np.inf
            d[:, b] = np.inf
            size[a] = sa + sb
            remaining -= 1
        else:
            chain.append(b)
    return merges


def _ordered(merges: list[tuple[float, int]]) -> pd.DataFrame:
    out = pd.DataFrame(merges, columns=["height", "size"]).sort_values(
        ["height", "size"], kind="stable").reset_index(drop=True)
    out.insert(0, "step", np.arange(1, len(out) + 1, dtype=np.int32))
    out["size"] = out["size"].astype(np.int64)
    return out


# ---------------------------------------------------------------------------
# Average linkage of postcodes, per store
# ---------------------------------------------------------------------------

def postcode_features(cohorts: DataFrame) -> DataFrame:
    """(store_id, x0..x8): ln(1 + max(measure, 0)) per cohort row (unparseable -> 0)."""
    return cohorts.select("store_id", *[log1p_clipped(plain_decimal_or_zero(m)).alias(m)
                                        for m in COHORT_MEASURES])


def average_linkage_per_store(features: DataFrame, min_rows: int = 15) -> DataFrame:
    """(store_id, step, height, size): per store, average linkage on standardised rows."""
    measures = [c for c in features.columns if c != "store_id"]

    def per_store(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return empty_frame({"store_id": "int64", "step": "int32", "height": "float64",
                                "size": "int64"})
        x = pdf[measures].to_numpy(dtype=float)
        sd = x.std(axis=0)
        z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
        dist = np.sqrt(np.maximum(((z[:, None, :] - z[None, :, :]) ** 2).sum(-1), 0.0))
        out = _ordered(nn_chain(dist, np.ones(len(z)), "average"))
        out.insert(0, "store_id", pdf["store_id"].iloc[0])
        return out

    return features.groupBy("store_id").applyInPandas(
        per_store, "store_id bigint, step int, height double, size bigint")


def postcode_average_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_linkage_per_store(postcode_features(read_table(spark, tables_dir, "postcode_cohorts")))
