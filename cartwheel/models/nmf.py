"""Non-negative factorisation of the product co-occurrence matrix.

The scaled matrix is V = max(M, 1e-6) / max(M), a sparse part plus a constant floor. The factors W and H are
tables of one short row per product. Each is fitted anew while the other stays as it is (alternating
non-negative least squares): the matrix cells are joined with the fixed factor and summed per product, which
gives every product a small problem of its own. Only sums over whole factors, k x k numbers, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.pairs import cooccurrence_entries, load_products
from cartwheel.session import require_checkpoint_dir
from cartwheel.sources.tables import read_table

FLOOR = 1e-6
SWEEPS = 500


@dataclass
class Side:
    """One factor: a row (product_id, pull, f) per product, and sums over its rows.

    ``pull`` is the product's row of the matrix times the other factor, ``f`` the fitted loadings.
    """

    rows: DataFrame
    gram: np.ndarray
    total: np.ndarray
    match: float


def nonnegative_rows(pull: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Row by row, the x >= 0 with the least x G x' - 2 x c', by coordinate descent over all rows at once."""
    x = np.zeros_like(pull)
    diagonal = np.maximum(np.diag(gram), 1e-300)
    for _ in range(SWEEPS):
        before = x.copy()
        for i in range(len(gram)):
            x[:, i] = np.maximum(x[:, i] + (pull[:, i] - x @ gram[:, i]) / diagonal[i], 0.0)
        if np.abs(x - before).max(initial=0.0) <= 1e-10 * x.max(initial=0.0):
            break
    return x


def fitter(gram: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(f=list(nonnegative_rows(np.stack(rows["pull"].to_list()), gram)))
    return fit


def summed(rows: DataFrame, k: int) -> Side:
    """Sums over all products: f'f, f, and how well f matches its pull."""
    f = [F.col("f")[i] for i in range(k)]
    sums = ([F.sum(a * b) for a in f for b in f] + [F.sum(a) for a in f]
            + [F.sum(sum(a * F.col("pull")[i] for i, a in enumerate(f)))])
    got = np.array(rows.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first(), dtype=float)
    return Side(rows, got[:k * k].reshape(k, k), got[k * k:-1], got[-1])


def factorize(entries: DataFrame, products: DataFrame, max_components: int = 6, rounds: int = 100,
              tolerance: float = 1e-3, floor: float = FLOOR) -> tuple[Side, Side, float] | None:
    """W, H and the squared error of V = max(M, floor) / max(M), or None without products.

    ``entries`` holds the cells (i, j, value) of the symmetric M that are not 0, ``products`` every product_id once.
    Ends when a round lowers the error by less than ``tolerance`` of it, at the latest after ``rounds``.
    """
    require_checkpoint_dir(entries.sparkSession)
    ids = products.select("product_id").checkpoint()
    n = ids.count()
    if n == 0:
        return None
    k = max(2, min(max_components, n - 1))
    cells = entries.select("i", "j", F.greatest("value", F.lit(floor)).alias("value")).checkpoint()
    scale = max(cells.agg(F.max("value")).first()[0] or floor, floor)
    least = floor / scale
    cells = cells.select("i", "j", (F.col("value") / scale - least).alias("above"))
    squares, filled = cells.agg(F.sum((F.col("above") + least) ** 2), F.count("*")).first()
    size = (squares or 0.0) + least ** 2 * (n * n - filled)

    def fitted(other: Side) -> Side:
        f = [F.col("f")[i] for i in range(k)]
        pulls = (cells.join(other.rows.select("product_id", "f"), F.col("j") == F.col("product_id"))
                 .groupBy(F.col("i").alias("product_id"))
                 .agg(*(F.sum(F.col("above") * a).alias(f"p{i}") for i, a in enumerate(f))))
        pull = F.array(*(F.coalesce(f"p{i}", F.lit(0.0)) + float(least * other.total[i]) for i in range(k)))
        rows = (ids.join(pulls, "product_id", "left").select("product_id", pull.alias("pull"))
                .mapInPandas(fitter(other.gram), "product_id long, pull array<double>, f array<double>"))
        return summed(rows.checkpoint(), k)

    # Pseudorandom, but the same for a product in every run.
    start = F.array(*(F.pmod(F.xxhash64("product_id", F.lit(i)), F.lit(1 << 20)) / float(1 << 20) for i in range(k)))
    w = summed(ids.select("product_id", start.alias("pull"), start.alias("f")), k)
    error = np.inf
    for _ in range(rounds):
        h = fitted(w)
        w = fitted(h)
        last, error = error, max(size - 2 * w.match + float((w.gram * h.gram).sum()), 0.0)
        if last - error <= tolerance * error:
            break
    return w, h, error


def product_factors(entries: DataFrame, products: DataFrame, max_components: int = 6) -> DataFrame:
    """(product_id, factor, loading) of W. The strongest factor comes first; each is as large in W as in H."""
    found = factorize(entries, products, max_components)
    if found is None:
        return products.select("product_id", F.lit(0).alias("factor"), F.lit(0.0).alias("loading"))
    w, h, _ = found
    in_w, in_h = np.sqrt(np.diag(w.gram)), np.sqrt(np.diag(h.gram))
    even = np.sqrt(np.divide(in_h, in_w, out=np.zeros_like(in_w), where=in_w > 0))
    order = np.argsort(-in_w * in_h, kind="stable")
    loadings = F.array(*(F.col("f")[int(i)] * float(even[i]) for i in order))
    return w.rows.select("product_id", F.posexplode(loadings).alias("factor", "loading"))


def _loadings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    products = load_products(spark, tables_dir)
    entries = cooccurrence_entries(read_table(spark, tables_dir, "bought_together"), products)
    return product_factors(entries, products), products


def nmf_product_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six loadings for every product, with its title."""
    loadings, products = _loadings(spark, tables_dir)
    return loadings.join(products.select("product_id", F.coalesce("title", F.lit("")).alias("title")),
                         "product_id", "left")


def nmf_top_products(spark: SparkSession, tables_dir: str, n_factors: int = 3,
                     top: int = 15) -> DataFrame:
    """For the strongest factors, the products with the largest loading, with titles."""
    loadings, products = _loadings(spark, tables_dir)
    w = Window.partitionBy("factor").orderBy(F.abs("loading").desc(), "product_id")
    ranked = (loadings.filter(F.col("factor") < n_factors)
              .withColumn("rank", F.row_number().over(w).cast("int"))
              .filter(F.col("rank") <= top))
    return ranked.join(products.select("product_id", F.coalesce("title", F.lit("")).alias("title")),
                       "product_id", "left").select("factor", "rank", "product_id", "title", "loading")
