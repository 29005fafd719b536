"""What the order-level regressions are worth: fit statistics, residual checks and standard errors.

Everything comes from a few aggregates over the orders. Residuals are never gathered in one task: their global order
is cut into range partitions that are joined at their borders, and quartiles are found by narrowing down.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.models.distributions import f_upper_tail, student_t_quantile, student_t_two_sided_p
from cartwheel.models.regression import (
    FEATURES, MIN_ORDERS, TERMS, gram, least_absolute_deviation, linear_combination, regression_frame)
from cartwheel.session import require_checkpoint_dir
from cartwheel.sources.orders import load_current_orders

#: Values that may be sorted at once.
FEW_VALUES = 100_000

DIAGNOSTICS = ["f_statistic", "f_p_value", "log_likelihood", "aic", "bic", "durbin_watson", "skew", "kurtosis",
               "jarque_bera", "jarque_bera_p_value"]


def ratio(a: float, b: float) -> float | None:
    return a / b if b else None


def squared_steps(values: DataFrame, order: list[str], value: str) -> float:
    """Sum of squared differences between successive rows in the order of some columns."""
    spark = values.sparkSession
    require_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written down, because the partitions must stay as they are.
    ranged = (values.select(*order, value).repartitionByRange(parts, *order)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    step = F.col(value) - F.lag(value).over(Window.partitionBy("part").orderBy(*order))
    place = F.struct(*order)
    borders = (ranged.withColumn("step", step).groupBy("part")
               .agg(F.sum(F.col("step") * F.col("step")).alias("inside"), F.min_by(value, place).alias("first"),
                    F.max_by(value, place).alias("last")).orderBy("part").collect())
    between = sum((b["first"] - a["last"]) ** 2 for a, b in zip(borders, borders[1:]))
    return between + sum(part["inside"] or 0.0 for part in borders)


def ols_diagnostics(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """One row of fit statistics of net on the features, or none for fewer than MIN_ORDERS orders.

    ``frame`` has order_id, exported_at, net and the features. Statistics whose denominator is zero are null.
    """
    schema = "n_obs bigint, " + ", ".join(f"{name} double" for name in DIAGNOSTICS)
    frame = frame.select("order_id", "exported_at", "net", *FEATURES).persist()
    xtx, xty, _, n = gram(frame, FEATURES, "net")[None][:4]
    if n < MIN_ORDERS:
        frame.unpersist()
        return spark.createDataFrame([], schema)
    e = frame.withColumn("e", F.col("net") - linear_combination(FEATURES, np.linalg.pinv(xtx) @ xty))
    off = F.col("net") - float(xty[0] / n)
    power = lambda k: F.avg(F.pow("e", F.lit(k)))
    m2, m3, m4, tss = e.agg(power(2), power(3), power(4), F.sum(off * off)).first()
    rss, dof = n * m2, n - len(TERMS)
    f = ratio((tss - rss) / len(FEATURES), rss / dof)
    likelihood = -n / 2 * (math.log(2 * math.pi * m2) + 1) if m2 else None
    skew, kurtosis = ratio(m3, m2 ** 1.5), ratio(m4, m2 * m2)
    jarque_bera = n / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4) if m2 else None
    row = (n, f, f_upper_tail(f, len(FEATURES), dof) if f is not None else None, likelihood,
           2 * len(TERMS) - 2 * likelihood if m2 else None, len(TERMS) * math.log(n) - 2 * likelihood if m2 else None,
           squared_steps(e, ["exported_at", "order_id"], "e") / rss if m2 else None, skew, kurtosis, jarque_bera,
           math.exp(-jarque_bera / 2) if m2 else None)
    frame.unpersist()
    return spark.createDataFrame([row], schema)


def ols_fit_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit statistics and residual checks of the least-squares regression of order net."""
    return ols_diagnostics(spark, regression_frame(load_current_orders(spark, tables_dir), ["exported_at"]))


def value_at(values: DataFrame, column: Column, place: int, few: int = FEW_VALUES) -> float:
    """The value at a place, counted from 0, in ascending order.

    Two values from the data, a little below and above the place, cut the others into slots; only the slot that holds the
    place is looked at further, until it has ``few`` values or is one of the two.
    """
    rows = values.select(column.alias("x")).filter("x is not null")
    n = rows.count()
    while n > few:
        share, margin = (place + 0.5) / n, few / (4 * n)
        low, high = rows.agg(F.percentile_approx("x", [max(share - margin, 0.0), min(share + margin, 1.0)])).first()[0]
        x = F.col("x")
        slot = F.when(x < low, 0).when(x == low, 1).when(x < high, 2).when(x == high, 3).otherwise(4)
        for found in rows.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).orderBy("slot").collect():
            if place < found["n"]:
                break
            place -= found["n"]
        if found["slot"] in (1, 3):
            return low if found["slot"] == 1 else high
        rows, n = rows.filter(slot == found["slot"]), found["n"]
    return sorted(row["x"] for row in rows.collect())[place]


def quantile(values: DataFrame, column: Column, n: int, share: float, few: int = FEW_VALUES) -> float:
    """Quantile of ``n`` values, interpolated linearly between neighbours."""
    place = share * (n - 1)
    low = value_at(values, column, math.floor(place), few)
    return low if place == math.floor(place) else low + (place % 1) * (value_at(values, column, math.ceil(place), few) - low)


def median_inference(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Per term of the median regression its standard error, t test and 95 percent interval; none below MIN_ORDERS orders.

    Errors follow from the sparsity, one over the density of the residuals at zero, which a kernel estimates. A feature
    that does not vary has null statistics.
    """
    schema = ("term string, coef double, std_err double, t double, p_value double, ci_low double, ci_high double, "
              "bandwidth double, sparsity double, n_obs bigint")
    frame = frame.select("net", *FEATURES).persist()
    xtx, _, _, n = gram(frame, FEATURES, "net")[None][:4]
    if n < MIN_ORDERS:
        frame.unpersist()
        return spark.createDataFrame([], schema)
    fitted = {row["term"]: row["coef"] for row in least_absolute_deviation(spark, frame).collect()}
    coef = np.array([fitted[term] for term in TERMS])
    e = F.col("net") - linear_combination(FEATURES, coef)
    z = NormalDist().inv_cdf
    h = (z(0.975) ** 2 * 1.5 / (2 * math.pi) / n) ** (1 / 3)
    spread = (quantile(frame, e, n, 0.75) - quantile(frame, e, n, 0.25)) / 1.34
    bandwidth = min(frame.agg(F.stddev_pop("net")).first()[0], spread) * (z(0.5 + h) - z(0.5 - h))
    sparsity = None
    if bandwidth:
        near = F.when(F.abs(e) <= bandwidth, 0.75 * (1 - F.pow(e / bandwidth, F.lit(2))))
        sparsity = ratio(n * bandwidth, frame.agg(F.sum(near)).first()[0] or 0.0)
    varies = np.diag(xtx) > 0
    inverse = np.zeros(len(TERMS))
    inverse[varies] = np.diag(np.linalg.pinv(xtx[np.ix_(varies, varies)]))
    dof = n - len(TERMS)
    rows = []
    for term, b, known, diagonal in zip(TERMS, coef.tolist(), varies, inverse):
        error = sparsity / 2 * math.sqrt(diagonal) if known and sparsity is not None else None
        t = ratio(b, error) if error is not None else None
        width = student_t_quantile(0.975, dof) * error if error is not None else None
        rows.append((term, b, error, t, student_t_two_sided_p(t, dof) if t is not None else None,
                     b - width if width is not None else None, b + width if width is not None else None, bandwidth, sparsity, n))
    frame.unpersist()
    return spark.createDataFrame(rows, schema)


def median_regression_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard errors, tests and intervals of the median regression of order net."""
    return median_inference(spark, regression_frame(load_current_orders(spark, tables_dir)))
