"""Cox regression of the time to a customer's second purchase.

Spark sums what the likelihood needs per day of duration. There are no more such rows than days in the shop's
history, however many customers it has, so each Newton step is one grouped sum and a small solve.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.parsing import log1p_clipped
from cartwheel.models.distributions import normal_sf
from cartwheel.models.regression import standardize
from cartwheel.operators.common import with_totals
from cartwheel.operators.customers import load_transactions, whole_days
from cartwheel.session import require_checkpoint_dir

#: Feature names, and the columns of the first order that they come from.
FEATURES = {"net": "monetary_value", "items": "total_items", "ship": "total_shipping", "disc": "total_discount"}
COX_SCHEMA = ("term string, coef double, std_err double, z double, p_value double, hazard_ratio double, "
              "n_customers bigint, n_events bigint")
STEPS = 60


def second_purchases(tx: DataFrame) -> DataFrame:
    """One row per customer: ``days`` to the second purchase (``event`` 1) or to the end of the data (0), and features."""
    by_time = Window.partitionBy("customer_id").orderBy("date", "order_id")
    first_two = (tx.select("customer_id", "order_id", "date", *FEATURES.values())
                 .withColumn("n", F.row_number().over(by_time)).filter("n <= 2"))
    first = [F.max(F.when(F.col("n") == 1, F.coalesce(c, F.lit(0.0)))).alias(f"_{name}") for name, c in FEATURES.items()]
    subjects = first_two.groupBy("customer_id").agg(
        F.min("date").alias("start"), F.max(F.when(F.col("n") == 2, F.col("date"))).alias("second"), *first)
    timed = with_totals(subjects, tx.agg(F.max("date").alias("_end"))).select(
        "customer_id", whole_days(F.coalesce("second", "_end"), F.col("start")).alias("days"),
        F.col("second").isNotNull().cast("int").alias("event"),
        *(log1p_clipped(f"_{name}").alias(f"_{name}") for name in FEATURES))
    return standardize(timed, {name: f"_{name}" for name in FEATURES}).select("customer_id", "days", "event", *FEATURES)


def _likelihood(subjects: DataFrame, names: list[str], beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood with Breslow ties, its gradient and the observed information."""
    k = len(names)
    risk = F.exp(sum((F.col(c) * float(b) for c, b in zip(names, beta)), F.lit(0.0)))
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    days = subjects.withColumn("_r", risk).groupBy("days").agg(
        F.sum("event"), *(F.sum(F.col(c) * F.col("event")) for c in names), F.sum("_r"),
        *(F.sum(F.col("_r") * F.col(c)) for c in names),
        *(F.sum(F.col("_r") * F.col(names[i]) * F.col(names[j])) for i, j in upper)).toPandas()
    rows = days.sort_values("days", ascending=False).to_numpy(dtype=float)[:, 1:]
    events, x = rows[:, 0], rows[:, 1:1 + k]
    # Whoever lasts at least as long is at risk, so the sums run down from the longest duration.
    at_risk = np.cumsum(rows[:, 1 + k:], axis=0)
    total, mean = at_risk[:, 0], at_risk[:, 1:1 + k] / at_risk[:, :1]
    second = np.zeros((len(rows), k, k))
    for n, (i, j) in enumerate(upper):
        second[:, i, j] = second[:, j, i] = at_risk[:, 1 + k + n] / total
    value = float((x @ beta).sum() - events @ np.log(total))
    spread = second - mean[:, :, None] * mean[:, None, :]
    return value, x.sum(axis=0) - events @ mean, np.tensordot(events, spread, axes=1)


def _maximum(subjects: DataFrame, names: list[str], n_events: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and observed information; None where no finite maximum exists or it isn't the only one."""
    beta, step = np.zeros(len(names)), np.zeros(len(names))
    best = -np.inf
    for _ in range(STEPS):
        value, gradient, information = _likelihood(subjects, names, beta + step)
        if not value >= best - 1e-9 * abs(value):
            step = step / 2
            continue
        beta, best = beta + step, value
        if len(names) and np.linalg.eigvalsh(information)[0] < 1e-9 * n_events:
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max(initial=0.0) < 1e-8:
            return beta, information
    return None


def cox_regression(subjects: DataFrame) -> DataFrame:
    """One row per feature of ``subjects`` (days, event, standardised features); see ``second_purchases``.

    A constant feature has coefficient 0. Without events, or without a single finite maximum, there are no rows.
    """
    spark = subjects.sparkSession
    require_checkpoint_dir(spark)
    subjects = subjects.checkpoint()
    counts = subjects.agg(F.count("*").alias("n"), F.sum("event").alias("events"),
                          *(F.max(F.abs(c)).alias(c) for c in FEATURES)).first()
    names = [c for c in FEATURES if counts[c]]
    fitted = _maximum(subjects, names, counts["events"]) if counts["events"] else None
    if fitted is None:
        return spark.createDataFrame([], COX_SCHEMA)
    errors = np.sqrt(np.diag(np.linalg.inv(fitted[1])))
    known = {c: (float(b), float(e), float(b / e), 2 * normal_sf(abs(b / e)), float(np.exp(b)))
             for c, b, e in zip(names, fitted[0], errors)}
    return spark.createDataFrame([(c, *known.get(c, (0.0, None, None, None, 1.0)), counts["n"], counts["events"])
                                  for c in FEATURES], COX_SCHEMA)


def repeat_purchase_cox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which traits of a first order make a second purchase come sooner."""
    return cox_regression(second_purchases(load_transactions(spark, tables_dir)))
