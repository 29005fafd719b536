"""The Cox regression against the partial likelihood as it is defined, on made-up customers."""

from __future__ import annotations

import numpy as np
import pandas as pd

from cartwheel.models import survival


def _log_likelihood(days, event, x, beta):
    risk = x @ beta
    return sum(risk[i] - np.log(np.exp(risk[days >= days[i]]).sum()) for i in np.flatnonzero(event))


def _subjects(spark, days, event, x):
    frame = pd.DataFrame(x, columns=list(survival.FEATURES)).assign(days=days, event=event)
    return spark.createDataFrame(frame)


def test_cox_maximises_the_partial_likelihood(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(150, 4))
    x[:, 3] = 0.0
    days = np.floor(rng.exponential(20 * np.exp(-x[:, 0] + 0.5 * x[:, 1]))).astype(int)
    event = (days < 40).astype(int)
    days = np.minimum(days, 40)
    got = survival.cox_regression(_subjects(spark, days, event, x)).toPandas().set_index("term")
    beta, h = got["coef"].to_numpy(), 1e-4
    f = lambda *moves: _log_likelihood(days, event, x, beta + sum(moves, np.zeros(4)))
    e = np.eye(4)[:3] * h
    gradient = [(f(a) - f(-a)) / (2 * h) for a in e]
    hessian = np.array([[(f(a, b) - f(a, -b) - f(-a, b) + f(-a, -b)) / (4 * h * h) for a in e] for b in e])
    np.testing.assert_allclose(gradient, 0, atol=1e-4)
    np.testing.assert_allclose(got["std_err"][:3], np.sqrt(np.diag(np.linalg.inv(-hessian))), rtol=1e-3)
    assert got.loc["disc", "coef"] == 0 and got.loc["disc", "hazard_ratio"] == 1 and np.isnan(got.loc["disc", "z"])
    assert set(got["n_events"]) == {event.sum()} and set(got["n_customers"]) == {150}


def test_cox_without_a_finite_maximum_has_no_rows(spark):
    x = np.zeros((20, 4))
    x[:, 0] = np.repeat([-1.0, 1.0], 10)
    days = np.r_[np.full(10, 30), np.arange(10)]
    assert survival.cox_regression(_subjects(spark, days, (days < 30).astype(int), x)).count() == 0
    assert survival.cox_regression(_subjects(spark, days, np.zeros(20, int), x)).count() == 0


def test_second_purchases_by_hand(spark):
    # Made-up purchases: a comes back after 2.5 days, b twice in one second, c never; data end on 1 March.
    rows = [("1", "a", "2024-01-01 00:00:00", 10.0, 1.0), ("2", "a", "2024-01-03 12:00:00", 99.0, 9.0),
            ("3", "a", "2024-03-01 00:00:00", 99.0, 9.0), ("5", "b", "2024-02-01 08:00:00", 99.0, None),
            ("4", "b", "2024-02-01 08:00:00", 20.0, None), ("6", "c", "2024-02-20 12:00:00", 30.0, -3.0)]
    tx = spark.createDataFrame(rows, "order_id string, customer_id string, date string, monetary_value double, total_items double")
    tx = tx.selectExpr("* except (date)", "cast(date as timestamp_ntz) as date", "0D as total_shipping", "0D as total_discount")
    got = survival.second_purchases(tx).toPandas().set_index("customer_id").sort_index()
    assert list(got["days"]) == [2, 0, 9] and list(got["event"]) == [1, 1, 0]
    for name, values in (("net", [10, 20, 30]), ("items", [1, 0, 0]), ("ship", [0, 0, 0])):
        x = np.log1p(values)
        np.testing.assert_allclose(got[name], (x - x.mean()) / (x.std() or 1.0), atol=1e-12)
