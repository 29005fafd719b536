"""Fit statistics and standard errors of the regressions against plain numpy."""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.models import regression_diagnostics as D
from cartwheel.models.distributions import f_upper_tail

SCHEMA = "order_id bigint, exported_at timestamp_ntz, net double, items double, ship double, disc double"


def sample(n, seed=3, constant=False):
    r = np.random.default_rng(seed)
    x = r.normal(size=(n, 3))
    x[:, 2] = 0.0 if constant else x[:, 2]
    y = 3 + x @ [2.0, -1.0, 0.5] + r.standard_t(3, n)
    times = r.integers(0, n // 3, n)  # several orders share an export time
    rows = [(int(i), dt.datetime(2024, 1, 1) + dt.timedelta(hours=int(t)), float(v), *map(float, row))
            for i, t, v, row in zip(r.permutation(n), times, y, x)]
    return rows, np.column_stack([np.ones(n), x]), y


def test_ols_diagnostics(spark):
    rows, x, y = sample(200)
    got = D.ols_diagnostics(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).first()
    e = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    n, rss, tss = len(y), e @ e, ((y - y.mean()) ** 2).sum()
    assert got.f_statistic == pytest.approx((tss - rss) / 3 / (rss / (n - 4)))
    likelihood = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
    assert (got.n_obs, got.log_likelihood, got.aic, got.bic) == pytest.approx(
        (n, likelihood, 8 - 2 * likelihood, 4 * math.log(n) - 2 * likelihood))
    in_order = e[sorted(range(n), key=lambda i: (rows[i][1], rows[i][0]))]
    assert got.durbin_watson == pytest.approx((np.diff(in_order) ** 2).sum() / rss)
    m2, m3, m4 = ((e ** k).mean() for k in (2, 3, 4))
    assert (got.skew, got.kurtosis) == pytest.approx((m3 / m2 ** 1.5, m4 / m2 ** 2))
    assert got.jarque_bera_p_value == pytest.approx(math.exp(-n / 12 * (got.skew ** 2 + (got.kurtosis - 3) ** 2 / 4)))


def test_few_orders_and_a_perfect_fit(spark):
    rows, _, _ = sample(39)
    frame = spark.createDataFrame(rows, SCHEMA)
    assert D.ols_diagnostics(spark, frame).count() == D.median_inference(spark, frame).count() == 0
    flat = D.ols_diagnostics(spark, spark.createDataFrame([(*row[:2], 0.0, *row[3:]) for row in sample(50)[0]], SCHEMA)).first()
    assert (flat.n_obs, flat.f_statistic, flat.durbin_watson, flat.skew, flat.aic) == (50, None, None, None, None)


def test_f_tail():
    assert f_upper_tail(4.0, 2, 10) == pytest.approx((1 + 2 * 4.0 / 10) ** -5)  # closed form for two degrees of freedom
    r = np.random.default_rng(1)
    draws = (r.chisquare(3, 400_000) / 3) / (r.chisquare(30, 400_000) / 30)
    assert f_upper_tail(2.0, 3, 30) == pytest.approx((draws > 2).mean(), abs=3e-3)


def test_quantiles_by_narrowing_down(spark):
    r = np.random.default_rng(2)
    x = np.concatenate([r.normal(size=700), np.full(900, 0.25), [1e9, -1e9]])
    values = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "v double")
    for share in (0.0, 0.1, 0.25, 0.5, 0.7501, 1.0):
        assert D.quantile(values, F.col("v"), len(x), share, few=50) == pytest.approx(np.quantile(x, share))


@pytest.mark.parametrize("constant", [False, True])
def test_median_inference(spark, constant):
    rows, x, y = sample(150, constant=constant)
    got = D.median_inference(spark, spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("term").loc[D.TERMS]
    e, n, z = y - x @ got["coef"].to_numpy(), len(y), NormalDist().inv_cdf
    h = (z(0.975) ** 2 * 1.5 / (2 * math.pi) / n) ** (1 / 3)
    b = min(y.std(), (np.quantile(e, 0.75) - np.quantile(e, 0.25)) / 1.34) * (z(0.5 + h) - z(0.5 - h))
    s = n * b / (0.75 * (1 - (e[abs(e) <= b] / b) ** 2)).sum()
    assert (got["bandwidth"].iloc[0], got["sparsity"].iloc[0]) == pytest.approx((b, s))
    used = 3 if constant else 4
    errors = s / 2 * np.sqrt(np.diag(np.linalg.inv(x[:, :used].T @ x[:, :used])))
    np.testing.assert_allclose(got["std_err"].to_numpy()[:used], errors)
    assert got["std_err"].isna().sum() == got["p_value"].isna().sum() == 4 - used
    middle = (got["ci_low"] + got["ci_high"]) / 2
    np.testing.assert_allclose(middle.iloc[:used], got["coef"].iloc[:used])
