"""Series models per state against the same models of one series taken by itself."""

from __future__ import annotations

import numpy as np

from cartwheel.models import series
from cartwheel.operators.rollups import state_month_revenue


def test_every_state_is_modelled_by_itself(spark, mid_dir):
    months = state_month_revenue(spark, mid_dir).toPandas().sort_values("month")
    parts = series.state_monthly_stl(spark, mid_dir).toPandas().sort_values("month").groupby("state")
    ends = series.state_monthly_changepoints(spark, mid_dir).toPandas().groupby("state")
    long = {state: one for state, one in months.groupby("state") if len(one) >= 6}
    assert set(parts.groups) == set(ends.groups) == set(long) and len(long) > 5
    for state, one in long.items():
        y, part, end = one["net_revenue"].to_numpy(), parts.get_group(state), ends.get_group(state)
        np.testing.assert_allclose(part["observed"], y)
        np.testing.assert_allclose(part["trend"] + part["seasonal"] + part["resid"], y, atol=1e-6)
        np.testing.assert_allclose(part["trend"], series.stl_decompose(y, series.stl_period(len(y)))[0])
        assert sorted(end["changepoint_index_end"]) == series.kernel_changepoints(y)
        last = end.sort_values("changepoint_index_end").iloc[-1]
        assert (last["changepoint_index_end"], last["end_month"]) == (len(y), one["month"].iloc[-1])


def test_decomposition_of_a_season_on_a_slope():
    t = np.arange(40)
    season = np.tile([5.0, -1.0, 0.0, -2.0, -2.0], 8)
    trend, found, rest = series.stl_decompose(100 + 2.0 * t + season, 5)
    np.testing.assert_allclose(trend, 100 + 2.0 * t, atol=0.5)
    np.testing.assert_allclose(found, season, atol=0.5)
    assert np.abs(rest).max() < 0.5
