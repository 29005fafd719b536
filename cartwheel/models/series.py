"""Monthly revenue series models, one model per series key.

Series are (key..., month, y) frames. Many series are modelled at once:
the straight-line forecast is plain aggregates per key (regr_slope,
regr_intercept, a residual stddev), while STL and changepoint detection run
as grouped pandas functions, one group per series. A series is a few dozen
months long, so a group is tiny whatever the order volume; the parallelism
comes from the number of series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.rollups import (
    STATE_MONTH_REVENUE_SQL, revenue_by_month_groups, state_month_groups)
from cartwheel.sources.orders import CURRENT_ORDERS_SQL, load_current_orders

SERIES_KEY = "_series"


def indexed(series: DataFrame, keys: list[str]) -> DataFrame:
    """Add t = 0..n-1, the position of each month within its series."""
    w = Window.partitionBy(*keys).orderBy("month")
    return series.withColumn("t", (F.row_number().over(w) - 1).cast("int"))


def trend_forecast(series: DataFrame, keys: list[str], steps: int = 3,
                   min_points: int = 6, band: float = 1.96) -> DataFrame:
    """Per key: least-squares line y = a + b t and ``steps`` forecasts with a residual band."""
    s = indexed(series, keys).withColumn("t", F.col("t").cast("double"))
    fit = (s.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "t").alias("b"),
                 F.regr_intercept("y", "t").alias("a"))
            .filter(F.col("n") >= min_points))
    spread = (s.join(fit, keys)
               .groupBy(*keys)
               .agg(F.stddev_pop(F.col("y") - (F.col("a") + F.col("b") * F.col("t"))).alias("s")))
    out = fit.join(spread, keys).select(*keys, "n", "a", "b", "s",
                                        F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step_ahead"))
    forecast = F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("step_ahead"))
    return out.select(*keys, F.col("step_ahead").cast("int").alias("step_ahead"),
                      forecast.alias("forecast_trend"),
                      (forecast - band * F.col("s")).alias("approx_ci_low"),
                      (forecast + band * F.col("s")).alias("approx_ci_high"))


def monthly_series(orders: DataFrame) -> DataFrame:
    """The single completed-revenue series (constant key)."""
    return revenue_by_month_groups(orders).select(F.lit(0).alias(SERIES_KEY), "month",
                                                  F.col("net_revenue").alias("y"))


def state_series(orders: DataFrame) -> DataFrame:
    return state_month_groups(orders).select("state", "month", F.col("net_revenue").alias("y"))


def monthly_revenue_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_forecast(monthly_series(load_current_orders(spark, tables_dir)), [SERIES_KEY]) \
        .drop(SERIES_KEY)


def state_monthly_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_forecast(state_series(load_current_orders(spark, tables_dir)), ["state"])


# ---------------------------------------------------------------------------
# Changepoints: exact penalised segmentation with an RBF kernel cost
# ---------------------------------------------------------------------------

def kernel_changepoints(y: np.ndarray, penalty: float = 3.0, min_size: int = 2,
                        jump: int = 5) -> list[int]:
    """Segment ends minimising sum of RBF kernel costs + ``penalty`` per segment.

    gamma = 1 / median pairwise squared difference (1 if that is 0);
    K_ij = exp(-clip(gamma d^2, 0.01, 100)) off the diagonal, 1 on it;
    cost[a, b) = (b - a) - sum K[a:b, a:b] / (b - a). Ends are multiples of
    ``jump`` or n; every segment is at least ``min_size`` long. Solved
    exactly by dynamic programming over the admissible ends.
    """
    n = len(y)
    d2 = (y[:, None] - y[None, :]) ** 2
    iu = np.triu_indices(n, 1)
    med = float(np.median(d2[iu])) if len(iu[0]) else 0.0
    gamma = 1.0 / med if med > 0 else 1.0
    k = np.exp(-np.clip(gamma * d2, 0.01, 100.0))
    np.fill_diagonal(k, 1.0)
    csum = k.cumsum(0).cumsum(1)

    def block(a: int, b: int) -> float:
        total = csum[b - 1, b - 1]
        if a > 0:
            total -= csum[a - 1, b - 1] + csum[b - 1, a - 1] - csum[a - 1, a - 1]
        return total

    def cost(a: int, b: int) -> float:
        return (b - a) - block(a, b) / (b - a)

    ends = sorted({e for e in range(jump, n, jump)} | {n})
    points = [0] + ends
    best = {0: (0.0, [])}
    for e in ends:
        options = []
        for s in points:
            if s >= e or s not in best or e - s < min_size:
                continue
            value = best[s][0] + cost(s, e) + penalty
            options.append((value, best[s][1] + [e]))
        if options:
            best[e] = min(options, key=lambda o: o[0])
    return best[n][1] if n in best else [n]


def changepoints(series: DataFrame, keys: list[str], min_points: int = 6) -> DataFrame:
    """Per key, the ends of the optimal segments (last is n) and each segment's last month; series shorter
    than ``min_points`` give no rows."""
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in series.schema.fields if f.name in keys)

    def segment(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        if len(pdf) < min_points:
            return pdf[keys].iloc[0:0].assign(changepoint_index_end=np.array([], dtype=np.int32),
                                              end_month=np.array([], dtype=object))
        ends = kernel_changepoints(pdf["y"].to_numpy(dtype=float))
        out = pd.DataFrame({"changepoint_index_end": np.array(ends, dtype=np.int32),
                            "end_month": pdf["month"].to_numpy()[np.array(ends) - 1]})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[*keys, "changepoint_index_end", "end_month"]]

    return series.groupBy(*keys).applyInPandas(
        segment, f"{key_schema}, changepoint_index_end int, end_month string")


def monthly_revenue_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changepoints(monthly_series(load_current_orders(spark, tables_dir)), [SERIES_KEY]) \
        .drop(SERIES_KEY, "end_month")


# ---------------------------------------------------------------------------
# STL: robust seasonal-trend decomposition by LOESS (Cleveland et al. 1990)
# ---------------------------------------------------------------------------

def _loess_point(y: np.ndarray, n: int, span: int, degree: int, xs: float, left: int,
                 right: int, robust: np.ndarray | None) -> float | None:
    """Local (degree 0/1) tricube fit at xs over 1-based positions left..right."""
    h = max(xs - left, right - xs)
    if span > n:
        h += (span - n) // 2
    j = np.arange(left, right + 1, dtype=float)
    r = np.abs(j - xs)
    w = np.where(r <= 0.999 * h, np.where(r <= 0.001 * h, 1.0, (1.0 - (r / h) ** 3) ** 3), 0.0) \
        if h > 0 else (r == 0).astype(float)
    if robust is not None:
        w = w * robust[left - 1:right]
    total = w.sum()
    if total <= 0.0:
        return None
    w = w / total
    if h > 0.0 and degree > 0:
        a = float((w * j).sum())
        b = xs - a
        c = float((w * (j - a) ** 2).sum())
        if np.sqrt(c) > 0.001 * (n - 1):
            b /= c
            w = w * (b * (j - a) + 1.0)
    return float((w * y[left - 1:right]).sum())


def _loess(y: np.ndarray, span: int, degree: int, robust: np.ndarray | None) -> np.ndarray:
    n = len(y)
    if n < 2:
        return y.copy()
    out = np.empty(n)
    if span >= n:
        for i in range(1, n + 1):
            v = _loess_point(y, n, span, degree, i, 1, n, robust)
            out[i - 1] = y[i - 1] if v is None else v
        return out
    half = (span + 1) // 2
    left, right = 1, span
    for i in range(1, n + 1):
        if i > half and right != n:
            left += 1
            right += 1
        v = _loess_point(y, n, span, degree, i, left, right, robust)
        out[i - 1] = y[i - 1] if v is None else v
    return out


def _cycle_subseries(w: np.ndarray, period: int, span: int, degree: int,
                     robust: np.ndarray | None) -> np.ndarray:
    """Smooth each cycle-subseries and extend it by one step at both ends."""
    n = len(w)
    out = np.zeros(n + 2 * period)
    for j in range(period):
        sub = w[j::period]
        k = len(sub)
        rw = robust[j::period] if robust is not None else None
        smooth = _loess(sub, span, degree, rw)
        first = _loess_point(sub, k, span, degree, 0, 1, min(span, k), rw)
        last = _loess_point(sub, k, span, degree, k + 1, max(1, k - span + 1), k, rw)
        ext = np.concatenate([[smooth[0] if first is None else first], smooth,
                              [smooth[-1] if last is None else last]])
        out[j::period][:k + 2] = ext
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.concatenate([[0.0], np.cumsum(x)])
    return (c[length:] - c[:-length]) / length


def _odd_at_least(x: float) -> int:
    v = int(np.ceil(x))
    return v if v % 2 == 1 else v + 1


def stl_period(n: int) -> int:
    """Season length for a series of n >= 6 months: half the series, made odd, at most 11."""
    return min(11, n // 2 | 1)


def stl_decompose(y: np.ndarray, period: int, seasonal: int = 7, inner: int = 2,
                  outer: int = 15) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Robust STL: (trend, seasonal, residual) with trend + seasonal + residual = y."""
    n = len(y)
    trend_span = _odd_at_least(1.5 * period / (1.0 - 1.5 / seasonal))
    low_span = _odd_at_least(period + 1)
    trend = np.zeros(n)
    season = np.zeros(n)
    robust = None
    for k in range(outer + 1):
        for _ in range(inner):
            cycle = _cycle_subseries(y - trend, period, seasonal, 1, robust)
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            low = _loess(low, low_span, 1, None)
            season = cycle[period:period + n] - low
            trend = _loess(y - season, trend_span, 1, robust)
        r = np.abs(y - trend - season)
        if k == outer or np.median(r) <= 1e-6 * np.abs(y).max():  # of an exact fit only rounding errors are left
            break
        h = 6.0 * float(np.median(r))
        u = r / h if h > 0 else np.zeros(n)
        robust = np.where(u <= 0.001, 1.0, np.where(u <= 0.999, (1.0 - u ** 2) ** 2, 0.0))
    return trend, season, y - trend - season


def stl(series: DataFrame, keys: list[str], min_points: int = 6) -> DataFrame:
    """Per key: month, observed, trend, seasonal, resid (series of >= ``min_points`` months)."""
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in series.schema.fields if f.name in keys)

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month").reset_index(drop=True)
        cols = [*keys, "month", "period", "observed", "trend", "seasonal", "resid"]
        if len(pdf) < min_points:
            return pdf[[*keys, "month"]].iloc[0:0].assign(
                period=np.array([], dtype=np.int32), observed=np.array([], dtype=float),
                trend=np.array([], dtype=float), seasonal=np.array([], dtype=float),
                resid=np.array([], dtype=float))
        y = pdf["y"].to_numpy(dtype=float)
        period = stl_period(len(y))
        trend, season, resid = stl_decompose(y, period)
        out = pdf[[*keys, "month"]].copy()
        out["period"] = np.int32(period)
        out["observed"] = y
        out["trend"] = trend
        out["seasonal"] = season
        out["resid"] = resid
        return out[cols]

    return series.groupBy(*keys).applyInPandas(
        decompose, f"{key_schema}, month string, period int, observed double, trend double, "
                   "seasonal double, resid double")


def monthly_revenue_stl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stl(monthly_series(load_current_orders(spark, tables_dir)), [SERIES_KEY]).drop(SERIES_KEY)


def state_monthly_stl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, season and rest of the monthly net revenue of every state, one series per task."""
    return stl(state_series(load_current_orders(spark, tables_dir)), ["state"]).drop("period")


def state_monthly_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the monthly net revenue of every state changes its level, with the last month of each segment."""
    return changepoints(state_series(load_current_orders(spark, tables_dir)), ["state"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the straight-line forecasts.
# ---------------------------------------------------------------------------

MONTHLY_REVENUE_TREND_FORECAST_SQL = CURRENT_ORDERS_SQL + """
, m AS (SELECT strftime(created_at, '%Y-%m') AS month, coalesce(sum(net), 0) AS y
        FROM done WHERE created_at IS NOT NULL GROUP BY 1)
, s AS (SELECT *, CAST(row_number() OVER (ORDER BY month) - 1 AS DOUBLE) AS t FROM m)
, f AS (SELECT count(*) AS n, regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM s)
, r AS (SELECT stddev_pop(y - (a + b * t)) AS sd FROM s, f)
SELECT CAST(step AS INT) AS step_ahead, a + b * (n - 1 + step) AS forecast_trend,
       a + b * (n - 1 + step) - 1.96 * sd AS approx_ci_low,
       a + b * (n - 1 + step) + 1.96 * sd AS approx_ci_high
FROM f, r, (SELECT unnest(range(1, 4)) AS step) WHERE n >= 6
"""

STATE_MONTHLY_TREND_FORECAST_SQL = STATE_MONTH_REVENUE_SQL.replace(
    "SELECT state, strftime(created_at, '%Y-%m') AS month, coalesce(sum(net), 0) AS net_revenue,\n"
    "       count(*) AS n_orders\nFROM s WHERE state IS NOT NULL GROUP BY 1, 2",
    "SELECT state, strftime(created_at, '%Y-%m') AS month, coalesce(sum(net), 0) AS y\n"
    "FROM s WHERE state IS NOT NULL GROUP BY 1, 2")
STATE_MONTHLY_TREND_FORECAST_SQL = (
    "WITH m AS (" + STATE_MONTHLY_TREND_FORECAST_SQL + ")"
    + """
, s AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY month) - 1 AS DOUBLE) AS t FROM m)
, f AS (SELECT state, count(*) AS n, regr_slope(y, t) AS b, regr_intercept(y, t) AS a
        FROM s GROUP BY state)
, r AS (SELECT s.state, stddev_pop(y - (a + b * t)) AS sd FROM s JOIN f USING (state) GROUP BY s.state)
SELECT f.state, CAST(step AS INT) AS step_ahead, a + b * (n - 1 + step) AS forecast_trend,
       a + b * (n - 1 + step) - 1.96 * sd AS approx_ci_low,
       a + b * (n - 1 + step) + 1.96 * sd AS approx_ci_high
FROM f JOIN r USING (state), (SELECT unnest(range(1, 4)) AS step) WHERE n >= 6
""")
