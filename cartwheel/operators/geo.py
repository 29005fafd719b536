"""State-level map data: normalised state codes, heat points and the bubble table.

The state dimension is a fixed 51-row table, so it is joined by broadcast;
everything else is a single aggregate over completed current orders plus
one-row totals for the scaling bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.states import NON_CONTIGUOUS, normalized_state, state_centroids
from cartwheel.operators.common import with_totals
from cartwheel.operators.rollups import STATE_DIM_SQL, revenue_by_state_groups
from cartwheel.sources.orders import CURRENT_ORDERS_SQL, load_current_orders
from cartwheel.sources.tables import read_table

WEIGHT_MODES = ("orders", "revenue")


def state_codes(raw_orders: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw billing state with its US code (or NULL) and row count."""
    return (raw_orders.filter(F.col("billing_state").isNotNull())
                      .groupBy("billing_state").agg(F.count(F.lit(1)).alias("n_rows"))
                      .select("billing_state", normalized_state("billing_state").alias("state_code"),
                              "n_rows"))


def state_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_codes(read_table(spark, tables_dir, "order_export"))


def heat_points(spark: SparkSession, groups: DataFrame, weight: str = "orders") -> DataFrame:
    """One weighted map point per revenue-by-state group with a known US state.

    ``weight`` is 'orders' (max(n_orders, 1)) or 'revenue' (max(net_revenue, 1));
    anything else falls back to orders.
    """
    if weight == "revenue":
        w = F.greatest(F.col("net_revenue"), F.lit(1.0))
    else:
        w = F.greatest(F.col("n_orders").cast("double"), F.lit(1.0))
    known = groups.select(F.col("state").alias("state_raw"),
                          normalized_state("state").alias("state"), "net_revenue", "n_orders")
    located = known.join(state_centroids(spark), "state")
    return located.select("state_raw", "state", "lat", "lng", w.cast("double").alias("weight"),
                          "n_orders", F.round("net_revenue", 2).alias("net_revenue"))


def geo_heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heat_points(spark, revenue_by_state_groups(load_current_orders(spark, tables_dir)))


def bubble_table(groups: DataFrame) -> DataFrame:
    """Contiguous-state bubbles sized by order count with a shared colour bound.

    Groups outside the contiguous states (AK, HI) are listed only when no
    contiguous group exists.
    """
    known = groups.select(F.col("state").alias("state_raw"),
                          normalized_state("state").alias("state"), "n_orders", "net_revenue") \
                  .filter(F.col("state").isNotNull())
    contiguous = ~F.col("state").isin(*NON_CONTIGUOUS)
    flags = known.agg(F.sum(contiguous.cast("long")).alias("_n_contiguous"))
    kept = with_totals(known, flags) \
        .filter(contiguous | (F.coalesce(F.col("_n_contiguous"), F.lit(0)) == 0)) \
        .drop("_n_contiguous")
    bounds = kept.agg(F.max("n_orders").alias("_m"), F.max("net_revenue").alias("_rev"))
    m = F.when(F.col("_m") == 0, F.lit(1)).otherwise(F.col("_m")).cast("double")
    return with_totals(kept, bounds).select(
        "state_raw", "state", "n_orders", "net_revenue",
        (F.lit(80.0) + F.lit(700.0) * F.col("n_orders") / m).alias("size"),
        F.greatest(F.col("_rev"), F.lit(1.0)).alias("color_bound"))


def state_bubble_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bubble_table(revenue_by_state_groups(load_current_orders(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views by name.
# ---------------------------------------------------------------------------


STATE_NORMALIZE_SQL = f"""
WITH {STATE_DIM_SQL}
, raw AS (SELECT billing_state, count(*) AS n_rows FROM order_export
          WHERE billing_state IS NOT NULL GROUP BY billing_state)
SELECT billing_state,
       coalesce((SELECT code FROM states WHERE code = upper(trim(billing_state))),
                (SELECT code FROM states WHERE name = upper(trim(billing_state)))) AS state_code,
       n_rows
FROM raw
"""

_GROUPS_SQL = CURRENT_ORDERS_SQL + f"""
, {STATE_DIM_SQL}
, g AS (SELECT billing_state AS state_raw, coalesce(sum(net), 0) AS net_revenue, count(*) AS n_orders
        FROM done GROUP BY billing_state)
, gs AS (SELECT g.*, coalesce((SELECT code FROM states WHERE code = upper(trim(state_raw))),
                             (SELECT code FROM states WHERE name = upper(trim(state_raw)))) AS state
         FROM g)
"""

GEO_HEAT_POINTS_SQL = _GROUPS_SQL + """
SELECT state_raw, state, s.lat, s.lng, CAST(greatest(n_orders, 1) AS DOUBLE) AS weight, n_orders,
       round(net_revenue, 2) AS net_revenue
FROM gs JOIN states s ON s.code = gs.state
"""

STATE_BUBBLE_TABLE_SQL = _GROUPS_SQL + """
, k0 AS (SELECT * FROM gs WHERE state IS NOT NULL)
, k AS (SELECT * FROM k0 WHERE state NOT IN ('AK', 'HI')
           OR (SELECT count(*) FROM k0 WHERE state NOT IN ('AK', 'HI')) = 0)
, b AS (SELECT max(n_orders) AS m, max(net_revenue) AS rev FROM k)
SELECT state_raw, state, n_orders, net_revenue,
       80.0 + 700.0 * n_orders / (CASE WHEN b.m = 0 THEN 1 ELSE b.m END) AS size,
       greatest(b.rev, 1) AS color_bound
FROM k, b
"""
