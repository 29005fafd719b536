"""Revenue roll-ups over completed current orders and the yearly store reports.

All of these are single hash aggregates with map-side partial aggregation:
the shuffle carries one partial row per group per task, so a state holding a
fifth of all orders costs no more than any other state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.states import US_STATES, normalized_state
from cartwheel.operators.common import rank_top, sum_or_zero
from cartwheel.sources.orders import CURRENT_ORDERS_SQL, completed_orders, load_current_orders
from cartwheel.sources.tables import SUBSCRIPTION_KINDS, read_table


def revenue_by_state_groups(orders: DataFrame) -> DataFrame:
    """(state, net_revenue, n_orders) of completed orders per trimmed state as written.

    NULL states form one group, '' its own; no other normalisation.
    """
    return (completed_orders(orders)
            .groupBy(F.col("billing_state").alias("state"))
            .agg(sum_or_zero("net").alias("net_revenue"),
                 F.count(F.lit(1)).alias("n_orders")))


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_state_groups(load_current_orders(spark, tables_dir))


def revenue_by_month_groups(orders: DataFrame) -> DataFrame:
    """(month, net_revenue, n_orders) per 'yyyy-MM' of valid order time; gaps stay absent."""
    return (completed_orders(orders)
            .filter(F.col("created_at").isNotNull())
            .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(sum_or_zero("net").alias("net_revenue"),
                 F.count(F.lit(1)).alias("n_orders")))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_month_groups(load_current_orders(spark, tables_dir))


def top_states(groups: DataFrame, k: int = 20) -> DataFrame:
    """The k states with the largest revenue; ties by state, NULL state last."""
    ranked = rank_top(groups, [F.col("net_revenue").desc(), F.col("state").asc_nulls_last()], k)
    return ranked.select("rank", "state", "net_revenue", "n_orders")


def top_states_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_states(revenue_by_state_groups(load_current_orders(spark, tables_dir)))


def state_month_groups(orders: DataFrame) -> DataFrame:
    """(state, month, net_revenue, n_orders) per normalised US state and month.

    Orders whose state does not normalise to a US code are left out; the
    spellings of one state merge into its code.
    """
    return (completed_orders(orders)
            .filter(F.col("created_at").isNotNull())
            .withColumn("state", normalized_state("billing_state"))
            .filter(F.col("state").isNotNull())
            .groupBy("state", F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(sum_or_zero("net").alias("net_revenue"),
                 F.count(F.lit(1)).alias("n_orders")))


def state_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_month_groups(load_current_orders(spark, tables_dir))


def yearly_figures(orders: DataFrame) -> DataFrame:
    """Yearly order figures rebuilt from current orders (completed, valid time)."""
    done = completed_orders(orders).filter(F.col("created_at").isNotNull())
    return (done.groupBy(F.year("created_at").cast("int").alias("year"))
                .agg(F.count(F.lit(1)).alias("orders"),
                     sum_or_zero("total_items").alias("items"),
                     F.count_distinct(F.nullif(F.col("customer_key"), F.lit(""))).alias("customers"),
                     sum_or_zero("net").alias("net")))


def annual_orders_from_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_figures(load_current_orders(spark, tables_dir))


# ---------------------------------------------------------------------------
# Yearly store reports
# ---------------------------------------------------------------------------

ANNUAL_COLUMNS = ["orders", "items", "customers", "gross", "net", "refunds", "discounts",
                  "taxes", "shipping", "fees"]
SUBSCRIPTION_COLUMNS = [f"{kind}_{part}" for kind in SUBSCRIPTION_KINDS
                        for part in ("count", "total")]


def annual_summary(annual: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Full outer join of yearly orders and yearly subscription events per (store, year)."""
    joined = annual.join(subscriptions, ["store_id", "year"], "full_outer")
    return joined.select("store_id", "year", *ANNUAL_COLUMNS, *SUBSCRIPTION_COLUMNS)


def annual_summary_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_summary(read_table(spark, tables_dir, "annual_orders"),
                          read_table(spark, tables_dir, "subscription_events"))


def annual_plot(annual: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Net revenue, signups and cancellations per store and year, missing as 0."""
    joined = annual.select("store_id", "year", "net").join(
        subscriptions.select("store_id", "year", "signup_count", "cancelled_count"),
        ["store_id", "year"], "full_outer")
    return joined.select(
        "store_id", "year",
        F.coalesce("net", F.lit(0.0)).alias("net_revenue"),
        F.coalesce("signup_count", F.lit(0)).cast("long").alias("signups"),
        F.coalesce(-F.col("cancelled_count"), F.lit(0)).cast("long").alias("cancels"))


def annual_plot_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_plot(read_table(spark, tables_dir, "annual_orders"),
                       read_table(spark, tables_dir, "subscription_events"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views by name.
# ---------------------------------------------------------------------------

REVENUE_BY_STATE_SQL = CURRENT_ORDERS_SQL + """
SELECT billing_state AS state, coalesce(sum(net), 0) AS net_revenue, count(*) AS n_orders
FROM done GROUP BY billing_state
"""

REVENUE_BY_MONTH_SQL = CURRENT_ORDERS_SQL + """
SELECT strftime(created_at, '%Y-%m') AS month, coalesce(sum(net), 0) AS net_revenue,
       count(*) AS n_orders
FROM done WHERE created_at IS NOT NULL GROUP BY 1
"""

TOP_STATES_BY_REVENUE_SQL = CURRENT_ORDERS_SQL + """
, g AS (SELECT billing_state AS state, coalesce(sum(net), 0) AS net_revenue, count(*) AS n_orders
        FROM done GROUP BY billing_state)
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, state ASC NULLS LAST) AS INT) AS rank,
       state, net_revenue, n_orders
FROM g ORDER BY net_revenue DESC, state ASC NULLS LAST LIMIT 20
"""

ANNUAL_ORDERS_FROM_EXPORT_SQL = CURRENT_ORDERS_SQL + """
SELECT CAST(year(created_at) AS INT) AS year, count(*) AS orders,
       coalesce(sum(total_items), 0) AS items,
       count(DISTINCT nullif(customer_key, '')) AS customers,
       coalesce(sum(net), 0) AS net
FROM done WHERE created_at IS NOT NULL GROUP BY 1
"""

ANNUAL_SUMMARY_JOIN_SQL = """
SELECT coalesce(a.store_id, s.store_id) AS store_id, coalesce(a.year, s.year) AS year,
       a.orders, a.items, a.customers, a.gross, a.net, a.refunds, a.discounts, a.taxes,
       a.shipping, a.fees,
       s.renewal_count, s.renewal_total, s.switch_count, s.switch_total,
       s.resubscribe_count, s.resubscribe_total, s.signup_count, s.signup_total,
       s.cancelled_count, s.cancelled_total, s.change_count, s.change_total
FROM annual_orders a FULL OUTER JOIN subscription_events s
  ON a.store_id = s.store_id AND a.year = s.year
"""

ANNUAL_PLOT_SERIES_SQL = """
SELECT coalesce(a.store_id, s.store_id) AS store_id, coalesce(a.year, s.year) AS year,
       coalesce(a.net, 0) AS net_revenue,
       CAST(coalesce(s.signup_count, 0) AS BIGINT) AS signups,
       CAST(coalesce(-s.cancelled_count, 0) AS BIGINT) AS cancels
FROM annual_orders a FULL OUTER JOIN subscription_events s
  ON a.store_id = s.store_id AND a.year = s.year
"""

STATE_DIM_SQL = ("states(code, name, lat, lng) AS (VALUES "
                 + ", ".join(f"('{c}', '{n}', {lat}, {lng})" for c, n, lat, lng in US_STATES) + ")")

STATE_MONTH_REVENUE_SQL = CURRENT_ORDERS_SQL.replace(
    "WITH latest AS", "WITH " + STATE_DIM_SQL + ", latest AS") + """
, s AS (SELECT *, coalesce((SELECT code FROM states WHERE code = upper(trim(billing_state))),
                           (SELECT code FROM states WHERE name = upper(trim(billing_state)))) AS state
        FROM done WHERE created_at IS NOT NULL)
SELECT state, strftime(created_at, '%Y-%m') AS month, coalesce(sum(net), 0) AS net_revenue,
       count(*) AS n_orders
FROM s WHERE state IS NOT NULL GROUP BY 1, 2
"""
