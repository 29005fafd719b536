"""Shop reports: refunds, reorder intervals, cohort retention, basket sizes, categories, product pairs, rules by metric.

Each one reduces the orders to a row per month, customer and time, basket size or product before it compares rows, so
that one large customer or popular product does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.parsing import completed_flag, order_time, plain_decimal
from cartwheel.operators.common import sum_or_zero, with_totals
from cartwheel.operators.customers import TRANSACTIONS_SQL, load_transactions, whole_days
from cartwheel.operators.itemsets import (
    ASSOCIATION_RULES_ALL_SPLITS_SQL, frequent_itemsets, rules_from_itemsets)
from cartwheel.operators.lines import BASKETS_SQL, load_baskets
from cartwheel.sources.orders import CURRENT_ORDERS_SQL, latest_versions
from cartwheel.sources.tables import read_table

RULE_METRICS = ["support", "confidence", "lift", "leverage", "conviction", "zhangs_metric", "jaccard",
                "certainty", "kulczynski"]
# Metrics are quotients of rounded supports; a value this close to the limit counts as equal to it.
ROUNDING = 1e-12


def refund_share(raw: DataFrame) -> DataFrame:
    """Per month: completed net revenue, amount refunded on orders of any status, and their ratio."""
    orders = latest_versions(raw).select(
        order_time("created_at").alias("at"), completed_flag("status").alias("done"), plain_decimal("net").alias("net"),
        (plain_decimal("total") - plain_decimal("total_after_refunds")).alias("refund"))
    months = (orders.filter(F.col("at").isNotNull()).groupBy(F.date_format("at", "yyyy-MM").alias("month"))
              .agg(sum_or_zero(F.when(F.col("done"), F.col("net"))).alias("net_revenue"),
                   sum_or_zero("refund").alias("refunded")))
    return months.withColumn("refund_share", F.try_divide("refunded", "net_revenue"))


def monthly_refund_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refund_share(read_table(spark, tables_dir, "order_export"))


def purchase_intervals(tx: DataFrame) -> DataFrame:
    """Per customer with two or more transactions: their number, the latest, and the median days between neighbours.

    Intervals are taken inside each customer's months, then between months, so a customer with very many orders is
    spread over as many groups as there are months.
    """
    times = (tx.groupBy("customer_id", (F.year("date") * 12 + F.month("date")).alias("month"), "date")
             .agg(F.count("*").alias("n")))
    inside = times.select("customer_id", "date", F.lit(1).cast("long").alias("n"), whole_days(
        F.col("date"), F.lag("date").over(Window.partitionBy("customer_id", "month").orderBy("date"))).alias("days"))
    same = times.filter("n > 1").select("customer_id", "date", (F.col("n") - 1).alias("n"), F.lit(0).cast("long").alias("days"))
    months = times.groupBy("customer_id", "month").agg(F.min("date").alias("date"), F.max("date").alias("last"))
    between = months.select("customer_id", F.col("last").alias("date"), F.lit(1).cast("long").alias("n"), whole_days(
        F.col("date"), F.lag("last").over(Window.partitionBy("customer_id").orderBy("month"))).alias("days"))
    gaps = (inside.unionByName(same).unionByName(between).filter(F.col("days").isNotNull())
            .groupBy("customer_id", "days").agg(F.sum("n").alias("n"), F.max("date").alias("last")))
    return gaps.groupBy("customer_id").agg(
        (F.sum("n") + 1).alias("n_transactions"), F.max("last").alias("last_purchase"),
        F.percentile("days", 0.5, F.col("n")).alias("median_days"))


def repeat_purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_intervals(load_transactions(spark, tables_dir))


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month, up to the latest one."""
    bought = tx.select("customer_id", (F.year("date") * 12 + F.month("date") - 1).alias("m")).distinct()
    customers = bought.groupBy("customer_id").agg(F.min("m").alias("c"), F.collect_list("m").alias("months"))
    active = (customers.select("c", F.explode("months").alias("m"))
              .groupBy("c", (F.col("m") - F.col("c")).alias("months_since")).agg(F.count("*").alias("active")))
    sizes = with_totals(customers.groupBy("c").agg(F.count("*").alias("cohort_size")), bought.agg(F.max("m").alias("end")))
    grid = sizes.select("c", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("end") - F.col("c"))).alias("months_since"))
    found = grid.join(active, ["c", "months_since"], "left").withColumn("active", F.coalesce("active", F.lit(0).cast("long")))
    return found.select(
        F.format_string("%04d-%02d", F.expr("int(c div 12)"), F.expr("c % 12 + 1")).alias("cohort_month"), "months_since",
        "cohort_size", F.col("active").alias("active_customers"), (F.col("active") / F.col("cohort_size")).alias("retention"))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(load_transactions(spark, tables_dir))


def basket_sizes(baskets: DataFrame) -> DataFrame:
    """Number of baskets per count of distinct products, with the mean and median count of all baskets."""
    sizes = baskets.groupBy(F.col("n_items").alias("n_products")).agg(F.count("*").alias("n_baskets"))
    return with_totals(sizes, sizes.agg(
        (F.sum(F.col("n_products") * F.col("n_baskets")) / F.sum("n_baskets")).alias("mean_products"),
        F.percentile("n_products", 0.5, F.col("n_baskets")).alias("median_products")))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_sizes(load_baskets(spark, tables_dir))


def category_shares(products: DataFrame) -> DataFrame:
    """Units and net sales per category; a product in several categories counts in full in each."""
    names = F.filter(F.transform(F.split(F.coalesce("category_names", F.lit("")), ","), lambda c: F.trim(c)), lambda c: c != "")
    sums = (products.select(F.explode_outer(F.array_distinct(names)).alias("category"), "items_sold", "net_sales")
            .groupBy("category").agg(sum_or_zero("items_sold").alias("units"), sum_or_zero("net_sales").alias("sales")))
    totals = products.agg(sum_or_zero("items_sold").alias("all_units"), sum_or_zero("net_sales").alias("all_sales"))
    return with_totals(sums, totals).select(
        "category", "units", F.col("sales").alias("net_sales"), F.try_divide("units", "all_units").alias("units_share"),
        F.try_divide("sales", "all_sales").alias("net_sales_share"))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_shares(read_table(spark, tables_dir, "product_export"))


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Per pair of products in one basket: baskets with both, and with each. ``items`` are sorted and distinct."""
    first = baskets.select("items", F.posexplode("items").alias("i", "product_a"))
    pairs = (first.select("product_a", F.explode(F.expr("slice(items, i + 2, size(items))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("times_bought_together")))
    counts = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    return pairs.select("product_a", "product_b", "times_bought_together", "orders_a", "orders_b")


def bought_together_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_pairs(load_baskets(spark, tables_dir))


def rules_by_metric(itemsets: DataFrame, least: float = 0.4) -> DataFrame:
    """A row for each rule and each of its metrics that is ``least`` or more, whatever its confidence."""
    rules = rules_from_itemsets(itemsets, min_confidence=0.0)
    return (rules.unpivot(["antecedents", "consequents"], RULE_METRICS, "metric", "value")
            .filter(F.col("value") >= least - ROUNDING).select("metric", "antecedents", "consequents", "value"))


def association_rules_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules_by_metric(frequent_itemsets(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views by name.
# ---------------------------------------------------------------------------

MONTHLY_REFUND_SHARE_SQL = CURRENT_ORDERS_SQL + r"""
, amounts AS (
  SELECT order_id,
         CASE WHEN regexp_matches(total, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN CAST(trim(total) AS DOUBLE) END
         - CASE WHEN regexp_matches(total_after_refunds, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN CAST(trim(total_after_refunds) AS DOUBLE) END AS refund
  FROM latest)
, m AS (
  SELECT strftime(created_at, '%Y-%m') AS month, coalesce(sum(net) FILTER (WHERE is_completed), 0) AS net_revenue,
         coalesce(sum(refund), 0) AS refunded
  FROM cur JOIN amounts USING (order_id) WHERE created_at IS NOT NULL GROUP BY 1)
SELECT month, net_revenue, refunded, CASE WHEN net_revenue <> 0 THEN refunded / net_revenue END AS refund_share FROM m
"""

REPEAT_PURCHASE_INTERVAL_SQL = TRANSACTIONS_SQL + """
, g AS (SELECT customer_id, date, floor((epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY customer_id ORDER BY date)))
                                        / 86400000000) AS days FROM tx)
SELECT customer_id, count(*) AS n_transactions, max(date) AS last_purchase, CAST(median(days) AS DOUBLE) AS median_days
FROM g GROUP BY customer_id HAVING count(*) > 1
"""

CUSTOMER_COHORT_RETENTION_SQL = TRANSACTIONS_SQL + """
, b AS (SELECT DISTINCT customer_id, date_trunc('month', date) AS m FROM tx)
, f AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS c FROM b)
, s AS (SELECT c, count(DISTINCT customer_id) AS n FROM f GROUP BY c)
, g AS (SELECT c, n, unnest(range(0, 1 + datediff('month', c, (SELECT max(m) FROM b)))) AS k FROM s)
, a AS (SELECT c, datediff('month', c, m) AS k, count(*) AS active FROM f GROUP BY 1, 2)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, CAST(g.k AS INT) AS months_since, n AS cohort_size,
       coalesce(active, 0) AS active_customers, coalesce(active, 0) / n AS retention
FROM g LEFT JOIN a ON a.c = g.c AND a.k = g.k
"""

BASKET_SIZE_DISTRIBUTION_SQL = BASKETS_SQL + """
, t AS (SELECT avg(n_items) AS a, CAST(median(n_items) AS DOUBLE) AS m FROM baskets)
SELECT n_items AS n_products, count(*) AS n_baskets, any_value(a) AS mean_products, any_value(m) AS median_products
FROM baskets, t GROUP BY n_items
"""

CATEGORY_REVENUE_SHARE_SQL = """
WITH p AS (
  SELECT coalesce(items_sold, 0) AS u, coalesce(net_sales, 0) AS s,
         list_distinct(list_filter(list_transform(string_split(coalesce(category_names, ''), ','), lambda x: trim(x)),
                                   lambda x: x <> '')) AS names
  FROM product_export)
, t AS (SELECT nullif(sum(u), 0) AS tu, nullif(sum(s), 0) AS ts FROM p)
, e AS (SELECT unnest(CASE WHEN len(names) = 0 THEN [NULL] ELSE names END) AS category, u, s FROM p)
SELECT category, sum(u) AS units, sum(s) AS net_sales, sum(u) / any_value(tu) AS units_share,
       sum(s) / any_value(ts) AS net_sales_share
FROM e, t GROUP BY category
"""

BOUGHT_TOGETHER_FROM_ORDERS_SQL = BASKETS_SQL + """
, n AS (SELECT order_id, unnest(items) AS p FROM baskets)
, c AS (SELECT p, count(*) AS k FROM n GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS times_bought_together, any_value(ca.k) AS orders_a,
       any_value(cb.k) AS orders_b
FROM n a JOIN n b ON a.order_id = b.order_id AND a.p < b.p JOIN c ca ON ca.p = a.p JOIN c cb ON cb.p = b.p
GROUP BY 1, 2
"""

ASSOCIATION_RULES_BY_METRIC_SQL = (
    "WITH rules AS (" + ASSOCIATION_RULES_ALL_SPLITS_SQL.replace("WHERE s / sa >= 0.35", "") + ")"
    + f"""
SELECT metric, antecedents, consequents, value
FROM (UNPIVOT rules ON {", ".join(RULE_METRICS)} INTO NAME metric VALUE value) WHERE value >= 0.4 - {ROUNDING}
""")
