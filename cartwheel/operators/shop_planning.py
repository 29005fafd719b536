"""Reports to plan with: stock to reorder, restated revenue, product recommendations and a page of figures per store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.parsing import LINE_BREAK_PATTERN, completed_flag, order_time, plain_decimal, plain_decimal_or_zero
from cartwheel.operators.common import numbered, rank_top, with_totals
from cartwheel.operators.lines import BASKETS_SQL, ITEM_LINE_SQL_PATTERN, ITEM_LINES_SQL, baskets, item_rows
from cartwheel.operators.shop_reports import product_pairs
from cartwheel.operators.web import CHANNEL_HEADER, sections_with_header
from cartwheel.sources.orders import CURRENT_ORDERS_SQL, load_completed_orders
from cartwheel.sources.reports import SECTIONS_SQL, section_rows
from cartwheel.sources.tables import read_table

REORDER_DAYS = 90
LEAST_BASKETS, LEAST_TOGETHER = 15, 5
#: Recommendation rules that every task may hold at once.
MOST_RULES_SENT = 2_000_000


def reorder_list(orders: DataFrame, catalog: DataFrame, days: int = REORDER_DAYS) -> DataFrame:
    """Products whose stock is less than what completed ``orders`` took in the last ``days``.

    Item lines name products as the first line of the catalog title, with or without the variation after its last ' - '.
    """
    end = orders.agg(F.max("created_at").alias("end"))
    recent = with_totals(orders, end).filter(F.col("created_at") > F.col("end") - F.make_dt_interval(F.lit(days)))
    sold = (item_rows(recent.select("line_items")).groupBy("product_name").agg(F.sum("quantity").cast("long").alias("units_sold"))
            .filter("units_sold > 0"))
    title = F.split("title", LINE_BREAK_PATTERN)[0]
    rows = catalog.filter("stock_quantity is not null").select(
        title.alias("full"), F.regexp_extract(title, r"(?s)^(.*) - ", 1).alias("short"),
        title.contains(" - ").alias("has_variation"), "stock_quantity")
    full, short = (sold.select(F.col("product_name").alias(f"{name}_name")) for name in ("full", "short"))
    stock = (rows.join(full, F.col("full") == F.col("full_name"), "left")
             .join(short, F.col("has_variation") & (F.col("short") == F.col("short_name")), "left")
             .groupBy(F.coalesce("full_name", "short_name").alias("product_name")).agg(F.sum("stock_quantity").alias("stock")))
    return (sold.join(stock, "product_name").filter("stock < units_sold")
            .select("product_name", "units_sold", "stock",
                    F.greatest(days * F.col("stock") / F.col("units_sold"), F.lit(0.0)).alias("days_left"),
                    (F.col("units_sold") - F.col("stock")).alias("reorder_units")))


def stock_reorder_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reorder_list(load_completed_orders(spark, tables_dir), read_table(spark, tables_dir, "product_export"))


def restated_revenue(versions: DataFrame) -> DataFrame:
    """Each month's completed revenue as known at the end of every month with an export, and what changed since the one before.

    A version holds from its month of export until that of the order's next version. Versions are summed by month and
    by those two before they are spread over the months of export, so no order is repeated for every month.
    """
    exported = F.date_format("exported_at", "yyyy-MM")
    months = versions.select(exported.alias("m")).distinct().agg(F.array_sort(F.collect_list("m")).alias("exports"))
    last = Window.partitionBy("order_id", "since").orderBy(F.col("exported_at").desc())
    by_order = Window.partitionBy("order_id").orderBy("since")
    held = (versions.withColumn("since", exported).withColumn("n", F.row_number().over(last)).filter("n = 1")
            .withColumn("until", F.lead("since").over(by_order))
            .withColumn("month", F.date_format(order_time("created_at"), "yyyy-MM"))
            .filter(completed_flag("status") & F.col("month").isNotNull())
            .groupBy("month", "since", "until")
            .agg(F.sum(plain_decimal_or_zero("net")).alias("net"), F.count("*").alias("n")))
    known = F.filter("exports", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    sums = (with_totals(held, months).select("month", F.explode(known).alias("as_of"), "net", "n")
            .groupBy("month", "as_of").agg(F.sum("net").alias("net_revenue"), F.sum("n").alias("n_orders")))
    before = F.lag("net_revenue").over(Window.partitionBy("month").orderBy("as_of"))
    return sums.withColumn("change", F.round(F.col("net_revenue") - before, 2))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restated_revenue(read_table(spark, tables_dir, "order_export"))


def recommended(orders: DataFrame, top: int = 5, most_sent: int = MOST_RULES_SENT) -> DataFrame:
    """For each customer the products they never bought that go best with what they bought, by lift, each with its reason.

    All rules are numbered from best to worst. A customer's candidates are among the first rules of each product they
    bought: as many as they have products, as no more of these can lead to one they have, and ``top`` more. Up to
    ``most_sent`` rules are sent to the customers, so that the candidates are never shuffled.
    """
    filled = baskets(orders)
    pairs = with_totals(product_pairs(filled), filled.agg(F.count("*").alias("all")))
    rules = (pairs.filter((F.least("orders_a", "orders_b") >= LEAST_BASKETS) & (F.col("times_bought_together") >= LEAST_TOGETHER))
             .withColumn("lift", F.round(F.col("times_bought_together") * F.col("all") / (F.col("orders_a") * F.col("orders_b")), 6))
             .select(F.explode(F.array(*(F.struct(F.col(a).alias("because_of"), F.col(b).alias("product_name"))
                                         for a, b in (("product_a", "product_b"), ("product_b", "product_a"))))).alias("way"),
                     "lift", F.col("times_bought_together").alias("bought_together"))
             .select("way.*", "lift", "bought_together"))
    rules = numbered(rules, [F.col("lift").desc(), F.col("bought_together").desc(), "product_name", "because_of"], "place")
    ways = rules.groupBy("because_of").agg(F.sort_array(F.collect_list(F.struct("place", "product_name"))).alias("ways"))
    if rules.count() <= most_sent:
        ways = F.broadcast(ways)
    bought = (item_rows(orders.filter("customer_key <> ''").select(F.col("customer_key").alias("customer_id"), "line_items"))
              .groupBy("customer_id").agg(F.collect_set("product_name").alias("products"))
              .select("customer_id", F.size("products").alias("n"), F.explode("products").alias("because_of")))
    # Place 0 marks what the customer has.
    has = F.array(F.struct(F.lit(0).cast("long").alias("place"), F.col("because_of").alias("product_name")))
    found = (bought.join(ways, "because_of")
             .select("customer_id", F.explode(F.concat(has, F.slice("ways", F.lit(1), F.col("n") + top))).alias("way"))
             .groupBy("customer_id", "way.product_name").agg(F.min("way.place").alias("place")).filter("place > 0"))
    return (rank_top(found.select("customer_id", "place"), [F.col("place")], top, partition=["customer_id"]).join(rules, "place")
            .select("customer_id", "rank", "product_name", "because_of", "lift", "bought_together"))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommended(load_completed_orders(spark, tables_dir))


def _best(measure: str, name: str) -> Column:
    """The row (measure, name) with the greatest measure; ties go to the smaller name."""
    return F.min(F.when(F.col(measure).isNotNull(), F.struct((-F.col(measure)).alias("least"), F.col(name).alias("name"))))


def store_figures(annual: DataFrame, events: DataFrame, postcodes: DataFrame, cohorts: DataFrame, sections: DataFrame) -> DataFrame:
    """A row of headline figures for every store that any of the first four tables names."""
    newest = annual.withColumn("newest", F.max("year").over(Window.partitionBy("store_id")))
    in_year = lambda back: F.sum(F.when(F.col("year") == F.col("newest") - back, F.col("net")))
    yearly = newest.groupBy("store_id").agg(
        F.sum("orders").alias("total_orders"), F.sum("net").alias("net_revenue"),
        (F.try_divide(in_year(0), in_year(1)) - 1).alias("net_growth"))
    subscriptions = events.groupBy("store_id").agg(
        F.sum("signup_count").alias("signups"), F.sum(-F.col("cancelled_count")).alias("cancellations"))
    places = (postcodes.withColumn("spent", plain_decimal("total_spent")).groupBy("store_id")
              .agg(F.count("*").alias("postcodes"), _best("spent", "billing_zip").alias("top"), F.sum("spent").alias("spent"))
              .select("store_id", "postcodes", F.col("top.name").alias("top_postcode"),
                      F.try_divide(-F.col("top.least"), "spent").alias("top_postcode_share")))
    products = cohorts.groupBy("store_id").agg(
        _best("avg_spent", "first_ordered_product")["name"].alias("best_first_product"),
        F.try_divide(100 * F.sum("returning_customers"), F.sum("total_customers")).alias("returning_rate"))
    web = (sections_with_header(sections, CHANNEL_HEADER)
           .groupBy(F.regexp_extract("file", "^web/store_([^/]*)/", 1).alias("store"))
           .agg(F.sum(plain_decimal(F.get("fields", F.lit(1)))).alias("web_sessions")))
    stores = reduce(lambda left, right: left.join(right, "store_id", "full"), [yearly, subscriptions, places, products])
    return (stores.join(web, F.col("store_id").cast("string") == F.col("store"), "left").drop("store")
            .withColumn("postcodes", F.coalesce("postcodes", F.lit(0).cast("long")))
            .select("store_id", "total_orders", "net_revenue", "net_growth", "signups", "cancellations", "postcodes",
                    "top_postcode", "top_postcode_share", "best_first_product", "returning_rate", "web_sessions"))


def store_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("annual_orders", "subscription_events", "postcode_cohorts", "first_product_cohorts")
    return store_figures(*(read_table(spark, tables_dir, name) for name in names),
                         section_rows(read_table(spark, tables_dir, "report_lines")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views by name.
# ---------------------------------------------------------------------------

STOCK_REORDER_LIST_SQL = CURRENT_ORDERS_SQL + rf"""
, recent AS (SELECT * FROM done WHERE created_at > (SELECT max(created_at) FROM done) - INTERVAL 2160 HOUR)
, it AS (SELECT unnest({ITEM_LINES_SQL}) AS line FROM recent)
, sold AS (SELECT regexp_extract(line, {ITEM_LINE_SQL_PATTERN}, 1) AS product_name,
                  CAST(sum(TRY_CAST(regexp_extract(line, {ITEM_LINE_SQL_PATTERN}, 2) AS BIGINT)) AS BIGINT) AS units_sold
           FROM it GROUP BY 1 HAVING units_sold > 0)
, t AS (SELECT stock_quantity, string_split_regex(title, '\r?\n')[1] AS line FROM product_export)
, cut AS (SELECT *, CASE WHEN contains(line, ' - ')
                         THEN array_to_string(string_split(line, ' - ')[:-2], ' - ') END AS short FROM t)
, named AS (SELECT stock_quantity, CASE WHEN line IN (SELECT product_name FROM sold) THEN line ELSE short END AS product_name FROM cut)
, stock AS (SELECT product_name, sum(stock_quantity) AS stock FROM named GROUP BY 1 HAVING stock IS NOT NULL)
SELECT product_name, units_sold, stock, greatest(90 * stock / units_sold, 0) AS days_left, units_sold - stock AS reorder_units
FROM sold JOIN stock USING (product_name) WHERE stock < units_sold
"""

REVENUE_RESTATEMENTS_SQL = r"""
WITH exports AS (SELECT DISTINCT strftime(exported_at, '%Y-%m') AS as_of FROM order_export)
, known AS (
  SELECT as_of, o.* FROM exports JOIN order_export o ON strftime(exported_at, '%Y-%m') <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY exported_at DESC) = 1)
, typed AS (
  SELECT as_of, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
                      AND TRY_CAST(substr(created_at, 18, 2) AS INT) < 60
                     THEN strftime(try_strptime(replace(created_at, 'T', ' '), '%Y-%m-%d %H:%M:%S'), '%Y-%m') END AS month,
         CASE WHEN regexp_matches(net, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN CAST(trim(net) AS DOUBLE) END AS net
  FROM known WHERE lower(status) = 'completed')
, sums AS (SELECT month, as_of, coalesce(sum(net), 0) AS net_revenue, count(*) AS n_orders
           FROM typed WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT *, round(net_revenue - lag(net_revenue) OVER (PARTITION BY month ORDER BY as_of), 2) AS change FROM sums
"""

PRODUCT_RECOMMENDATIONS_SQL = BASKETS_SQL + f"""
, names AS (SELECT order_id, unnest(items) AS p FROM baskets)
, n AS (SELECT p, count(*) AS k FROM names GROUP BY p HAVING k >= {LEAST_BASKETS})
, together AS (SELECT a.p AS a, b.p AS b, count(*) AS k FROM names a JOIN names b ON a.order_id = b.order_id AND a.p <> b.p
               GROUP BY 1, 2 HAVING k >= {LEAST_TOGETHER})
, rules AS (SELECT a, b, t.k, round(t.k * (SELECT count(*) FROM baskets) / (x.k * y.k), 6) AS lift
            FROM together t JOIN n x ON x.p = a JOIN n y ON y.p = b)
, bought AS (SELECT DISTINCT customer_key AS customer_id, p FROM names JOIN done USING (order_id) WHERE customer_key <> '')
, found AS (
  SELECT customer_id, a AS because_of, b AS product_name, lift, k AS bought_together FROM bought JOIN rules ON a = p
  WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = bought.customer_id AND o.p = b)
  QUALIFY row_number() OVER (PARTITION BY customer_id, b ORDER BY lift DESC, k DESC, a) = 1)
SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY lift DESC, bought_together DESC, product_name) AS INT) AS rank
FROM found QUALIFY rank <= 5
"""

STORE_REPORT_SQL = SECTIONS_SQL + r"""
, stores AS (SELECT store_id FROM annual_orders UNION SELECT store_id FROM subscription_events
             UNION SELECT store_id FROM postcode_cohorts UNION SELECT store_id FROM first_product_cohorts)
, spent AS (SELECT store_id, billing_zip, CASE WHEN regexp_matches(total_spent, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                                               THEN CAST(trim(total_spent) AS DOUBLE) END AS spent FROM postcode_cohorts)
SELECT store_id,
  (SELECT CAST(sum(orders) AS BIGINT) FROM annual_orders a WHERE a.store_id = s.store_id) AS total_orders,
  (SELECT sum(net) FROM annual_orders a WHERE a.store_id = s.store_id) AS net_revenue,
  (SELECT a.net / nullif(b.net, 0) - 1 FROM annual_orders a JOIN annual_orders b ON b.store_id = a.store_id AND b.year = a.year - 1
   WHERE a.store_id = s.store_id AND a.year = (SELECT max(year) FROM annual_orders m WHERE m.store_id = s.store_id)) AS net_growth,
  (SELECT CAST(sum(signup_count) AS BIGINT) FROM subscription_events e WHERE e.store_id = s.store_id) AS signups,
  (SELECT CAST(sum(-cancelled_count) AS BIGINT) FROM subscription_events e WHERE e.store_id = s.store_id) AS cancellations,
  (SELECT count(*) FROM spent p WHERE p.store_id = s.store_id) AS postcodes,
  (SELECT billing_zip FROM spent p WHERE p.store_id = s.store_id AND spent IS NOT NULL
   ORDER BY spent DESC, billing_zip LIMIT 1) AS top_postcode,
  (SELECT max(spent) / nullif(sum(spent), 0) FROM spent p WHERE p.store_id = s.store_id) AS top_postcode_share,
  (SELECT first_ordered_product FROM first_product_cohorts c WHERE c.store_id = s.store_id AND avg_spent IS NOT NULL
   ORDER BY avg_spent DESC, first_ordered_product LIMIT 1) AS best_first_product,
  (SELECT 100 * sum(returning_customers) / nullif(sum(total_customers), 0) FROM first_product_cohorts c
   WHERE c.store_id = s.store_id) AS returning_rate,
  (SELECT sum(CASE WHEN regexp_matches(fields[2], '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN CAST(trim(fields[2]) AS DOUBLE) END)
   FROM sections WHERE header = ['""" + "', '".join(CHANNEL_HEADER) + r"""']
     AND starts_with(file, 'web/store_' || s.store_id || '/')) AS web_sessions
FROM stores s
"""
