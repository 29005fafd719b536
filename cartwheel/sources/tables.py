"""Readers for the shop export tables, each with a declared schema.

Tables live as one Parquet dataset per name under a folder the caller passes
in. Declaring the schema keeps the raw text columns as text (leading zeros,
'n/a', '$12.30' survive) and avoids a schema-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_EXPORT_SCHEMA = (
    "order_id bigint, created_at string, status string, customer_link_id string, "
    "customer_id string, billing_postcode string, billing_state string, net string, "
    "total_after_refunds string, total string, total_items string, total_shipping string, "
    "total_discount string, line_items string, exported_at timestamp_ntz"
)

PRODUCT_EXPORT_SCHEMA = (
    "title string, product_id bigint, variation_id bigint, net_orders string, "
    "category_names string, current_price double, regular_price double, sale_price double, "
    "downloadable double, virtual double, cogs double, stock_quantity double, weight double, "
    "average_rating double, rating_count double, items_sold double, net_sales double, "
    "refund_rate double, sales_margin double, days_of_stock_left double"
)

BOUGHT_TOGETHER_SCHEMA = (
    "product_a string, product_b string, times_bought_together bigint, product_a_id bigint, "
    "product_a_variation_id bigint, product_b_id bigint, product_b_variation_id bigint"
)

ANNUAL_ORDERS_SCHEMA = (
    "store_id bigint, year int, orders bigint, items double, customers bigint, gross double, "
    "net double, refunds double, discounts double, taxes double, shipping double, fees double"
)

SUBSCRIPTION_KINDS = ("renewal", "switch", "resubscribe", "signup", "cancelled", "change")

SUBSCRIPTION_EVENTS_SCHEMA = "store_id bigint, year int, " + ", ".join(
    f"{kind}_count bigint, {kind}_total double" for kind in SUBSCRIPTION_KINDS)

COHORT_MEASURES = (
    "total_customers", "total_spent", "avg_spent", "total_orders", "avg_orders",
    "total_items", "avg_items", "returning_customers", "returning_customers_rate",
)

POSTCODE_COHORTS_SCHEMA = ("billing_zip string, "
                           + ", ".join(f"{m} string" for m in COHORT_MEASURES)
                           + ", store_id bigint")

FIRST_PRODUCT_COHORTS_SCHEMA = (
    "first_ordered_product string, total_customers bigint, total_spent double, "
    "avg_spent double, total_orders bigint, avg_orders double, total_items bigint, "
    "avg_items double, returning_customers bigint, returning_customers_rate double, "
    "store_id bigint"
)

REPORT_LINES_SCHEMA = "file string, line_no bigint, line string"

SCHEMAS: dict[str, str] = {
    "order_export": ORDER_EXPORT_SCHEMA,
    "product_export": PRODUCT_EXPORT_SCHEMA,
    "bought_together": BOUGHT_TOGETHER_SCHEMA,
    "annual_orders": ANNUAL_ORDERS_SCHEMA,
    "subscription_events": SUBSCRIPTION_EVENTS_SCHEMA,
    "postcode_cohorts": POSTCODE_COHORTS_SCHEMA,
    "first_product_cohorts": FIRST_PRODUCT_COHORTS_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
}

SHOP_TABLES = tuple(sorted(SCHEMAS))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one export table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_any(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (catalog use)."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_row_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the row's file and position inside it.

    Ordering by (_file, _row) reproduces table row order however Spark splits
    the files, so 'first in table order' rules stay deterministic.
    """
    return (df.withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_row", F.col("_metadata.row_index")))
