"""The order export: latest version per order, typed columns, quarantine.

The export holds several rows per order (repeats, later versions). Every
order analysis starts from the *current* orders: per order_id the row with the
greatest exported_at. That is one hash shuffle on order_id; order ids carry at
most a handful of versions, so the shuffle has no hot key even when one
customer or state dominates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.parsing import (
    ITEM_LINE_PATTERN, LINE_BREAK_PATTERN, clean_postcode, completed_flag, customer_key,
    order_time, plain_decimal)
from cartwheel.session import new_workspace
from cartwheel.sources.tables import read_table

CURRENT_ORDER_COLUMNS = [
    "order_id", "created_at", "status", "is_completed", "customer_key", "billing_postcode",
    "billing_state", "net", "total_items", "total_shipping", "total_discount", "line_items",
    "exported_at",
]


def latest_versions(raw: DataFrame) -> DataFrame:
    """Per order_id the row with the greatest exported_at.

    Rows equal in (order_id, exported_at) are copies, so any one of them is
    the answer. ``row_number() = 1`` lets Spark add a partial group limit
    before the shuffle, which drops repeats and stale versions map-side.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("exported_at").desc())
    return (raw.withColumn("_version_rank", F.row_number().over(w))
               .filter(F.col("_version_rank") == 1)
               .drop("_version_rank"))


def typed_orders(raw: DataFrame) -> DataFrame:
    """Typed projection of raw order rows (any version)."""
    return raw.select(
        "order_id",
        order_time("created_at").alias("created_at"),
        "status",
        completed_flag("status").alias("is_completed"),
        customer_key("customer_link_id", "customer_id").alias("customer_key"),
        clean_postcode("billing_postcode").alias("billing_postcode"),
        F.trim("billing_state").alias("billing_state"),
        plain_decimal("net").alias("net"),
        plain_decimal("total_items").alias("total_items"),
        plain_decimal("total_shipping").alias("total_shipping"),
        plain_decimal("total_discount").alias("total_discount"),
        "line_items",
        "exported_at",
    )


def current_orders(raw: DataFrame) -> DataFrame:
    """One typed row per order: its latest exported version."""
    return typed_orders(latest_versions(raw))


def load_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_orders(read_table(spark, tables_dir, "order_export"))


def completed_orders(orders: DataFrame) -> DataFrame:
    """Current orders whose status is exactly 'completed' in lower case."""
    return orders.filter(F.col("is_completed"))


def load_completed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completed_orders(load_current_orders(spark, tables_dir))


# ---------------------------------------------------------------------------
# Quarantine: data-quality reasons per raw row
# ---------------------------------------------------------------------------

QUARANTINE_REASONS = (
    "bad_created_at", "bad_net", "no_line_items", "blank_customer",
    "duplicate_row", "superseded_version",
)


def flag_quality_problems(raw: DataFrame) -> DataFrame:
    """Every raw row with one boolean column per data-quality reason.

    A single shuffle on order_id serves both row-comparing reasons: inside an
    order's partition the rows are sorted by all columns, so an exact repeat
    sits right after its twin (duplicate_row), and the order's greatest
    exported_at is a window max (superseded_version).
    """
    cols = raw.columns
    by_order = Window.partitionBy("order_id")
    sorted_rows = by_order.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    same_as_previous = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(sorted_rows)) for c in cols])
    any_item = F.exists(F.split(F.col("line_items"), LINE_BREAK_PATTERN),
                        lambda line: line.rlike(ITEM_LINE_PATTERN))
    return raw.select(
        *cols,
        order_time("created_at").isNull().alias("bad_created_at"),
        plain_decimal("net").isNull().alias("bad_net"),
        F.coalesce(~any_item, F.lit(True)).alias("no_line_items"),
        (customer_key("customer_link_id", "customer_id") == "").alias("blank_customer"),
        F.coalesce(same_as_previous, F.lit(False)).alias("duplicate_row"),
        (F.col("exported_at") < F.max("exported_at").over(by_order)).alias("superseded_version"),
    )


def quarantine_report(raw: DataFrame) -> DataFrame:
    """(reason, n_rows) for all six reasons, counted over every raw row."""
    flagged = flag_quality_problems(raw)
    counts = flagged.agg(*[F.sum(F.col(r).cast("long")).alias(r) for r in QUARANTINE_REASONS])
    stacked = ", ".join(f"'{r}', {r}" for r in QUARANTINE_REASONS)
    return counts.selectExpr(f"stack({len(QUARANTINE_REASONS)}, {stacked}) as (reason, n_rows)") \
                 .select("reason", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that fail at least one check, with the reasons as an array."""
    flagged = flag_quality_problems(raw)
    reasons = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in QUARANTINE_REASONS]),
                       lambda r: r.isNotNull())
    return (flagged.withColumn("reasons", reasons)
                   .filter(F.size("reasons") > 0)
                   .select(*raw.columns, "reasons"))


def ingest_quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose non-empty created_at or net fails to parse, with the reasons."""
    bad_time = (F.coalesce(F.col("created_at"), F.lit("")) != "") & order_time("created_at").isNull()
    bad_net = (F.coalesce(F.col("net"), F.lit("")) != "") & plain_decimal("net").isNull()
    reasons = F.filter(F.array(F.when(bad_time, F.lit("bad_created_at")),
                               F.when(bad_net, F.lit("bad_net"))), lambda r: r.isNotNull())
    return (raw.withColumn("reasons", reasons)
               .filter(F.size("reasons") > 0))


def order_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current-orders table, one typed row per order, and the quarantine copy; return the first as written."""
    written = write_current_orders(spark, tables_dir, new_workspace(spark, "order-ingest"))
    return spark.read.parquet(written["current_orders"])


def write_current_orders(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Ingest job: write the current-orders table and the quarantine copy.

    Both writes use overwrite mode, so a rerun replaces the tables instead of
    appending to them, and the same input always gives the same tables.
    """
    raw = read_table(spark, tables_dir, "order_export")
    current_path = f"{out_dir.rstrip('/')}/current_orders"
    quarantine_path = f"{out_dir.rstrip('/')}/order_quarantine"
    current_orders(raw).select(*CURRENT_ORDER_COLUMNS) \
        .write.mode("overwrite").parquet(current_path)
    ingest_quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
    return {"current_orders": current_path, "order_quarantine": quarantine_path}


def order_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the failing rows with their reasons, and count the rows per reason."""
    write_quarantine(spark, tables_dir, new_workspace(spark, "order-quality"))
    return quarantine_report(read_table(spark, tables_dir, "order_export"))


def write_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the failing raw rows with their reasons (overwrite)."""
    path = f"{out_dir.rstrip('/')}/order_quality_quarantine"
    quarantine_rows(read_table(spark, tables_dir, "order_export")).write.mode("overwrite").parquet(path)
    return path


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views by name.
# CURRENT_ORDERS_SQL opens a WITH clause defining `cur` (latest versions,
# typed) that the query constants below continue.
# ---------------------------------------------------------------------------

CURRENT_ORDERS_SQL = r"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS _rn
    FROM order_export) WHERE _rn = 1
), cur AS (
  SELECT order_id,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
          AND TRY_CAST(substr(created_at, 18, 2) AS INT) < 60
         THEN try_strptime(replace(created_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at,
    status,
    coalesce(lower(status) = 'completed', false) AS is_completed,
    coalesce(nullif(trim(customer_link_id), ''), nullif(trim(customer_id), ''), '') AS customer_key,
    nullif(substr(trim(billing_postcode), 1, 10), '') AS billing_postcode,
    trim(billing_state) AS billing_state,
    CASE WHEN regexp_matches(net, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
         THEN CAST(regexp_extract(net, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS net,
    CASE WHEN regexp_matches(total_items, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
         THEN CAST(regexp_extract(total_items, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS total_items,
    CASE WHEN regexp_matches(total_shipping, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
         THEN CAST(regexp_extract(total_shipping, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS total_shipping,
    CASE WHEN regexp_matches(total_discount, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
         THEN CAST(regexp_extract(total_discount, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS total_discount,
    line_items,
    exported_at
  FROM latest
), done AS (
  SELECT * FROM cur WHERE is_completed
)
"""

ORDER_EXPORT_INGEST_SQL = CURRENT_ORDERS_SQL + """
SELECT order_id, created_at, status, is_completed, customer_key, billing_postcode, billing_state,
       net, total_items, total_shipping, total_discount, line_items, exported_at
FROM cur
"""

ORDER_QUARANTINE_REPORT_SQL = r"""
WITH flagged AS (
  SELECT
    NOT coalesce(regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
        AND TRY_CAST(substr(created_at, 18, 2) AS INT) < 60
        AND try_strptime(replace(created_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS bad_created_at,
    NOT coalesce(regexp_matches(net, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false) AS bad_net,
    NOT coalesce(len(list_filter(string_split_regex(line_items, '\r?\n'),
        lambda l: regexp_matches(l, '(?i)^\s*(.+?)\s+x\s*([0-9]+)\s*$'))) > 0, false) AS no_line_items,
    coalesce(nullif(trim(customer_link_id), ''), nullif(trim(customer_id), '')) IS NULL AS blank_customer,
    exported_at < max(exported_at) OVER (PARTITION BY order_id) AS superseded_version
  FROM order_export
), counts AS (
  SELECT 'bad_created_at' AS reason, count(*) FILTER (WHERE bad_created_at) AS n FROM flagged
  UNION ALL SELECT 'bad_net', count(*) FILTER (WHERE bad_net) FROM flagged
  UNION ALL SELECT 'no_line_items', count(*) FILTER (WHERE no_line_items) FROM flagged
  UNION ALL SELECT 'blank_customer', count(*) FILTER (WHERE blank_customer) FROM flagged
  UNION ALL SELECT 'superseded_version', count(*) FILTER (WHERE superseded_version) FROM flagged
  UNION ALL SELECT 'duplicate_row', (SELECT count(*) FROM order_export)
                                    - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export))
)
SELECT reason, CAST(n AS BIGINT) AS n_rows FROM counts
"""
