"""Order export as a stream: per-order state, upserts and self-correcting roll-ups.

Export files land in a folder and are read with Structured Streaming under
the declared all-text schema. A streaming aggregation keyed by order_id keeps,
per order, an entry for each version seen: its export time, the batch that
brought it and the columns that the sink reads. For every order whose latest
version changes in a micro-batch it emits a retraction of the previous version
(sign -1) and the new version (sign +1); an order that only gains older or
repeated rows emits a refresh (sign 0) so its version count stays current.
Repeats and stale versions therefore have no effect, late rows are merged, and
a later version that is no longer completed removes the order from the
roll-ups. State and comparison are built-in Spark expressions.

Sinks are written with ``foreachBatch``: each micro-batch writes its
(pre-aggregated) changes to its own ``batch_id=<n>`` folder in overwrite
mode, so a batch replayed after a restart replaces its own output instead of
doubling it, and the checkpoint keeps offsets and per-order state. Tables are
read merge-on-read: the current orders are the latest row per order over all
batches, a roll-up is the sum of its signed deltas per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parsing import customer_key, item_lines, order_time, plain_decimal
from cartwheel.operators.lines import BASKETS_SQL
from cartwheel.operators.rollups import REVENUE_BY_MONTH_SQL
from cartwheel.session import require_checkpoint_dir
from cartwheel.sources.orders import CURRENT_ORDERS_SQL
from cartwheel.sources.tables import ORDER_EXPORT_SCHEMA

STATE_FIELDS = ["status", "net", "created_at", "billing_state", "line_items",
                "customer_link_id", "customer_id"]

EPOCH_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', exported_at)"


def read_order_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of order export files in ``folder`` with the declared schema."""
    reader = spark.readStream.schema(ORDER_EXPORT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def order_changes(raw_stream: DataFrame, fields: list[str] = STATE_FIELDS) -> DataFrame:
    """Signed per-order change rows (see the module docstring) with the given export columns."""
    batch = F.current_timestamp()  # in a stream, one value per batch
    entry = F.struct(F.expr(EPOCH_MICROS).alias("ts"), batch.alias("batch"), *fields)
    orders = raw_stream.select("order_id", entry.alias("entry")).groupBy("order_id").agg(F.collect_set("entry").alias("entries"))
    orders = orders.select(
        "order_id", F.array_max("entries").alias("now"),
        F.array_max(F.filter("entries", lambda e: e["batch"] != batch)).alias("before"),
        F.size(F.array_distinct(F.transform("entries", lambda e: e["ts"]))).cast("long").alias("versions_seen"))
    is_new = F.col("before").isNull() | (F.col("now.ts") > F.col("before.ts"))
    signed = lambda sign, version: F.struct(F.lit(sign).alias("sign"), F.col(version).alias("version"))
    changes = (F.when(~is_new, F.array(signed(0, "before")))
               .when(F.col("before").isNull(), F.array(signed(1, "now")))
               .otherwise(F.array(signed(-1, "before"), signed(1, "now"))))
    return (orders.select("order_id", "versions_seen", F.explode(changes).alias("change"))
            .select("order_id", "change.sign", "change.version.ts", *[f"change.version.{f}" for f in fields], "versions_seen"))


def _run(changes: DataFrame, sink, checkpoint: str) -> None:
    query = (changes.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _batch_writer(target: str, to_delta):
    def write(batch: DataFrame, batch_id: int) -> None:
        to_delta(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    return write


def run_order_stream(spark: SparkSession, raw_stream: DataFrame, to_delta, workspace: str) -> str:
    """Run the change stream to completion (available data) into ``workspace``/table."""
    target = f"{workspace}/table"
    _run(order_changes(raw_stream, SINK_FIELDS.get(to_delta, STATE_FIELDS)), _batch_writer(target, to_delta), f"{workspace}/checkpoint")
    return target


# ---------------------------------------------------------------------------
# Deltas per sink and their merge-on-read views
# ---------------------------------------------------------------------------

def upsert_rows(changes: DataFrame) -> DataFrame:
    """Rows worth storing for the current-orders table (new versions and refreshes)."""
    return changes.filter(F.col("sign") >= 0)


def current_orders_view(table: DataFrame) -> DataFrame:
    """Merge-on-read: per order the latest stored row (newest version, newest batch)."""
    latest = table.groupBy("order_id").agg(
        F.max(F.struct("ts", "batch_id", "versions_seen", "status", "net", "customer_link_id",
                       "customer_id")).alias("r"))
    return latest.select(
        "order_id",
        F.timestamp_add("MICROSECOND", F.col("r.ts"),
                        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("exported_at"),
        F.col("r.status").alias("status"),
        plain_decimal(F.col("r.net")).alias("net"),
        customer_key(F.col("r.customer_link_id"), F.col("r.customer_id")).alias("customer_key"),
        F.col("r.versions_seen").cast("long").alias("versions_seen"))


def _signed_completed(changes: DataFrame) -> DataFrame:
    done = F.coalesce(F.lower("status") == "completed", F.lit(False))
    return changes.filter((F.col("sign") != 0) & done)


def month_deltas(changes: DataFrame) -> DataFrame:
    valid = _signed_completed(changes).withColumn("_t", order_time("created_at")) \
        .filter(F.col("_t").isNotNull())
    return valid.groupBy(F.date_format("_t", "yyyy-MM").alias("month")).agg(
        F.sum(F.col("sign") * F.coalesce(plain_decimal("net"), F.lit(0.0))).alias("net_revenue"),
        F.sum("sign").cast("long").alias("n_orders"))


def state_deltas(changes: DataFrame) -> DataFrame:
    return _signed_completed(changes).groupBy(F.trim("billing_state").alias("state")).agg(
        F.sum(F.col("sign") * F.coalesce(plain_decimal("net"), F.lit(0.0))).alias("net_revenue"),
        F.sum("sign").cast("long").alias("n_orders"))


def basket_deltas(changes: DataFrame) -> DataFrame:
    names = F.array_distinct(F.transform(item_lines("line_items"), lambda it: it["product_name"]))
    return (_signed_completed(changes)
            .select("sign", F.explode(names).alias("product_name"))
            .groupBy("product_name").agg(F.sum("sign").cast("long").alias("n_baskets")))


#: What each sink reads of an order; its stream keeps nothing else.
SINK_FIELDS = {
    upsert_rows: ["status", "net", "customer_link_id", "customer_id"],
    month_deltas: ["status", "net", "created_at"],
    state_deltas: ["status", "net", "billing_state"],
    basket_deltas: ["status", "line_items"],
}


def rollup_view(table: DataFrame, key: str, measures: list[str], count: str) -> DataFrame:
    """Sum the signed deltas per key; keys whose count falls to 0 disappear."""
    summed = table.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])
    return summed.filter(F.col(count) > 0)


def _workspace(spark: SparkSession, name: str) -> str:
    return "/".join([require_checkpoint_dir(spark).rstrip("/"), "cartwheel-streams",
                     f"{name}-{uuid.uuid4().hex}"])


def _tables_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # As a pattern, the path names the table itself, be it one file or a folder of part files.
    return read_order_stream(spark, f"{tables_dir.rstrip('/')}/order_export.parque[t]")


def order_export_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order export into a current-orders table keyed by order_id."""
    target = run_order_stream(spark, _tables_stream(spark, tables_dir), upsert_rows,
                              _workspace(spark, "current-orders"))
    return current_orders_view(spark.read.parquet(target))


def stream_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = run_order_stream(spark, _tables_stream(spark, tables_dir), month_deltas,
                              _workspace(spark, "revenue-by-month"))
    view = rollup_view(spark.read.parquet(target), "month", ["net_revenue", "n_orders"], "n_orders")
    return view.select("month", F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"),
                       "n_orders")


def stream_state_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = run_order_stream(spark, _tables_stream(spark, tables_dir), state_deltas,
                              _workspace(spark, "state-order-counts"))
    view = rollup_view(spark.read.parquet(target), "state", ["n_orders", "net_revenue"], "n_orders")
    return view.select("state", "n_orders", F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"))


def stream_basket_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = run_order_stream(spark, _tables_stream(spark, tables_dir), basket_deltas,
                              _workspace(spark, "basket-item-counts"))
    return rollup_view(spark.read.parquet(target), "product_name", ["n_baskets"], "n_baskets")


__all__ = [
    "read_order_stream", "order_changes", "run_order_stream", "current_orders_view",
    "upsert_rows", "month_deltas", "state_deltas", "basket_deltas", "rollup_view",
    "order_export_stream_upsert", "stream_revenue_by_month", "stream_state_order_counts",
    "stream_basket_item_counts",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the final state equals the batch answer.
# ---------------------------------------------------------------------------

ORDER_EXPORT_STREAM_UPSERT_SQL = CURRENT_ORDERS_SQL + """
, seen AS (SELECT order_id, count(DISTINCT exported_at) AS versions_seen FROM order_export GROUP BY 1)
SELECT c.order_id, c.exported_at, c.status, c.net, c.customer_key, s.versions_seen
FROM cur c JOIN seen s USING (order_id)
"""

STREAM_REVENUE_BY_MONTH_SQL = REVENUE_BY_MONTH_SQL

STREAM_STATE_ORDER_COUNTS_SQL = CURRENT_ORDERS_SQL + """
SELECT billing_state AS state, count(*) AS n_orders, coalesce(sum(net), 0) AS net_revenue
FROM done GROUP BY billing_state
"""

STREAM_BASKET_ITEM_COUNTS_SQL = BASKETS_SQL + """
SELECT product_name, count(*) AS n_baskets FROM (SELECT unnest(items) AS product_name FROM baskets)
GROUP BY product_name
"""
