"""Data-quality counts of the order export as a stream, equal to the batch report after every batch.

Whether a row is a repeat or superseded depends on the other rows of its order, also on later ones. So the stream keeps
per order a short entry for each row seen: when it was exported, a digest of it, its own problems, and the batch that
brought it. When an order gets new rows, its problems are counted with and without them, and the difference
corrects the totals. State and counting are built-in Spark expressions.

Each batch writes its six differences to its own folder in overwrite mode. A batch that runs again after a restart
replaces its own output, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parsing import customer_key, has_item_line, order_time, plain_decimal
from cartwheel.session import new_workspace
from cartwheel.sources.orders import QUARANTINE_REASONS
from cartwheel.streaming.orders_stream import read_order_stream

#: Problems that a row has by itself; the other two compare it with its order's other rows.
ROW_PROBLEMS = QUARANTINE_REASONS[:4]


def row_entries(raw: DataFrame) -> DataFrame:
    """Per export row its order_id and a short entry: exported_at, digest, one flag per own problem, batch."""
    problems = {
        "bad_created_at": order_time("created_at").isNull(),
        "bad_net": plain_decimal("net").isNull(),
        "no_line_items": ~has_item_line("line_items"),
        "blank_customer": customer_key("customer_link_id", "customer_id") == "",
    }
    return raw.select("order_id", F.struct(
        "exported_at", F.md5(F.to_json(F.struct(*raw.columns))).alias("digest"),
        *[problems[name].alias(name) for name in ROW_PROBLEMS],
        F.current_timestamp().alias("batch")).alias("entry"))  # in a stream, one value per batch


def problem_counts(entries: Column) -> dict[str, Column]:
    """How many of one order's rows meet each reason."""
    latest = F.array_max(F.transform(entries, lambda e: e["exported_at"]))
    with_problem = lambda name: F.size(F.filter(entries, lambda e: e[name]))
    counts = {name: with_problem(name) for name in ROW_PROBLEMS}
    counts["duplicate_row"] = F.size(entries) - F.size(F.array_distinct(F.transform(entries, lambda e: e["digest"])))
    counts["superseded_version"] = F.size(F.filter(entries, lambda e: e["exported_at"] < latest))
    return counts


def count_changes(raw_stream: DataFrame) -> DataFrame:
    """Per order with new rows, by how much each reason's count changes."""
    orders = row_entries(raw_stream).groupBy("order_id").agg(F.collect_list("entry").alias("entries"))
    orders = orders.withColumn("before", F.filter("entries", lambda e: e["batch"] != F.current_timestamp()))
    now, before = problem_counts(F.col("entries")), problem_counts(F.col("before"))
    return orders.select(*[(now[r] - before[r]).cast("long").alias(r) for r in QUARANTINE_REASONS])


def stacked(counts: DataFrame) -> DataFrame:
    """One row (reason, n_rows) per reason from any number of rows with a column each."""
    totals = counts.agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("long").alias(r) for r in QUARANTINE_REASONS])
    pairs = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n_rows")) for r in QUARANTINE_REASONS])
    return totals.select(F.inline(pairs))


def run_quality_stream(spark: SparkSession, raw_stream: DataFrame, workspace: str) -> str:
    """Count all available export rows into ``workspace``/counts, going on from where the last run stopped."""
    target = f"{workspace}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        stacked(batch).coalesce(1).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    nothing = spark.createDataFrame([], ", ".join(f"{r} long" for r in QUARANTINE_REASONS))
    write(nothing, -1)  # so that all reasons are listed before any row has arrived
    query = (count_changes(raw_stream).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{workspace}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return target


def quality_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current count of every reason."""
    return spark.read.parquet(target).groupBy("reason").agg(F.sum("n_rows").cast("long").alias("n_rows"))


def stream_quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order export and count its rows per data-quality problem."""
    workspace = new_workspace(spark, "quality-stream")
    # As a pattern, the path names the table itself, be it one file or a folder of part files.
    stream = read_order_stream(spark, f"{tables_dir.rstrip('/')}/order_export.parque[t]")
    return quality_counts(spark, run_quality_stream(spark, stream, workspace))
