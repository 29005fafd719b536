"""Order exports that arrive as CSV files: multi-line cells, and column names that differ from shop to shop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parsing import customer_key, order_time, plain_decimal
from cartwheel.sources.orders import latest_versions

#: Column names per field, in the order in which they are looked for.
HEADERS = {
    "order_id": ("Order ID",),
    "created_at": ("Order Created At",),
    "status": ("Status",),
    "customer_link_id": ("Customer Link ID",),
    "customer_id": ("Customer ID",),
    "net": ("Net", "Total After Refunds"),
    "line_items": ("Line Items",),
    "exported_at": ("Exported At",),
}


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """CSV files of one layout, all columns as text.

    Cells may be quoted, hold doubled quotes and span lines. So that lines inside cells are not torn apart, each file
    is read by one task: large exports should come as many files.
    """
    return spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"')


def header_columns(cells: DataFrame) -> dict[str, Column]:
    """The columns by their header names without blanks around them. Where names repeat, the first column counts."""
    columns: dict[str, Column] = {}
    for name in cells.columns:
        columns.setdefault(name.strip("﻿ \t\r\n"), F.col("`" + name.replace("`", "``") + "`"))
    return columns


def resolved(cells: DataFrame) -> DataFrame:
    """One text column per field of HEADERS; empty cells are null, and so are fields that the file lacks.

    Without a column for the order id, the first column holds it.
    """
    columns = header_columns(cells)
    first = next(iter(columns.values()))
    nothing = {"order_id": first}
    found = {field: next((columns[n] for n in names if n in columns), nothing.get(field, F.lit(None).cast("string")))
             for field, names in HEADERS.items()}
    return cells.select(*[F.nullif(column, F.lit("")).alias(field) for field, column in found.items()])


def orders_from_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One typed row per order from CSV exports, one path per layout, each a file, a folder or a pattern.

    Columns: order_id, created_at, status, customer_key, net, line_items. The version with the latest export time
    counts, wherever it lies. Times and amounts that don't parse are null; status and line_items stay as written. Rows
    whose order id is not a whole number are left out.
    """
    rows = reduce(DataFrame.unionByName, [resolved(read_cells(spark, path)) for path in paths])
    typed = (rows.withColumn("order_id", F.trim("order_id").try_cast("long"))
             .withColumn("exported_at", F.trim("exported_at").try_cast("timestamp_ntz"))
             .filter(F.col("order_id").isNotNull()))
    return latest_versions(typed).select(
        "order_id", order_time("created_at").alias("created_at"), "status",
        customer_key("customer_link_id", "customer_id").alias("customer_key"),
        plain_decimal("net").alias("net"), "line_items")
