"""Dataset catalog, preview, per-table samples and the tagged union of all tables.

The catalog holds one row per dataset (name, true row count, column names and
types, read error). Row counts are distributed Spark counts; only the
per-dataset metadata (a handful of rows) is assembled on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.common import rank_top, with_totals
from cartwheel.sources.tables import SHOP_TABLES, read_any, read_table, with_row_order

CATALOG_SCHEMA = ("dataset string, n_rows bigint, column_names array<string>, "
                  "column_types array<string>, error string")


def dataset_catalog_for(spark: SparkSession, tables_dir: str,
                        names: tuple[str, ...] = SHOP_TABLES) -> DataFrame:
    """One row per dataset; an unreadable one gets n_rows -1, empty arrays and the error."""
    rows = []
    for name in sorted(names):
        try:
            df = read_any(spark, tables_dir, name)
            rows.append((name, df.count(), [f.name for f in df.schema.fields],
                         [f.dataType.simpleString() for f in df.schema.fields], None))
        except Exception as exc:  # an unreadable dataset is reported, not fatal
            rows.append((name, -1, [], [], f"{type(exc).__name__}: {exc}"[:2000]))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def dataset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset_catalog_for(spark, tables_dir)


def preview(df: DataFrame, order: list[str], n: int = 500) -> DataFrame:
    """First ``n`` rows by ``order`` with row_no, the table's row count and rows shown."""
    top = rank_top(df, [F.col(c).asc() for c in order], n, rank_col="row_no")
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    shown = top.agg(F.count(F.lit(1)).alias("shown"))
    return with_totals(with_totals(top, total), shown) \
        .select("row_no", *df.columns, "total_rows", "shown")


def dataset_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(read_table(spark, tables_dir, "order_export"), ["exported_at", "order_id"])


def sample_rows(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = SHOP_TABLES,
                max_tables: int = 25, rows_per_table: int = 12) -> DataFrame:
    """(source, row_no, row_json): the first rows of each table in table row order."""
    parts = []
    for name in sorted(names)[:max_tables]:
        df = with_row_order(read_any(spark, tables_dir, name))
        cols = [c for c in df.columns if c not in ("_file", "_row")]
        top = rank_top(df, [F.col("_file"), F.col("_row")], rows_per_table, rank_col="row_no")
        parts.append(top.select(F.lit(name).alias("source"), "row_no",
                                F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
                                 .alias("row_json")))
    return reduce(DataFrame.unionByName, parts)


def dataset_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_rows(spark, tables_dir)


def tagged_union(frames: dict[str, DataFrame]) -> DataFrame:
    """All rows of all frames, tagged with ``_source``, unioned by column name.

    Columns missing from a frame are NULL; a column whose type differs
    between frames is cast to STRING in all of them so the union is lossless.
    """
    types: dict[str, set[str]] = {}
    for df in frames.values():
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    conflicting = {name for name, kinds in types.items() if len(kinds) > 1}
    parts = []
    for source, df in frames.items():
        cols = [F.col(c).cast("string").alias(c) if c in conflicting else F.col(c) for c in df.columns]
        parts.append(df.select(F.lit(source).alias("_source"), *cols))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def tagged_union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = {}
    for name in SHOP_TABLES:
        try:
            frames[name] = read_any(spark, tables_dir, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # only a dataset that is not there is left out
                raise
    return tagged_union(frames)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views by name.
# ---------------------------------------------------------------------------

DATASET_PREVIEW_SQL = """
WITH t AS (SELECT * FROM order_export ORDER BY exported_at, order_id LIMIT 500)
SELECT CAST(row_number() OVER (ORDER BY exported_at, order_id) AS INT) AS row_no, t.*,
       (SELECT count(*) FROM order_export) AS total_rows, (SELECT count(*) FROM t) AS shown
FROM t
"""
