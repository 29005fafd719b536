"""Chart data queries: bar (aggregated), line and scatter series from any table.

A chart query names a dataset, an x and a y column, a chart kind, an
aggregate and a point limit; the answer is a small DataFrame of labelled
values. Sorting with a limit is planned as a per-task top-k plus a merge of
at most ``limit`` rows per task, so the cost stays linear in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartwheel.operators.common import rank_top, with_totals
from cartwheel.sources.tables import read_table, with_row_order

CHART_KINDS = ("bar", "line", "scatter")
AGGREGATES = ("none", "sum", "mean")


def _numeric(df: DataFrame, column: str) -> F.Column:
    field = df.schema[column]
    if isinstance(field.dataType, NumericType):
        return F.col(column).cast("double")
    return F.col(column).cast("string").try_cast("double")


def _check(df: DataFrame, x: str, y: str, chart: str, agg: str) -> None:
    for column in (x, y):
        if column not in df.columns:
            raise ValueError(f"unknown column {column!r}; available: {df.columns}")
    if chart not in CHART_KINDS:
        raise ValueError(f"unknown chart {chart!r}; use one of {CHART_KINDS}")
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; use one of {AGGREGATES}")


def bar_chart(df: DataFrame, x: str, y: str, agg: str = "none", limit: int = 80) -> DataFrame:
    """(rank, label, value, rows_available): y per x, largest first, ``limit`` bars.

    Rows with a NULL y are dropped; a NULL x is one group. Ties by label,
    NULL label last.
    """
    _check(df, x, y, "bar", agg)
    points = df.select(F.col(x).cast("string").alias("label"), _numeric(df, y).alias("y")) \
               .filter(F.col("y").isNotNull())
    available = points.agg(F.count(F.lit(1)).alias("rows_available"))
    if agg == "sum":
        values = points.groupBy("label").agg(F.sum("y").alias("value"))
    elif agg == "mean":
        values = points.groupBy("label").agg(F.avg("y").alias("value"))
    else:
        values = points.select("label", F.col("y").alias("value"))
    top = rank_top(values, [F.col("value").desc(), F.col("label").asc_nulls_last()], limit)
    return with_totals(top, available).select("rank", "label", "value", "rows_available")


def line_chart(df: DataFrame, x: str, y: str, limit: int = 80,
               tie_breakers: list[str] | None = None) -> DataFrame:
    """(point, label, value): rows by x ascending (NULL last), at most min(5*limit, 2000)."""
    _check(df, x, y, "line", "none")
    cap = min(5 * limit, 2000)
    extra = [F.col(c).asc() for c in (tie_breakers or [])]
    rows = df.select(F.col(x).alias("_x"), *(tie_breakers or []), _numeric(df, y).alias("value")) \
             .filter(F.col("value").isNotNull())
    top = rank_top(rows, [F.col("_x").asc_nulls_last(), *extra], cap, rank_col="point")
    return top.select("point", F.col("_x").cast("string").alias("label"), "value")


def scatter_chart(df_in_row_order: DataFrame, x: str, y: str, max_points: int = 2000) -> DataFrame:
    """(point, x, y): the first ``max_points`` rows with both values, in table row order."""
    _check(df_in_row_order, x, y, "scatter", "none")
    rows = df_in_row_order.select("_file", "_row", _numeric(df_in_row_order, x).alias("x"),
                                  _numeric(df_in_row_order, y).alias("y")) \
                          .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    top = rank_top(rows, [F.col("_file"), F.col("_row")], max_points, rank_col="point")
    return top.select("point", "x", "y")


def chart_query(df: DataFrame, x: str, y: str, chart: str = "bar", agg: str = "none",
                limit: int = 80) -> DataFrame:
    """Dispatch a chart request; scatter needs a frame from :func:`with_row_order`."""
    _check(df, x, y, chart, agg)
    if chart == "bar":
        return bar_chart(df, x, y, agg, limit)
    if chart == "line":
        return line_chart(df, x, y, limit)
    return scatter_chart(df, x, y)


def chart_bar_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_chart(read_table(spark, tables_dir, "first_product_cohorts"),
                     "first_ordered_product", "returning_customers_rate", "mean", 60)


def chart_bar_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_chart(read_table(spark, tables_dir, "first_product_cohorts"),
                     "first_ordered_product", "total_spent", "sum", 80)


def chart_line_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_chart(read_table(spark, tables_dir, "annual_orders"), "year", "net", 80,
                      tie_breakers=["store_id"])


def chart_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scatter_chart(with_row_order(read_table(spark, tables_dir, "product_export")),
                         "current_price", "net_sales")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views by name.
# ---------------------------------------------------------------------------

def _bar_sql(agg: str, y: str, limit: int) -> str:
    fn = "sum" if agg == "sum" else "avg"
    return f"""
WITH p AS (SELECT first_ordered_product AS label, CAST({y} AS DOUBLE) AS y
           FROM first_product_cohorts WHERE {y} IS NOT NULL)
, v AS (SELECT label, {fn}(y) AS value FROM p GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY value DESC, label ASC NULLS LAST) AS INT) AS rank, label, value,
       (SELECT count(*) FROM p) AS rows_available
FROM v ORDER BY value DESC, label ASC NULLS LAST LIMIT {limit}
"""


CHART_BAR_MEAN_SQL = _bar_sql("mean", "returning_customers_rate", 60)
CHART_BAR_SUM_SQL = _bar_sql("sum", "total_spent", 80)

CHART_LINE_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY year ASC NULLS LAST, store_id) AS INT) AS point,
       CAST(year AS VARCHAR) AS label, net AS value
FROM annual_orders WHERE net IS NOT NULL
ORDER BY year ASC NULLS LAST, store_id LIMIT 400
"""

CHART_SCATTER_POINTS_SQL = """
WITH r AS (SELECT current_price AS x, net_sales AS y, row_number() OVER () AS _pos FROM product_export)
SELECT CAST(row_number() OVER (ORDER BY _pos) AS INT) AS point, x, y
FROM r WHERE x IS NOT NULL AND y IS NOT NULL ORDER BY _pos LIMIT 2000
"""
