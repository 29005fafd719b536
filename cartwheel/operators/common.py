"""Small helpers shared by the operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import require_checkpoint_dir


def empty_frame(dtypes: dict[str, str]) -> pd.DataFrame:
    """A pandas frame with no rows and typed columns, for pandas functions that emit nothing.

    Untyped empty columns (``pd.DataFrame({"a": []})``) do not convert to
    every Arrow type, so a group that yields no rows must say its types.
    """
    return pd.DataFrame({name: pd.Series(dtype=dtype) for name, dtype in dtypes.items()})


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``totals`` must be a global aggregate (exactly one row), so the broadcast
    side is a single row whatever the data size.
    """
    return df.join(F.broadcast(totals), how="inner", on=F.lit(True))


def rank_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank",
             partition: list[str] | None = None) -> DataFrame:
    """Top ``k`` rows by ``order`` (per partition key if given) with a 1-based rank.

    Without a partition key Spark plans this as a partial top-k per task and
    a final merge of k rows per task; with a key, as a per-key group limit.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
                  .filter(F.col(rank_col) <= k))
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window runs over at most k rows after the limit.
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def numbered(df: DataFrame, order: list[Column | str], column: str) -> DataFrame:
    """Add the 1-based place of every row in a total ``order``, for any number of rows.

    The rows are sorted over all tasks and written down; each task's rows then follow those of the tasks before it.
    The window runs over one row per task.
    """
    require_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of that id name the task, the lower 33 count its rows.
    task = F.shiftright("_at", 33)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    ahead = sizes.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_ahead"))
    place = F.col("_ahead") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return (placed.join(F.broadcast(ahead), task == F.col("_task"))
            .withColumn(column, place).drop("_at", "_task", "_ahead"))


def sum_or_zero(c: Column | str) -> Column:
    """SUM that gives 0 instead of NULL when no value is present."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0.0))
