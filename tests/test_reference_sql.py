"""Each SQL-checkable query against its DuckDB reference SQL, on two table sets."""

from __future__ import annotations

import pytest
from cartwheel.operators.common import numbered
from cartwheel.sources import orders


def test_rows_are_numbered_over_many_tasks(spark):
    rows = spark.range(5000, numPartitions=7).selectExpr("id", "(id * 7919) % 5000 as key")
    got = numbered(rows, ["key"], "place").toPandas()
    assert (got["place"] == got["key"] + 1).all() and len(got) == 5000
    assert numbered(rows.limit(0), ["key"], "place").count() == 0
