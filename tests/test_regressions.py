"""Cases that once gave wrong results: table layouts, large quantities, constant pairs, units of time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.functions.parsing import item_lines
from cartwheel.sources.tables import read_any
from cartwheel.streaming.orders_stream import stream_state_order_counts


def test_stream_reads_a_folder_of_parts(spark, small_dir, tmp_path):
    read_any(spark, small_dir, "order_export").repartition(3).write.parquet(f"{tmp_path}/order_export.parquet")
    counts = lambda folder: sorted(map(str, stream_state_order_counts(spark, folder).select("state", "n_orders").collect()))
    assert counts(str(tmp_path)) == counts(small_dir) != []


def test_large_quantities_are_kept(spark):
    row = spark.range(1).select(item_lines(F.lit("Bead x 3000000000")).alias("i")).first()
    assert row.i[0].quantity == 3_000_000_000
