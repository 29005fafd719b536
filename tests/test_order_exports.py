"""CSV order exports, the data-quality stream, and the steps that write tables, on files built here."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartwheel.sources import order_csv, orders
from cartwheel.streaming import quality_stream
from cartwheel.streaming.orders_stream import read_order_stream


def test_csv_exports_of_two_layouts(spark):
    # All orders are made up for the test.
    folder = tempfile.mkdtemp(prefix="order-csv-")
    first = ('﻿ Order ID ,Order Created At, Status,Customer Link ID,Customer ID,Net,Total After Refunds,Line Items,Exported At\n'
             '2,2024-01-05 10:00:00,completed, k1 ,7, 12.50 ,1,"Mug ""Blue"", large x 2\n  Tea x1 \r\n",2024-01-06 00:00:00.000001\n'
             '2,2024-01-05 10:00:00, Refunded ,,7,-3,1,"",2024-01-06 00:00:00.000002\n'
             'total,,,,,,,,\n')
    second = ('Id,Status,"Total After Refunds ",Line Items,Exported At,Order Created At\n'
              '"3","","4.5","a\nb","2024-02-01 00:00:00","2024-13-01T00:00:00"\n'
              '2,completed,9,,2024-01-05 23:00:00,\n')
    paths = []
    for name, text in (("one.csv", first), ("two.csv", second)):
        paths.append(os.path.join(folder, name))
        with open(paths[-1], "w", newline="", encoding="utf-8") as file:
            file.write(text)
    rows = {r.order_id: r for r in order_csv.orders_from_csv(spark, paths).collect()}
    assert tuple(rows[2]) == (2, dt.datetime(2024, 1, 5, 10), " Refunded ", "7", -3.0, None)
    assert tuple(rows[3]) == (3, None, None, "", 4.5, "a\nb") and len(rows) == 2
    cells = order_csv.resolved(order_csv.read_cells(spark, paths[0])).collect()
    assert cells[0].line_items == 'Mug "Blue", large x 2\n  Tea x1 \r\n' and cells[0].net == " 12.50 "


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 2, 0, 3, 1)])
def test_quality_stream_equals_the_batch_report(spark, odd_dir, order):
    table = pq.read_table(os.path.join(odd_dir, "order_export.parquet"))
    table = pa.concat_tables([table, table.slice(5, 40)])  # repeats that come much later
    step = -(-table.num_rows // 5)
    landing, workspace, whole = (tempfile.mkdtemp(prefix="quality-") for _ in range(3))
    pq.write_table(table, os.path.join(whole, "order_export.parquet"))
    for go in (order[:2], order[2:]):  # the second go restarts from the first one's checkpoint
        for i in go:
            path = os.path.join(whole, f"part-{i}")
            pq.write_table(table.slice(i * step, step), path)
            shutil.copy(path, os.path.join(landing, f"part-{i}.parquet"))
        stream = read_order_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        target = quality_stream.run_quality_stream(spark, stream, workspace)
    got = {r.reason: r.n_rows for r in quality_stream.quality_counts(spark, target).collect()}
    assert got == {r.reason: r.n_rows for r in orders.order_quarantine_report(spark, whole).collect()}
    assert all(got.values())


def test_quality_stream_without_rows_lists_every_reason(spark):
    landing, workspace = (tempfile.mkdtemp(prefix="quality-") for _ in range(2))
    target = quality_stream.run_quality_stream(spark, read_order_stream(spark, landing, "*.parquet"), workspace)
    assert {r.reason: r.n_rows for r in quality_stream.quality_counts(spark, target).collect()} == dict.fromkeys(orders.QUARANTINE_REASONS, 0)
