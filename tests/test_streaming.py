"""Streaming queries end in the same state as their batch counterparts.

The order export is split into several files; the stream first sees only
some of them, stops, and is restarted from its checkpoint after the rest
arrive, so batch splits, restarts, late rows and repeats are all exercised.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import rollups
from cartwheel.sources.orders import load_current_orders
from cartwheel.streaming import orders_stream as S
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def split_export(odd_dir):
    folder = tempfile.mkdtemp(prefix="order-stream-")
    table = pq.read_table(os.path.join(odd_dir, "order_export.parquet"))
    step = (table.num_rows + 4) // 5
    for i in range(5):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def _run_in_two_goes(spark, split_export, to_delta):
    landing = tempfile.mkdtemp(prefix="landing-")
    workspace = tempfile.mkdtemp(prefix="stream-ws-")
    names = sorted(os.listdir(split_export))
    for name in names[:2]:
        shutil.copy(os.path.join(split_export, name), landing)
    first = S.read_order_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
    S.run_order_stream(spark, first, to_delta, workspace)
    for name in names[2:]:
        shutil.copy(os.path.join(split_export, name), landing)
    again = S.read_order_stream(spark, landing, "*.parquet", max_files_per_trigger=2)
    return S.run_order_stream(spark, again, to_delta, workspace)


def test_upsert_matches_latest_versions(spark, split_export, odd_dir):
    target = _run_in_two_goes(spark, split_export, S.upsert_rows)
    got = S.current_orders_view(spark.read.parquet(target))
    raw = spark.read.parquet(os.path.join(odd_dir, "order_export.parquet"))
    seen = raw.groupBy("order_id").agg(F.count_distinct("exported_at").alias("versions_seen"))
    expected = (load_current_orders(spark, odd_dir)
                .select("order_id", "exported_at", "status", "net", "customer_key")
                .join(seen, "order_id"))
    assert_same_rows(got, expected.toPandas())


def test_month_rollup_matches_batch(spark, split_export, odd_dir):
    target = _run_in_two_goes(spark, split_export, S.month_deltas)
    got = S.rollup_view(spark.read.parquet(target), "month", ["net_revenue", "n_orders"], "n_orders")
    assert_same_rows(got, rollups.revenue_by_month(spark, odd_dir).toPandas(), abs_tol=1e-6)


def test_state_rollup_matches_batch(spark, split_export, odd_dir):
    target = _run_in_two_goes(spark, split_export, S.state_deltas)
    got = S.rollup_view(spark.read.parquet(target), "state", ["n_orders", "net_revenue"], "n_orders")
    assert_same_rows(got.select("state", "net_revenue", "n_orders"),
                     rollups.revenue_by_state(spark, odd_dir).toPandas(), abs_tol=1e-6)


def test_order_state_needs_no_python(spark, split_export):
    # One Python call per order takes longer than everything else together.
    changes = S.order_changes(S.read_order_stream(spark, split_export))
    assert "Pandas" not in changes._jdf.queryExecution().analyzed().toString()


def test_changes_of_an_order(spark, tmp_path):
    row = lambda hour, status: spark.sql(
        f"select 1L as order_id, timestamp_ntz'2024-01-01 {hour:02d}:00:00' as exported_at, '{status}' as status")
    batches = [[(5, "processing")], [(7, "completed"), (6, "failed")], [(3, "draft")], [(7, "completed")], [(9, "refunded")]]
    landing, got = str(tmp_path / "landing"), []
    for rows in batches:
        frame = row(*rows[0]) if len(rows) == 1 else row(*rows[0]).unionByName(row(*rows[1]))
        frame.coalesce(1).write.mode("append").parquet(landing)
        query = (S.order_changes(S.read_order_stream(spark, landing), ["status"]).writeStream.outputMode("update")
                 .foreachBatch(lambda df, n: got.append(sorted((r.sign, r.status, r.versions_seen) for r in df.collect())))
                 .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
    assert [batch for batch in got if batch] == [
        [(1, "processing", 1)], [(-1, "processing", 3), (1, "completed", 3)], [(0, "completed", 4)], [(0, "completed", 4)],
        [(-1, "completed", 5), (1, "refunded", 5)]]


def test_table_level_queries_run(spark, small_dir):
    assert S.order_export_stream_upsert(spark, small_dir).count() > 0
    assert S.stream_revenue_by_month(spark, small_dir).count() > 0
