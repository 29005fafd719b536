"""Catalog, preview, sample and tagged union over the small tables."""

from __future__ import annotations

import json

from cartwheel.sources import catalog
from cartwheel.sources.tables import SHOP_TABLES
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def test_catalog_counts_and_columns(spark, small_dir):
    got = {r["dataset"]: r for r in catalog.dataset_catalog(spark, small_dir).collect()}
    con = duck_for(small_dir)
    assert sorted(got) == sorted(SHOP_TABLES)
    for name in SHOP_TABLES:
        n = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        cols = [r[0] for r in con.execute(f"DESCRIBE {name}").fetchall()]
        assert got[name]["n_rows"] == n
        assert list(got[name]["column_names"]) == cols
        assert got[name]["error"] is None
        assert len(got[name]["column_types"]) == len(cols)


def test_catalog_reports_unreadable_dataset(spark, small_dir):
    rows = catalog.dataset_catalog_for(spark, small_dir, ("no_such_table",)).collect()
    assert rows[0]["n_rows"] == -1 and rows[0]["error"] and list(rows[0]["column_names"]) == []


def test_preview_matches_reference_sql(spark, small_dir):
    expected = duck_for(small_dir).execute(catalog.DATASET_PREVIEW_SQL).df()
    assert_same_rows(catalog.dataset_preview(spark, small_dir), expected)


def test_sample_rows_round_trip(spark, small_dir):
    got = catalog.dataset_sample(spark, small_dir).collect()
    con = duck_for(small_dir)
    by_source = {}
    for r in got:
        by_source.setdefault(r["source"], []).append(r)
    assert sorted(by_source) == sorted(SHOP_TABLES)
    for name, rows in by_source.items():
        first = con.execute(f"SELECT * FROM {name} LIMIT 12").df()
        rows.sort(key=lambda r: r["row_no"])
        assert [r["row_no"] for r in rows] == list(range(1, len(first) + 1))
        for r, (_, exp) in zip(rows, first.iterrows()):
            parsed = json.loads(r["row_json"])
            assert list(parsed) == list(first.columns)
            for c in first.columns:
                v = exp[c]
                if isinstance(v, str):
                    assert parsed[c] == v


def test_tagged_union_keeps_every_row(spark, small_dir):
    union = catalog.tagged_union_all(spark, small_dir)
    con = duck_for(small_dir)
    counts = {r["_source"]: r["count"] for r in union.groupBy("_source").count().collect()}
    for name in SHOP_TABLES:
        assert counts[name] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
    assert union.columns[0] == "_source"
