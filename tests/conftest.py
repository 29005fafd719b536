"""Shared fixtures: a local Spark session, the table folders and a DuckDB helper."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from cartwheel.session import build_session
from cartwheel.sources.tables import SHOP_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="cartwheel-ckpt-")
    session = build_session(
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints,
              "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con
