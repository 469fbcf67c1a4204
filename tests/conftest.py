"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from ledgerloom.session import build_session, ensure_checkpoint_dir
from ledgerloom.sources.tables import ERP_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerloom-tests", master="local[*]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="ledgerloom-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(root: str):
    con = duckdb.connect()
    for name in (*ERP_TABLES, "contract_prices", "landed_records", "cash_receipts", "payable_vouchers"):
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4) if abs(v) < 1e9 else float(f"{v:.9e}")
    if hasattr(v, "as_tuple"):
        return round(float(v), 4)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-4)
    return a == b


def assert_same_rows(got, want):
    """Order-insensitive comparison with a float tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    key = lambda r: tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.2f}") for x in r)
    g = sorted(got, key=key)
    w = sorted(want, key=key)
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
