"""Shared fixtures: one local Spark session, the test data folders and DuckDB views over them.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["online_lines", "offline_records", "scoring_records"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("couponlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.local.dir", f"{scratch}/local")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _plain(x):
    """Round doubles and express aware timestamps as naive UTC, so both engines' rows compare."""
    import datetime as dt

    if isinstance(x, float):
        return round(x, 9)
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return x


def rows_match(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """Assert two row lists are equal as multisets, doubles within a relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"

    def norm(r):
        return tuple(_plain(x) for x in r)

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    a = sorted((norm(r) for r in got), key=key)
    b = sorted((norm(r) for r in want), key=key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= rel * max(1.0, abs(u)), f"{x} vs {y}"
            else:
                assert u == v, f"{x} vs {y}"
