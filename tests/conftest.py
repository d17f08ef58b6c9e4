"""Shared fixtures: one local Spark session, the data folders and DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "quarry-tests", shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="quarry-tests-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each Parquet table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    """Collected Spark rows as sortable tuples."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same_bag(spark_df, duck_rows, columns=None):
    got = rows_of(spark_df if columns is None else spark_df.select(*columns))
    want = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    assert got == want
