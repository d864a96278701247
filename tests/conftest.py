"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from flowsift.session import build_session

TABLES = ["flow_lines", "file_arrivals", "flow_archive", "watchlist_lines", "search_requests", "ingest_runs"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="flowsift-test-ckpt-")
    session = build_session(
        "local[8]",
        "flowsift-tests",
        extra={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql):
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark     {a}\n reference {b}"
