"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from flightlab.session import build_session

TABLES = ["flights", "airports", "tz_polygons", "traindays", "flight_lines",
          "event_messages", "score_requests", "flight_archives"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("flightlab-tests", master="local[8]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="flightlab-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def normalise(value, digits=9):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def as_multiset(rows, digits=9):
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, digits=9):
    got = as_multiset(spark_rows(df), digits)
    want = as_multiset(duck_rows(con, sql), digits)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    assert got == want
