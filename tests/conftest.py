"""Shared fixtures: a local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["abstract_rows", "raw_records", "predictions", "pipeline_runs", "run_updates",
          "training_epochs", "classify_requests", "stop_words", "saved_vocabulary", "saved_weights"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpusflow-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("corpusflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", scratch + "/checkpoints")
               .config("spark.sql.warehouse.dir", scratch + "/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def rows_of_spark(df, places=6):
    return [tuple(_norm(x, places) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, places=6):
    return [tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, places=6):
    """Same multiset of rows (floats rounded to ``places``), columns in order."""
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    assert len(got_s) == len(want_s), f"row count {len(got_s)} != {len(want_s)}"
    diffs = [(g, w) for g, w in zip(got_s, want_s) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
