"""Shared fixtures: one local Spark session, the data folders and a DuckDB comparison."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("text_lines", "people", "person_lines", "kv_records", "kv_lookup",
          "labeled_texts", "svm_points", "passengers", "ad_features",
          "events", "lineitem", "orders", "customer", "nation", "region")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(tuple(value), digits)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def plan_text(df) -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def rows_of(df, digits=9):
    return sorted((_norm(tuple(r), digits) for r in df.collect()), key=repr)


def duck_rows(sql: str, data_dir: str, digits=9):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql).fetchall()
    return sorted((_norm(tuple(r), digits) for r in result), key=repr)


def assert_matches_sql(df, sql: str, data_dir: str, digits=9):
    got = rows_of(df, digits)
    want = duck_rows(sql, data_dir, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
