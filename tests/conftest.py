"""Shared fixtures: one local Spark session and DuckDB views over a data folder."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

TABLES = ["vital_readings", "reading_lines", "intake_records", "window_reports", "alert_log", "events", "ward_moves"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bedside-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("bedside-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.streaming.schemaInference", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(table: pa.Table) -> list[tuple]:
    return [tuple(_norm_value(v) for v in rec.values()) for rec in table.to_pylist()]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(actual: pa.Table, expected: pa.Table, rel: float = 1e-9):
    """Order-free comparison; floats equal within ``rel``, NaN equals NaN and differs from null."""
    assert actual.column_names == expected.column_names, (actual.column_names, expected.column_names)
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert x == y or (x is not None and y is not None and str(x) == str(y)), (ra, re_)


def spark_rows(df) -> pa.Table:
    return df.toArrow()
