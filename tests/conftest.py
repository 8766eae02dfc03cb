"""Shared fixtures: one local Spark session, the test data folders and a
DuckDB connection with the source tables registered as views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from parcelcap.schemas import SOURCE_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    folder = tempfile.mkdtemp(prefix="parcelcap-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("parcelcap-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(folder, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def source_dir(scale: str) -> str:
    path = os.path.join(data_root(), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no test data at {path}")
    return path


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def _text(v) -> str:
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "null"
    if isinstance(v, float):
        # Nullable integer columns arrive as floats from pandas.
        return str(int(v)) if v.is_integer() and abs(v) < 2**53 else f"{v:.6f}"
    if isinstance(v, pd.Timestamp):
        return str(v)
    if isinstance(v, dt.datetime):
        return str(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return f"{v.isoformat()} 00:00:00"
    if hasattr(v, "tolist"):
        return str(v.tolist())
    return str(v)


def normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Rows as comparable text, order-independent; doubles rounded, dates
    and timestamps written alike."""
    out = df[columns].copy()
    for c in columns:
        out[c] = out[c].astype(object).map(_text)
    return out.sort_values(columns).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = normalise(got, cols), normalise(expected, cols)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differing rows:\n{diff.head(20).to_string()}")
