"""Shared fixtures: one local Spark session, the test tables and a DuckDB reference."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from flocklens.sources.tables import SIGHTINGS_SCHEMA

TABLES = ("sightings", "manifest", "fetch_attempts", "lookup_points", "drill_requests",
          "regions", "region_codes", "counties", "map_zones")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").appName("flocklens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each table of ``tables_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v) -> str:
    """Text form of a cell that is equal across engines for dates and times."""
    import datetime as _dt
    import math as _math

    import pandas as _pd

    if v is None or v is _pd.NaT or (isinstance(v, float) and _math.isnan(v)):
        return "None"
    if isinstance(v, _pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == _dt.time(0) else v.isoformat()
    return str(v)


def _sort_key(v) -> str:
    """Sort key equal across engines: numbers by value, dates and text by _norm."""
    import numbers

    if isinstance(v, numbers.Number) and not isinstance(v, bool):
        f = float(v)
        return "None" if f != f else f"{f:.6f}"
    return _norm(v)


def frames_equal(spark_df, expected_pdf, tol: float = 1e-9) -> None:
    """Order-insensitive equality of a Spark result and a pandas frame."""
    import numpy as np

    got = spark_df.toPandas()
    assert list(got.columns) == list(expected_pdf.columns)
    assert len(got) == len(expected_pdf), (len(got), len(expected_pdf))
    cols = list(got.columns)

    def ordered(df):
        k = df.copy()
        for c in cols:
            k[c] = k[c].map(_sort_key)
        return df.loc[k.sort_values(cols, na_position="first").index].reset_index(drop=True)

    a, b = ordered(got), ordered(expected_pdf)
    for c in cols:
        if a[c].dtype.kind == "f" or b[c].dtype.kind == "f":
            assert np.allclose(a[c].astype(float), b[c].astype(float), rtol=tol, atol=tol,
                               equal_nan=True), c
        else:
            assert (a[c].map(_norm).values == b[c].map(_norm).values).all(), c


# Golden sightings: eight hand-made reports covering the count, coordinate,
# name and date edge cases.  All values are made up for the tests.
def _row(obs_id, name, count, state, code, lng, lat, date, month=None):
    d = dt.date.fromisoformat(date) if date else None
    return (obs_id, name, "Avis test", None, None, count, "United States", state, code,
            "Test County", "Test Site", lng, lat, d, None,
            month if month is not None else (d.month if d else 1),
            dt.datetime(2024, 12, 31, 12, 0, 0))


GOLDEN = [
    _row(1, "American Robin", "4", "New York", "US-NY", -73.97, 40.78, "2024-05-15"),
    _row(2, "American Robin", "X", "New York", "US-NY", -73.92, 40.71, "2023-05-15"),
    _row(3, "American Robin", "0", "New York", "US-NY", -73.95, 40.75, "2024-05-31"),
    _row(4, "Cooper's Hawk", None, "New York", "US-NY", -73.96, 40.76, "2024-06-01"),
    _row(5, "Cooper's Hawk", "2", "California", "US-CA", None, 34.05, "2024-02-29"),
    _row(6, "Red-tailed Hawk", "many", "California", "US-CA", -118.24, 0.0, None, month=3),
    _row(7, None, "7", "California", "US-CA", -118.24, 34.05, "2024-12-31"),
    _row(8, "", "3", None, "US-CA", -118.26, 34.07, "2024-01-01"),
]


@pytest.fixture(scope="session")
def golden(spark):
    return spark.createDataFrame(GOLDEN, SIGHTINGS_SCHEMA)
