"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from opsledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "opsledger-tests", shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        session.conf.set("spark.opsledger.workspace", tempfile.mkdtemp(prefix="opsledger-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def duck(sql: str, folder: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB over every table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if type(value).__name__ == "date":
        return value
    return value


def rows_of(frame, columns):
    """Rows of a Spark or pandas frame as sorted, normalised tuples."""
    if hasattr(frame, "toPandas"):
        data = [tuple(_norm(r[c]) for c in columns) for r in frame.collect()]
    else:
        data = [tuple(_norm(None if pd.isna(v) else v) if not isinstance(v, (list, tuple)) else v
                      for v in row) for row in frame[columns].itertuples(index=False)]
    data = [tuple(_dateish(v) for v in row) for row in data]
    return sorted(data, key=lambda r: tuple((v is None, str(v)) for v in r))


def _dateish(v):
    # DuckDB hands dates to pandas as midnight timestamps; compare both that way.
    import datetime as dt
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def assert_same_rows(spark_frame, expected, columns=None):
    columns = columns or list(spark_frame.columns)
    got = rows_of(spark_frame, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
