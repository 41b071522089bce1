"""Shared fixtures: one local Spark session, table folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from tapeline.schemas import TABLES
from tapeline.session import build_session


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="tapeline-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_root("sf0.01")


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple, np.ndarray)):
        seq = v.tolist() if isinstance(v, np.ndarray) else v
        return tuple(_norm_value(x) for x in seq)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm_value(x) for x in rec) for rec in records), key=repr)


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, root: str, sql: str):
    """The Spark result and the DuckDB query hold the same multiset of rows."""
    got = [tuple(r) for r in df.collect()]
    cols, want = duck(root, sql)
    assert list(df.columns) == cols
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
