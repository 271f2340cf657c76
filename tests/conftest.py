"""Shared fixtures: one local Spark session and the test table folders.

The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
from decimal import Decimal
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["users", "user_events", "purchases", "exposures", "churn_flags", "whatif_rates"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("retentia-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retentia-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


def duck_connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck_connect(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(rows) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in r))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b, strict=True))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_rows_match(cols_a, rows_a, cols_e, rows_e, tol: float = 1e-9) -> None:
    assert list(cols_a) == list(cols_e), (list(cols_a), list(cols_e))
    assert len(rows_a) == len(rows_e), (len(rows_a), len(rows_e))
    ra, re_ = _rows(rows_a), _rows(rows_e)
    for x, y in zip(ra, re_, strict=True):
        assert all(_close(p, q, tol) for p, q in zip(x, y, strict=True)), (repr(x), repr(y))


def assert_matches_sql(df, root: str, sql: str, tol: float = 1e-9) -> None:
    """Compare a Spark result with a DuckDB query over the same raw tables."""
    cols_e, rows_e = duck(root, sql)
    rows_a = [tuple(r) for r in df.collect()]
    assert_rows_match(df.columns, rows_a, cols_e, rows_e, tol)
