"""Shared fixtures: one local Spark session, the table folders and a DuckDB helper."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from corvid.session import CHECKPOINT_CONF, build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark import SparkConf

    preset = SparkConf().get(CHECKPOINT_CONF, None)
    own = None if preset else str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[8]", shuffle_partitions=8, app_name="corvid-tests", checkpoints=own, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """A comparable form of one cell: tuples for arrays and structs, None for nulls."""
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None:
        return None
    if not isinstance(v, (str, bytes, float)) and pd.isna(v):
        return None
    return v


def _close(x, y, rel: float) -> bool:
    if isinstance(x, tuple) or isinstance(y, tuple):
        return isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> None:
    """Equal row sets matched on ``keys`` (all columns when empty); doubles within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(actual.columns)
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    a, b = rows_of(actual), rows_of(expected)
    if keys:
        assert len({tuple(r[i] for i in idx) for r in a}) == len(a), "duplicate keys in result"
    def order(r):
        return repr(tuple(r[i] for i in idx))

    for x, y in zip(sorted(a, key=order), sorted(b, key=order)):
        assert _close(x, y, rel), f"row differs:\n  got      {x}\n  expected {y}"
