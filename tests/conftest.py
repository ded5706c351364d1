"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparison helper."""

from __future__ import annotations

import collections
import decimal
import glob
import os
import tempfile

import duckdb
import pytest

from teachload.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="teachload-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def normalise(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v, "f")
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(normalise(x) for x in r) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    for p in glob.glob(f"{tables_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, collections.Counter(tuple(normalise(x) for x in r) for r in res.fetchall())


def assert_same_rows(df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
