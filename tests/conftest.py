"""Shared fixtures: one local Spark session with its own warehouse (and checkpoint folder when none is configured)."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


def source(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


REPO_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the library from PYTHONPATH, inherited from this process.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO_ROOT, os.environ.get("PYTHONPATH", "")] if p)
    scratch = tempfile.mkdtemp(prefix="tabsmith-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabsmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's checkpoint folder when one is configured; otherwise a scratch one.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(scale: str = "sf0.01"):
    """A DuckDB connection with the raw tables of one scale registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = source(scale)
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, con, ordered: bool = False) -> None:
    """The Spark result equals the expected-result SQL, as a bag (or sequence) of rows."""
    got = rows_of(spark_df)
    cur = con.execute(sql)
    want = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    names = [d[0] for d in cur.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    for i, name in enumerate(names):
        kinds_got = {type(r[i]).__name__ for r in got if r[i] is not None}
        kinds_want = {type(r[i]).__name__ for r in want if r[i] is not None}
        assert kinds_got == kinds_want or not kinds_got or not kinds_want, (name, kinds_got, kinds_want)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert got == want
