"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection with the same tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="riverbed-test-")
    session = (SparkSession.builder.master("local[4]").appName("riverbed-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", checkpoint)
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="riverbed-wh-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    d = scale_dir()
    for f in sorted(os.listdir(d)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{d}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                      for x in t))


def assert_same_rows(spark_df, duck_rel, rel_tol: float = 1e-9):
    """Order-insensitive equality of a Spark result and a DuckDB result."""
    columns = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    names = duck_rel.columns
    assert [c.lower() for c in names] == [c.lower() for c in columns], (names, columns)
    want = [dict(zip(columns, row)) for row in duck_rel.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    a, b = rows_of(got, columns), rows_of(want, columns)
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, (float, int)):
                assert math.isclose(u, w, rel_tol=rel_tol, abs_tol=1e-6), (x, y)
            else:
                assert u == w, (x, y)
