import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hotcube-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("hotcube-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="hotcube-run-")


def trip_rows(spark, rows):
    """Raw trip rows (time, longitude, latitude as text) built by a test."""
    return spark.createDataFrame(rows, "tpep_pickup_datetime string, pickup_longitude string, pickup_latitude string")


def duck(data_dir):
    import duckdb

    con = duckdb.connect()
    for name in ("trips", "zones", "study_areas", "query_windows", "wide_windows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def plain(v, digits=9):
    """A comparable form of a value from Spark or DuckDB: rows, dicts and lists become tuples."""
    from pyspark.sql import Row

    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, Row):
        return tuple(plain(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x, digits) for x in v)
    return v


def normalized(rows, digits=9):
    out = [plain(tuple(r), digits) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
