import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="cfspark-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cfspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return tables_dir("sf0.01")


def duck(sql: str, folder: str):
    """Run SQL in DuckDB over views named after the parquet tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "timestamp") and not isinstance(v, (int, float)):
        return round(v.timestamp())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "__int__") and not isinstance(v, (bool, str, bytes)):
        try:
            return int(v) if int(v) == v else float(v)
        except (TypeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(spark_rows, expected_rows, rel=1e-9, abs_tol=1e-9):
    """Compare two multisets of rows, floats within tolerance."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, e)
            else:
                assert a == b, (g, e)


def compare_with_sql(spark_df, sql: str, folder: str, rel=1e-9, nonempty=True):
    cols, expected = duck(sql, folder)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if nonempty:
        assert expected, "the oracle returned no rows"
    assert_same_rows(got, expected, rel=rel)
    return got
