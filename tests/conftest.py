"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparer."""

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["batting_card", "bowling_card", "standings", "card_files", "ball_by_ball"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="crease-test-ckpt-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("crease-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, places=6):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return round(v, places)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in records), key=repr)


def assert_same(df, sql: str, root: str, places: int = 6):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = rows_of([tuple(r) for r in df.collect()], places)
    con = duck(root)
    want = rows_of(con.execute(sql).fetchall(), places)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]


def card_frame(spark, schema, rows):
    """A card DataFrame from dicts; columns a dict leaves out are NULL."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
