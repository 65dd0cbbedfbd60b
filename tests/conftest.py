"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "leads", "lead_files", "raw_pages", "reviews", "review_staging", "enrich_batches",
    "model_replies", "label_staging", "language_samples", "company_replies",
]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("opinio-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="opinio-test-"))
    yield session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_bag(a, b):
    key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
