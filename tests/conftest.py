"""Shared fixtures: one local Spark session, test-data folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = [
    "interactions",
    "interaction_changes",
    "agents",
    "agent_changes",
    "contact_centers",
    "contact_center_changes",
    "service_categories",
    "service_category_changes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmend-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starmend-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp(), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm_value(x) for x in v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("v", v)


def spark_rows(df) -> Counter:
    """Rows of a Spark DataFrame as a multiset; timestamps as UTC epoch seconds."""
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # PySpark returns naive local time of this process.
                v = v.astimezone(dt.timezone.utc)
            vals.append(_norm_value(v))
        out.append(tuple(vals))
    return Counter(out)


def duck_rows(con, sql: str) -> Counter:
    """Rows of a DuckDB query as a multiset; naive timestamps are UTC."""
    return Counter(tuple(_norm_value(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, name: str = "") -> None:
    if actual != expected:
        missing = list((expected - actual).elements())[:5]
        extra = list((actual - expected).elements())[:5]
        raise AssertionError(
            f"{name}: {sum(actual.values())} rows vs {sum(expected.values())} expected\n"
            f"missing: {missing}\nextra: {extra}"
        )
