"""Shared fixtures: one local Spark session, the data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from tidemark.session import SESSION_DEFAULTS

TABLES = ("opr_customers", "opr_products", "opr_sales", "dwh_dim_customers",
          "dwh_dim_products", "dwh_fact_sales", "high_water_mark", "task_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("tidemark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidemark-tests-"))
               .config("spark.driver.memory", "8g"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_folder("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return float(round(value, 6))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (date, datetime)):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    if a != e:
        extra = [r for r in a if r not in e][:5]
        missing = [r for r in e if r not in a][:5]
        raise AssertionError(f"{context}: {len(a)} rows vs {len(e)} expected; "
                             f"unexpected {extra}; missing {missing}")
