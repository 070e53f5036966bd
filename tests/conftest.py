from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["corpus_lines", "skip_patterns", "stop_lists", "works", "documents"]


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd.
    return os.environ["TEST_DATA_DIR"]


def corpus_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("termstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return corpus_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return corpus_dir("odd")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL over the corpus tables of a folder, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalize(rows: list[tuple], ndigits: int | None = 9) -> list[tuple]:
    """Order-insensitive form of a result: floats rounded, timestamps without zone."""

    def fix(v):
        if isinstance(v, float) and ndigits is not None:
            return round(v, ndigits)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(fix(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))
