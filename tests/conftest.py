"""Shared fixtures: one local session for the whole run and the test-table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from lohcohort.session import DEFAULT_CONF
from lohcohort.sources.tables import TABLE_NAMES


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = SparkSession.builder.master("local[4]").appName("lohcohort-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.config("spark.sql.shuffle.partitions", "4").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lohcohort-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
