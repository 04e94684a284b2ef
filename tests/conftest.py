"""Shared fixtures.

``TEST_DATA_DIR`` points to the root directory of the test datasets. Job tests use ``sf0.01`` unless ``TEST_TABLES``
selects another dataset.
"""

import os
from pathlib import Path

import duckdb
import pytest

from tablemill.session import build_session
from tablemill.sources.files import create_local_dataframe
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    # Disable implicit cross joins so that a missing join condition in any job fails its test.
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01"))
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return a function that runs DuckDB SQL on the tables in ``data_dir`` and returns an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return lambda sql: connection.sql(sql).to_arrow_table()


@pytest.fixture
def frame(spark):
    """Return a function that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def tables(frame, tmp_path):
    """Return a function that writes ``name=(schema, rows)`` tables as Parquet and returns their data directory."""

    def write_tables(**table_specs):
        for name, (schema, rows) in table_specs.items():
            frame(schema, rows).coalesce(2).write.parquet(
                str(tmp_path / "data" / f"{name}.parquet"), "overwrite"
            )
        return str(tmp_path / "data")

    return write_tables


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths on small inputs: multiple shuffle partitions and almost no broadcast joins."""
    monkeypatch.setattr("tablemill.operators.joins.BROADCAST_BYTES", 200)
    monkeypatch.setattr("tablemill.operators.joins.LARGE_TABLE_ROWS", 0)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield
