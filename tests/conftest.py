"""Shared fixtures for the test suite: a Spark session and input tables with edge cases."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from studyloom.session import build_session
from tests.dirty_tables import generate_dirty_tables
from tests.support import LOW_LIMITS_CONF, read_tables, session_settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local Spark session that retries a failed task once, to mimic a cluster."""
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", config)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample dataset plus generated dirty data, and return the directory."""
    sample_tables = read_tables(data_root / "sf0.001")
    dirty_tables = generate_dirty_tables(seed=1)
    tables = {name: rows + dirty_tables[name] for name, rows in sample_tables.items()}
    tables["attribute_dictionary"] = sample_tables["attribute_dictionary"]
    return write_tables(tmp_path_factory.mktemp("mixed"), tables)


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Apply `LOW_LIMITS_CONF` for the duration of a test."""
    with session_settings(spark, LOW_LIMITS_CONF):
        yield
