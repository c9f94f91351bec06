"""Shared test fixtures for the Spark session and data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from billsentry.operators import skew
from billsentry.session import build_session
from billsentry.sources.schemas import TABLE_SCHEMAS
from tests.awkward import awkward_tables
from tests.made_up import write_tables
from tests.support import session_settings

# Favor throughput over short GC pauses, and use transparent huge pages where supported.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        # rows_moved reads metrics from completed stages, which Spark evicts at this limit.
        "spark.ui.retainedStages": "100000",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", "local[4]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables from ``tests.awkward``, three files each, and return the directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables(), files=3)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write every table with no rows and return the directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: lower the hot-key threshold and disable auto-broadcast and coalescing."""
    settings = {
        skew.ROWS_PER_TASK_KEY: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
