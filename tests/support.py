"""Helpers for comparing Spark results with independently computed expected rows."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from billsentry.storage.folders import Folder

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows, comparing floats last because they are subject to rounding error."""

    def sort_key(row: tuple) -> list:
        cells = sorted(enumerate(row), key=lambda cell: isinstance(cell[1], float))
        return [(index, value is not None, value) for index, value in cells]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-12
) -> None:
    """Assert that the rows are equal as multisets, with a relative ``tolerance`` for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or _rows_match(
            got, wanted, tolerance
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match the DuckDB query. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(sql_type).lower() for sql_type in expected.types]
        expected_dtypes = list(
            zip(expected.columns, (_SPARK_TYPES.get(name, name) for name in types))
        )
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert_same_rows(df.collect(), expected_rows)
    return len(expected_rows)


def get_explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Count the file rows ``read`` and ``written`` by the block's jobs; populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = {}
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = list(map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids))
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["written"] = sum(stage.outputRecords() for stage in stages)


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Simulate a job crash after rows are written for ``table`` but before they are committed.

    The first ``after`` commits to that table succeed.
    """
    original_move, commit_attempts = Folder.move, []

    def move_or_fail(folder: Folder, name: str, new_name: str) -> None:
        if Path(folder.path).name == table:
            commit_attempts.append(name)
            if len(commit_attempts) > after:
                raise Stopped(table)
        original_move(folder, name, new_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(Folder, "move", move_or_fail)
        yield
    assert "Stopped" in exc_info.exconly()


def _rows_match(actual: tuple, expected: tuple, tolerance: float) -> bool:
    return len(actual) == len(expected) and all(
        math.isclose(a, b, rel_tol=tolerance) if type(a) is type(b) is float else a == b
        for a, b in zip(actual, expected)
    )
