"""Validate raw rows or uploaded files once, store valid rows typed, and quarantine the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billsentry.sources.cleaning import (
    filter_accepted,
    validate_raw_rows,
    filter_rejected,
)
from billsentry.sources.schemas import RecordSpec
from billsentry.sources.uploads import parse_and_validate_records
from billsentry.storage.tables import AppendTable, StoredTable


class IntakeTable(AppendTable):
    """Accepted and quarantined rows in ``<base_path>/<table>``, partitioned by ``verdict``.

    Both partitions are written in a single pass over the input and committed atomically.
    """

    def __init__(self, spark: SparkSession, base_path: str, kind: RecordSpec) -> None:
        super().__init__(spark, f"{base_path}/{kind.table}", split_by=["verdict"])

    def clean(self) -> DataFrame:
        """Return the accepted rows with typed columns."""
        return filter_accepted(self.read())

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their raw values and rejection ``reason``."""
        return filter_rejected(self.read())


def load_rows(
    raw: DataFrame, kind: RecordSpec, columns: Sequence[str], base_path: str
) -> IntakeTable:
    """Store ``columns`` of the valid rows and quarantine the rest, overwriting any prior load."""
    table = IntakeTable(raw.sparkSession, base_path, kind)
    table.replace(validate_raw_rows(raw, kind, columns))
    return table


def load_uploads(
    files: DataFrame, kind: RecordSpec, columns: Sequence[str], base_path: str
) -> IntakeTable:
    """Load records from uploaded files as in ``load_rows``, storing each with its ``file_id``."""
    table = IntakeTable(files.sparkSession, base_path, kind)
    table.replace(parse_and_validate_records(files, kind, columns))
    return table


def quarantine_table(
    spark: SparkSession, base_path: str, kind: RecordSpec
) -> StoredTable:
    """Return a standalone quarantine table for jobs that do not persist their valid rows."""
    return StoredTable(spark, f"{base_path}/{kind.table}_rejected")
