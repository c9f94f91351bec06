"""Current-state invoice table, updated incrementally from correction feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billsentry.operators.corrections import (
    VERSION_COLUMNS,
    get_latest_corrections,
    get_latest_invoice_versions,
    get_effective_changes,
    get_active_invoices,
    get_rejected_corrections,
)
from billsentry.session import run_concurrently
from billsentry.storage.tables import AppendTable, KeyedTable, IdempotencyKey


class InvoiceTable:
    """The latest version of each invoice in ``<base_path>/invoices``, plus rejected corrections.

    Feeds may overlap, be replayed or arrive out of order: a correction only takes effect if it is
    newer than the stored version. A merge writes only the changed versions.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.versions = KeyedTable(spark, f"{base_path}/invoices", ["invoice_id"])
        self.rejected = AppendTable(spark, f"{base_path}/invoice_corrections_rejected")

    def start_from(self, invoices: DataFrame) -> None:
        """Initialize the table with the latest row per invoice ID. No-op if already initialized."""
        self.versions.replace(
            get_latest_invoice_versions(invoices), IdempotencyKey("start")
        )

    def take_in(self, invoices: DataFrame) -> None:
        """Initialize like ``start_from``, then upsert new or revised invoices on later calls.

        Invoices that have already been corrected are not overwritten.
        """
        idempotency_key = IdempotencyKey.of("start", invoices)
        if self.versions.includes(idempotency_key):
            return
        incoming = get_latest_invoice_versions(invoices)
        if self.versions.includes(IdempotencyKey("start")):
            existing = self.versions.read()
            corrected = existing.filter(col("correction_id").isNotNull())
            incoming = incoming.subtract(existing).join(
                corrected, "invoice_id", "left_anti"
            )
        self.versions.upsert(incoming, idempotency_key)

    def merge(self, corrections: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Apply a feed's inserts, updates and voids, and quarantine any new invalid rows."""
        if self.versions.includes(idempotency_key) and self.rejected.includes(
            idempotency_key
        ):
            return
        changes = self.changes_from(corrections)
        if self.rejected.latest().version:
            rejected_ids = self.rejected.read().select("correction_id")
            corrections = corrections.join(rejected_ids, "correction_id", "left_anti")
        self.apply(corrections, changes, idempotency_key)

    def changes_from(self, corrections: DataFrame) -> DataFrame:
        """Return the versions a feed would upsert, each with its prior version in ``replaced``."""
        latest_corrections = get_latest_corrections(corrections)
        return get_effective_changes(
            self.versions.lookup(latest_corrections), latest_corrections
        )

    def apply(
        self,
        corrections: DataFrame,
        changes: DataFrame,
        idempotency_key: IdempotencyKey,
    ) -> None:
        """Run the write phase of ``merge``, for callers that also need the computed changes."""
        run_concurrently(
            self.spark,
            lambda: self.rejected.append(
                get_rejected_corrections(corrections), idempotency_key
            ),
            lambda: self.versions.upsert(
                changes.select(*VERSION_COLUMNS), idempotency_key
            ),
        )

    def read(self) -> DataFrame:
        """Return the active invoices, each with the ``correction_id`` of its current version."""
        return get_active_invoices(self.versions.read())
