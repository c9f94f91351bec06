"""Incrementally update monthly vendor spend from a stream of invoice corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from billsentry.functions.money import sum_amounts
from billsentry.functions.periods import month_start
from billsentry.jobs.invoice_table import InvoiceTable
from billsentry.operators.corrections import get_active_invoices
from billsentry.sources.schemas import VENDOR, VENDOR_MONTH_KEY
from billsentry.storage.scratch import cached
from billsentry.storage.tables import KeyedTable, IdempotencyKey
from billsentry.streaming.running import StreamJob, for_each_batch


def follow_corrections(
    invoices: DataFrame,
    corrections: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Initialize monthly spend from ``invoices`` and update it from the ``corrections`` stream.

    Each change subtracts the previous invoice version from its month and adds the new version to
    its own, so no month is fully recomputed. Spend is committed before the invoices, so a batch
    retried after a failure between the two commits still finds the versions it replaces.
    """
    invoice_table = InvoiceTable(invoices.sparkSession, folder)
    spend_table = KeyedTable(
        invoices.sparkSession, f"{folder}/monthly_spend", VENDOR_MONTH_KEY
    )
    invoice_table.start_from(invoices)
    spend_table.replace(
        _aggregate_deltas(_build_spend_deltas(invoice_table.read(), sign=1)),
        IdempotencyKey("start"),
    )

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(invoice_table.changes_from(batch_df)) as changes:
            reversals = _build_spend_deltas(
                get_active_invoices(changes.select("replaced.*")), sign=-1
            )
            deltas = reversals.union(
                _build_spend_deltas(get_active_invoices(changes), sign=1)
            )
            affected_keys = deltas.select(*VENDOR_MONTH_KEY).distinct()
            totals = _aggregate_deltas(
                deltas.unionByName(spend_table.lookup(affected_keys))
            )
            spend_table.upsert(
                totals.filter(col("invoice_count") > 0),
                idempotency_key,
                clear=affected_keys,
            )
            invoice_table.apply(batch_df, changes, idempotency_key)

    query = for_each_batch(corrections, process_batch, folder, "corrections", interval)
    return StreamJob([query], spend_table.read)


def _build_spend_deltas(invoices: DataFrame, sign: int) -> DataFrame:
    return invoices.select(
        VENDOR,
        month_start("invoice_date").alias("invoice_month"),
        lit(sign).alias("invoice_count"),
        (sign * col("total_amount")).alias("spend"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*VENDOR_MONTH_KEY).agg(
        F.sum("invoice_count").alias("invoice_count"),
        sum_amounts("spend").alias("spend"),
    )
