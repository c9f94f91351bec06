"""Queries that write and incrementally update tables. Each returns its table's final state.

Rerunning a query with the same ``output_dir`` resumes where the previous run stopped and ingests
any new rows. If the input is unchanged, nothing is written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsentry.jobs.alert_history import AlertHistory
from billsentry.jobs.alert_tables import (
    backfill_alerts,
    monthly_alerts_table,
    publish_alerts,
    store_alerts,
)
from billsentry.jobs.invoice_history import update_history
from billsentry.jobs.invoice_table import InvoiceTable
from billsentry.jobs.spend_table import apply_yearly_deliveries, vendor_month_table
from billsentry.operators.alerts import compute_all_findings, filter_received_before
from billsentry.plans.alerts import alert_findings
from billsentry.sources.tables import read_invoices, read_lines, read_table
from billsentry.storage.scratch import new_scratch_path
from billsentry.storage.tables import IdempotencyKey, StoredTable


def alerts_table_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all alerts with sequential IDs to a table partitioned by month."""
    table = monthly_alerts_table(
        spark, output_dir or new_scratch_path(spark, "published-alerts")
    )
    publish_alerts(table, alert_findings(spark, data_dir))
    return table.read()


def alerts_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_on: date = date(2024, 7, 1),
) -> DataFrame:
    """Write alerts for rows received before ``first_run_on``, then merge in alerts for all rows."""
    table = AlertHistory(spark, output_dir or new_scratch_path(spark, "merged-alerts"))
    if table.is_empty():
        table.merge(
            _compute_findings_received_before(spark, data_dir, first_run_on),
            f"before-{first_run_on}",
        )
    table.merge(alert_findings(spark, data_dir), "all-rows")
    return table.read()


def alerts_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_on: date = date(2024, 1, 1),
    first_month: date = date(2023, 7, 1),
    last_month: date = date(2023, 12, 1),
) -> DataFrame:
    """Write alerts for rows received before ``first_run_on``, then backfill a month range.

    The backfill uses all rows, including late arrivals.
    """
    table = monthly_alerts_table(
        spark, output_dir or new_scratch_path(spark, "backfilled-alerts")
    )
    store_alerts(
        table,
        _compute_findings_received_before(spark, data_dir, first_run_on),
        f"before-{first_run_on}",
    )
    backfill_alerts(table, alert_findings(spark, data_dir), first_month, last_month)
    return table.read()


def invoice_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per invoice ID and merge in the corrections."""
    table = InvoiceTable(
        spark, output_dir or new_scratch_path(spark, "current-invoices")
    )
    corrections = read_table(spark, data_dir, "invoice_corrections")
    table.take_in(read_invoices(spark, data_dir))
    table.merge(corrections, IdempotencyKey.of("corrections", corrections))
    return table.read()


def invoice_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each invoice with its validity interval (SCD Type 2)."""
    table = StoredTable(spark, output_dir or new_scratch_path(spark, "invoice-history"))
    corrections = read_table(spark, data_dir, "invoice_corrections")
    update_history(table, read_invoices(spark, data_dir), corrections)
    return table.read()


def monthly_spend_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the vendor-month table incrementally, with one batch per arrival year."""
    table = vendor_month_table(
        spark, output_dir or new_scratch_path(spark, "monthly-spend")
    )
    apply_yearly_deliveries(table, read_invoices(spark, data_dir))
    return table.read().drop("shares")


def _compute_findings_received_before(
    spark: SparkSession, data_dir: str, day: date
) -> DataFrame:
    invoices = read_invoices(spark, data_dir)
    lines = read_lines(spark, data_dir)
    return compute_all_findings(
        filter_received_before(invoices, day), filter_received_before(lines, day)
    )
