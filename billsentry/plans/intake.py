"""Queries that ingest raw records and uploaded files and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from billsentry.jobs.alert_files import read_alerts_csv, run_uploads_job
from billsentry.jobs.loading import load_rows, load_uploads, quarantine_table
from billsentry.reports import quality, spellings
from billsentry.session import run_concurrently
from billsentry.sources import cleaning
from billsentry.sources.schemas import (
    INVOICE,
    INVOICE_COLUMNS,
    LINE,
    LINE_COLUMNS,
    RecordSpec,
)
from billsentry.sources.tables import read_invoices, read_lines, read_table
from billsentry.storage.scratch import new_scratch_path


def invoices_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid invoices into a typed table and return it, quarantining invalid rows."""
    raw_df = read_table(spark, data_dir, INVOICE.table)
    output_path = output_dir or new_scratch_path(spark, "invoices")
    return load_rows(
        raw_df, INVOICE, [*INVOICE_COLUMNS, "received_at"], output_path
    ).clean()


def invoice_lines_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid line items into a typed table and return it, quarantining invalid rows."""
    raw_df = read_table(spark, data_dir, LINE.table)
    output_path = output_dir or new_scratch_path(spark, "lines")
    return load_rows(raw_df, LINE, [*LINE_COLUMNS, "received_at"], output_path).clean()


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invoices and lines that fail validation and return them with the reason."""
    output_path = output_dir or new_scratch_path(spark, "rejected")
    output_columns = ("raw.invoice_id", "raw.received_at", "reason", "bad_columns")

    def quarantine_rows(spec: RecordSpec) -> DataFrame:
        quarantine = quarantine_table(spark, output_path, spec)
        quarantine.replace(
            cleaning.get_rejected_rows(read_table(spark, data_dir, spec.table), spec)
        )
        return quarantine.read().select(
            lit(spec.table).alias("source_table"), *output_columns
        )

    invoices, lines = run_concurrently(
        spark, lambda: quarantine_rows(INVOICE), lambda: quarantine_rows(LINE)
    )
    return invoices.union(lines)


def invoice_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded invoice files into one typed table, quarantining bad records."""
    files = read_table(spark, data_dir, "invoice_files")
    output_path = output_dir or new_scratch_path(spark, "invoice-uploads")
    return load_uploads(files, INVOICE, INVOICE_COLUMNS, output_path).clean()


def line_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded line-item files into one typed table, quarantining bad records."""
    files = read_table(spark, data_dir, "line_files")
    output_path = output_dir or new_scratch_path(spark, "line-uploads")
    return load_uploads(files, LINE, [*LINE.needed, "description"], output_path).clean()


def alerts_from_uploaded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all rules over the uploaded files, write the alerts as CSV, and read them back."""
    output_csv = output_dir or new_scratch_path(spark, "upload-alerts")
    invoice_files = read_table(spark, data_dir, "invoice_files")
    run_uploads_job(
        invoice_files, read_table(spark, data_dir, "line_files"), output_csv
    )
    return read_alerts_csv(spark, output_csv)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and invalid values per string column, and rows missing only that column."""
    raw_invoices, raw_lines = _read_raw_tables(spark, data_dir)
    invoice_profile = quality.profile_columns(raw_invoices, INVOICE)
    return invoice_profile.union(quality.profile_columns(raw_lines, LINE))


def repeated_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice IDs, which inflate spend and multiply accrual alerts."""
    return quality.find_duplicate_invoice_ids(read_invoices(spark, data_dir))


def invoice_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan lines, invoices without lines, and totals that do or do not agree."""
    return quality.reconcile_invoice_totals(*_read_raw_tables(spark, data_dir))


def null_drop_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts caused or suppressed by dropping rows missing a value that no rule reads."""
    return quality.compute_null_drop_impact(*_read_raw_tables(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoices received after month end, showing how long a month's alerts can change."""
    return quality.summarize_late_arrivals(read_invoices(spark, data_dir))


def vendor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor IDs that differ from a more frequent ID only in case or whitespace."""
    return spellings.find_id_variants(read_invoices(spark, data_dir))


def id_variant_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts caused or suppressed by ID variants splitting a vendor's history."""
    return spellings.compute_id_variant_impact(
        read_invoices(spark, data_dir), read_lines(spark, data_dir)
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, INVOICE.table), read_table(
        spark, data_dir, LINE.table
    )
