"""Streaming jobs run over all currently available source files. Each returns its output table.

Rerunning a job with the same ``output_dir`` processes only the files added since the last run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billsentry.sources.tables import read_invoices, stream_table
from billsentry.storage.scratch import new_scratch_path
from billsentry.streaming import accruals, corrections, intake, month_end, vendor_alerts
from billsentry.streaming.running import StreamJob


def stream_file_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate uploads as they arrive and return one audit row per file."""
    tables = ("invoice_files", "line_files")
    return _run_stream_to_completion(
        spark, data_dir, output_dir, intake.take_in_uploads, *tables
    )


def stream_invoice_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a clean, typed invoice table, deduplicating redelivered invoices."""
    return _run_stream_to_completion(
        spark, data_dir, output_dir, intake.deduplicate_invoices, "invoices"
    )


def stream_intake_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count received and rejected invoices and lines over sliding seven-day windows."""
    tables = ("invoices", "invoice_lines")
    return _run_stream_to_completion(
        spark, data_dir, output_dir, intake.monitor_intake, *tables
    )


def stream_vendor_not_seen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available invoices and return the active vendor-not-seen alerts."""
    return _run_stream_to_completion(
        spark, data_dir, output_dir, vendor_alerts.watch_silent_vendors, "invoices"
    )


def stream_accrual_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available invoices and lines and return the distinct active accrual alerts."""
    tables = ("invoices", "invoice_lines")
    return _run_stream_to_completion(
        spark, data_dir, output_dir, accruals.watch_accruals, *tables
    )


def stream_large_month_increase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available invoices and return the active large-increase alerts."""
    return _run_stream_to_completion(
        spark, data_dir, output_dir, vendor_alerts.watch_large_increases, "invoices"
    )


def stream_missing_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available invoices and return the active missing-month and missing-quarter alerts."""
    return _run_stream_to_completion(
        spark, data_dir, output_dir, vendor_alerts.watch_missing_invoices, "invoices"
    )


def stream_month_end_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Issue a permanent notice for each regular vendor with no invoice received by month end."""
    return _run_stream_to_completion(
        spark, data_dir, output_dir, month_end.issue_month_end_notices, "invoices"
    )


def stream_corrected_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return vendor-month spend after the corrections feed updates, reassigns or voids invoices."""
    start = partial(corrections.follow_corrections, read_invoices(spark, data_dir))
    return _run_stream_to_completion(
        spark, data_dir, output_dir, start, "invoice_corrections"
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    start: Callable[..., StreamJob],
    *tables: str,
) -> DataFrame:
    streams = [stream_table(spark, data_dir, name) for name in tables]
    return start(*streams, output_dir or new_scratch_path(spark, "stream")).finish()
