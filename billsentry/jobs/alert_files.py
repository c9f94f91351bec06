"""End-to-end batch job that reads CSV input and writes alerts with IDs to a CSV directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsentry.jobs.loading import quarantine_table
from billsentry.operators.alerts import compute_all_findings, compute_findings_as_of
from billsentry.operators.findings import ALERT_COLUMNS, build_numbered_alerts
from billsentry.session import run_concurrently
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.cleaning import (
    filter_accepted,
    validate_raw_rows,
    filter_rejected,
)
from billsentry.sources.csv_files import check_output_folder, read_csv, write_csv
from billsentry.sources.schemas import INVOICE, LINE, RecordSpec
from billsentry.sources.uploads import parse_and_validate_records
from billsentry.storage.scratch import materialize
from billsentry.storage.tables import StoredTable


def run_csv_job(
    spark: SparkSession,
    invoice_csv: str,
    line_item_csv: str,
    output_csv: str,
    *,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
    as_of: date | None = None,
    escape: str = '"',
    max_files: int | None = None,
) -> None:
    """Read both CSV inputs, apply all rules, assign alert IDs and write the alerts as CSV.

    Each input is parsed once and materialized as a narrow, typed copy for the rules. Invalid rows
    go to ``rejects_table``. Existing output stays in place until the new output is written.

    Args:
        as_of: Inclusive cutoff date for both input invoices and generated alerts.
        escape: Character that escapes a quote inside a quoted input field.
        max_files: Maximum number of output files, each written by one task and sorted by alert ID.
    """

    def read_and_validate(path: str, kind: RecordSpec) -> DataFrame:
        raw = read_csv(spark, path, kind.needed, escape)
        return materialize(validate_raw_rows(raw, kind, kind.needed))

    if output_csv.rstrip("/") in (invoice_csv.rstrip("/"), line_item_csv.rstrip("/")):
        raise ValueError(f"{output_csv} is an input and cannot take the output")
    check_output_folder(spark, output_csv)
    invoices, lines = run_concurrently(
        spark,
        lambda: read_and_validate(invoice_csv, INVOICE),
        lambda: read_and_validate(line_item_csv, LINE),
    )
    alerts = _build_alerts_and_write_rejects(
        invoices, lines, output_csv, settings, as_of
    )
    if max_files:
        alerts = alerts.coalesce(max_files).sortWithinPartitions("alert_id")
    write_csv(alerts, output_csv)


def run_uploads_job(
    invoice_files: DataFrame,
    line_files: DataFrame,
    output_csv: str,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> None:
    """Run the alert job on the union of uploaded files, parsing each with its own header."""
    spark = invoice_files.sparkSession
    check_output_folder(spark, output_csv)
    invoices, lines = run_concurrently(
        spark,
        lambda: materialize(
            parse_and_validate_records(invoice_files, INVOICE, INVOICE.needed)
        ),
        lambda: materialize(parse_and_validate_records(line_files, LINE, LINE.needed)),
    )
    write_csv(
        _build_alerts_and_write_rejects(invoices, lines, output_csv, settings),
        output_csv,
    )


def read_alerts_csv(spark: SparkSession, output_csv: str) -> DataFrame:
    """Read the alerts written by a run. Vendor-level alerts have an empty ``invoice_id``.

    File sizes can be heavily skewed, so each file is split across multiple tasks.
    """
    alerts = read_csv(spark, output_csv, ["alert_id", *ALERT_COLUMNS])
    return alerts.withColumn("alert_id", alerts.alert_id.cast("bigint")).fillna(
        "", ["invoice_id"]
    )


def rejects_table(
    spark: SparkSession, output_csv: str, kind: RecordSpec
) -> StoredTable:
    """Return a run's quarantine table, which CSV readers of the output directory skip."""
    return quarantine_table(spark, f"{output_csv}/_quarantine", kind)


def _build_alerts_and_write_rejects(
    validated_invoices: DataFrame,
    validated_lines: DataFrame,
    output_csv: str,
    settings: RuleSettings,
    as_of: date | None = None,
) -> DataFrame:
    """Build alerts with IDs from accepted rows while concurrently writing the rejected rows."""
    spark = validated_invoices.sparkSession

    def build_alerts() -> DataFrame:
        invoices = filter_accepted(validated_invoices)
        lines = filter_accepted(validated_lines)
        if as_of:
            return build_numbered_alerts(
                compute_findings_as_of(invoices, lines, as_of, settings)
            )
        return build_numbered_alerts(compute_all_findings(invoices, lines, settings))

    alerts, _, _ = run_concurrently(
        spark,
        build_alerts,
        lambda: rejects_table(spark, output_csv, INVOICE).replace(
            filter_rejected(validated_invoices)
        ),
        lambda: rejects_table(spark, output_csv, LINE).replace(
            filter_rejected(validated_lines)
        ),
    )
    return alerts
