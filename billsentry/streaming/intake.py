"""Streaming ingestion: validate uploads, deduplicate redelivered invoices, and monitor volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, date_sub, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from billsentry.functions.columns import explode_range
from billsentry.jobs.loading import IntakeTable
from billsentry.session import run_concurrently
from billsentry.sources.cleaning import (
    VALIDATION_STATUSES,
    get_clean_rows,
    get_rejected_rows,
    validation_status,
)
from billsentry.sources.schemas import INVOICE, INVOICE_COLUMNS, LINE, RecordSpec
from billsentry.sources.uploads import build_file_audit, parse_and_validate_records
from billsentry.storage.scratch import cached
from billsentry.storage.tables import AppendTable, IdempotencyKey, StoredTable
from billsentry.streaming.running import StreamJob, for_each_batch

_STATUS_COUNTS_SCHEMA = ", ".join(
    f"{status}_count BIGINT" for status in VALIDATION_STATUSES
)
_AUDIT_SCHEMA = (
    f"source_table STRING, file_id BIGINT, record_count BIGINT, {_STATUS_COUNTS_SCHEMA}"
)
_WINDOW_SCHEMA = (
    f"source_table STRING, window_start DATE, row_count BIGINT, {_STATUS_COUNTS_SCHEMA}"
)


def take_in_uploads(
    invoice_files: DataFrame,
    line_files: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Ingest uploaded files into one ``IntakeTable`` per stream, as typed or quarantined records.

    The job's output is the audit table: one row per file with record counts by validation status.
    """
    spark = invoice_files.sparkSession

    def get_audit_table(spec: RecordSpec) -> AppendTable:
        return AppendTable(spark, f"{folder}/{spec.table}_audit", _AUDIT_SCHEMA)

    def start_query(
        files_df: DataFrame, source_table: str, spec: RecordSpec, *extra_columns: str
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
            with cached(
                parse_and_validate_records(
                    batch_df, spec, [*spec.needed, *extra_columns]
                )
            ) as records_df:
                audit_df = build_file_audit(batch_df, records_df).select(
                    lit(source_table).alias("source_table"), "*"
                )
                run_concurrently(
                    spark,
                    lambda: IntakeTable(spark, folder, spec).append(
                        records_df, idempotency_key
                    ),
                    lambda: get_audit_table(spec).append(audit_df, idempotency_key),
                )

        return for_each_batch(files_df, write_batch, folder, source_table, interval)

    queries = [
        start_query(invoice_files, "invoice_files", INVOICE),
        start_query(line_files, "line_files", LINE, "description"),
    ]
    return StreamJob(
        queries,
        lambda: get_audit_table(INVOICE).read().union(get_audit_table(LINE).read()),
    )


def deduplicate_invoices(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Append each valid invoice once, regardless of how often or how late it is redelivered.

    Rows are deduplicated on their five typed columns, so a revised invoice is a separate row.
    Invalid rows are quarantined in ``<folder>/invoices_rejected``.

    ``dropDuplicates`` would send all duplicates of a hot key to one task, whereas an aggregation
    reduces them before the shuffle. An invoice is new if all its copies have the same batch timestamp.
    """
    invoices_df = get_clean_rows(raw, INVOICE).select(*INVOICE_COLUMNS)
    invoices_table = AppendTable(
        raw.sparkSession, f"{folder}/invoices", invoices_df.schema.toDDL()
    )
    quarantine_table = AppendTable(raw.sparkSession, f"{folder}/invoices_rejected")
    new_invoices_df = (
        invoices_df.withColumn("batch_time", current_timestamp())
        .groupBy(*INVOICE_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    rejected_df = get_rejected_rows(raw, INVOICE)
    queries = [
        for_each_batch(
            new_invoices_df, invoices_table.append, folder, "invoices", interval
        ),
        for_each_batch(
            rejected_df, quarantine_table.append, folder, "invoices_rejected", interval
        ),
    ]
    return StreamJob(queries, invoices_table.read)


def monitor_intake(
    raw_invoices: DataFrame,
    raw_lines: DataFrame,
    folder: str,
    window_days: int = 7,
    interval: str | None = None,
) -> StreamJob:
    """Count both streams' rows by validation status, in sliding arrival windows starting each midnight.

    The state holds one row per table, day and status. Windows are aggregated from these daily
    counts to avoid expanding every input row into each of its windows.
    """
    windows_table = StoredTable(
        raw_invoices.sparkSession, f"{folder}/intake_windows", _WINDOW_SCHEMA
    )

    def select_arrivals(raw: DataFrame, spec: RecordSpec) -> DataFrame:
        return raw.select(
            lit(spec.table).alias("source_table"),
            to_date("received_at").alias("arrival_day"),
            validation_status(raw, spec).alias("verdict"),
        )

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        windows_table.replace(
            _aggregate_sliding_windows(batch_df, window_days), idempotency_key
        )

    arrivals_df = select_arrivals(raw_invoices, INVOICE).union(
        select_arrivals(raw_lines, LINE)
    )
    daily_counts_df = arrivals_df.groupBy(
        "source_table", "arrival_day", "verdict"
    ).count()
    query = for_each_batch(
        daily_counts_df, write_batch, folder, "intake_windows", interval, "complete"
    )
    return StreamJob([query], windows_table.read)


def _aggregate_sliding_windows(
    daily_counts_df: DataFrame, window_days: int
) -> DataFrame:
    status_counts = (
        F.sum(when(col("verdict") == status, col("count")).otherwise(0)).alias(
            f"{status}_count"
        )
        for status in VALIDATION_STATUSES
    )
    return (
        daily_counts_df.withColumn("days_into_window", explode_range(window_days - 1))
        .withColumn("window_start", date_sub("arrival_day", "days_into_window"))
        .groupBy("source_table", "window_start")
        .agg(F.sum("count").alias("row_count"), *status_counts)
    )
