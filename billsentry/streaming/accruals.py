"""Evaluate the accrual rule on streams of invoices and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from billsentry.operators.accrual import evaluate_accrual_candidates
from billsentry.operators.findings import ALERT_SCHEMA, build_alerts
from billsentry.operators.skew import salted_join
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.cleaning import get_clean_rows
from billsentry.sources.schemas import INVOICE, LINE, VENDOR
from billsentry.storage.scratch import cached
from billsentry.storage.tables import KeyedTable, IdempotencyKey
from billsentry.streaming.running import StreamJob, for_each_batch

_HEADER_COLUMNS = ("invoice_id", VENDOR, "invoice_date")
_LATEST_END_SCHEMA = "invoice_id STRING, latest_end DATE"
_ALERT_KEY = ("invoice_id", VENDOR, "alert_date")


def watch_accruals(
    raw_invoices: DataFrame,
    raw_lines: DataFrame,
    folder: str,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
    interval: str | None = None,
) -> StreamJob:
    """Emit accrual alerts once per invoice ID, vendor and date, regardless of arrival order.

    A stream-stream join would keep every line item in state indefinitely. This job stores only the
    latest period end per ID, plus invoice vendors and dates. The latest end can only advance, so
    alerts are never retracted, and a stored invoice is re-evaluated only when its end advances.
    """
    spark = raw_invoices.sparkSession
    alerts = KeyedTable(spark, f"{folder}/alerts", _ALERT_KEY, ALERT_SCHEMA)
    latest_ends = KeyedTable(
        spark, f"{folder}/latest_ends", ["invoice_id"], _LATEST_END_SCHEMA
    )
    headers = KeyedTable(spark, f"{folder}/headers", _HEADER_COLUMNS)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        new_headers = (
            batch_df.filter(col("invoice_date").isNotNull())
            .select(*_HEADER_COLUMNS)
            .distinct()
        )
        headers.upsert(
            new_headers.withColumn("batch", lit(idempotency_key.number).cast("bigint")),
            idempotency_key,
        )
        with cached(_compute_batch_latest_ends(batch_df, latest_ends)) as end_dates:
            needs_check = (col("batch") == idempotency_key.number) | col("has_grown")
            candidates = salted_join(
                headers.buckets_of(end_dates), end_dates, ["invoice_id"]
            ).filter(needs_check)
            alerts.upsert(
                build_alerts(
                    evaluate_accrual_candidates(candidates, settings).distinct()
                ),
                idempotency_key,
            )
            # Commit after the alerts, so a retry between the two still detects advanced end dates.
            latest_ends.upsert(
                end_dates.filter("has_grown").drop("has_grown"), idempotency_key
            )

    invoices = get_clean_rows(raw_invoices, INVOICE).select(
        *_HEADER_COLUMNS, "period_end_date"
    )
    lines = get_clean_rows(raw_lines, LINE).select(*LINE.needed)
    combined_df = invoices.unionByName(lines, allowMissingColumns=True)
    return StreamJob(
        [for_each_batch(combined_df, process_batch, folder, "alerts", interval)],
        alerts.read,
    )


def _compute_batch_latest_ends(
    batch_df: DataFrame, latest_ends: KeyedTable
) -> DataFrame:
    """Compute the running ``latest_end`` and a ``has_grown`` flag per invoice ID in the batch."""
    stored_df = latest_ends.lookup(batch_df.select("invoice_id").distinct())
    stored_end = F.max("latest_end")
    latest_end = greatest(stored_end, F.max("period_end_date"))
    return (
        batch_df.select("invoice_id", "period_end_date")
        .unionByName(stored_df, allowMissingColumns=True)
        .groupBy("invoice_id")
        .agg(
            latest_end.alias("latest_end"),
            (~latest_end.eqNullSafe(stored_end)).alias("has_grown"),
        )
    )
