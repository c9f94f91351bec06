"""Resolve the current version of each invoice id from delivered invoices and a corrections feed.

A *version* holds an invoice's typed values, the ``changed_at`` and ``correction_id`` of its source
correction (null if uncorrected), and a ``voided`` flag. Voided versions are kept as tombstones, so
that an older, late-arriving correction cannot restore the invoice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from billsentry.functions.columns import all_of
from billsentry.functions.text import is_non_empty
from billsentry.sources.schemas import INVOICE, INVOICE_COLUMNS, VENDOR

VERSION_COLUMNS = (*INVOICE_COLUMNS, "changed_at", "correction_id", "voided")

_VALUE_COLUMNS = tuple(name for name in INVOICE_COLUMNS if name != "invoice_id")


def get_latest_invoice_versions(invoices: DataFrame) -> DataFrame:
    """Deduplicate clean invoices to the last received row per id; the greatest values win ties."""
    return _get_max_row_per_invoice(invoices, ["received_at", *_VALUE_COLUMNS]).select(
        *INVOICE_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("bigint").alias("correction_id"),
        lit(False).alias("voided"),
    )


def get_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Parse each valid correction into an invoice version."""
    return corrections.filter(_rejection_reason().isNull()).select(
        *INVOICE.ids,
        *(
            text_format.parse(name).alias(name)
            for name, text_format in INVOICE.checked.items()
        ),
        "changed_at",
        "correction_id",
        (col("change_type") == "void").alias("voided"),
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the version from the latest valid correction for each invoice id."""
    order_by = ["changed_at", "correction_id", "voided", *_VALUE_COLUMNS]
    return _get_max_row_per_invoice(
        get_valid_corrections(corrections), order_by
    ).select(*VERSION_COLUMNS)


def get_rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return the rejected corrections with their raw values and a ``reason``."""
    return corrections.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_effective_changes(current: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the corrected versions that are newer than the current ones.

    ``replaced`` holds the superseded version as a struct and is null for a new invoice. Both inputs
    must have one row per invoice id.
    """
    replaced = current.select("invoice_id", struct(*VERSION_COLUMNS).alias("replaced"))
    is_first_correction = col("replaced.correction_id").isNull()
    is_newer = struct("changed_at", "correction_id") > struct(
        "replaced.changed_at", "replaced.correction_id"
    )
    return corrected.join(replaced, "invoice_id", "left").filter(
        is_first_correction | is_newer
    )


def upsert_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the current versions by invoice id."""
    unchanged = current.join(updates, "invoice_id", "left_anti")
    return unchanged.select(*VERSION_COLUMNS).union(updates.select(*VERSION_COLUMNS))


def get_active_invoices(versions: DataFrame) -> DataFrame:
    """Return the non-voided invoices, each with the ``correction_id`` of its version."""
    return versions.filter(~col("voided")).select(*INVOICE_COLUMNS, "correction_id")


def _rejection_reason() -> Column:
    """Return the reason a correction is rejected, or null if it is valid."""
    change_type = col("change_type")
    format_checks = [
        text_format.accepts(name) for name, text_format in INVOICE.checked.items()
    ]
    return (
        when(~is_non_empty("invoice_id"), "no_invoice_id")
        .when(change_type == "void", None)
        .when(~change_type.eqNullSafe("upsert"), "unknown_change_type")
        .when(all_of([is_non_empty(VENDOR), *format_checks]), None)
        .otherwise("invalid_values")
    )


def _get_max_row_per_invoice(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the greatest row per invoice id, ordered by ``columns``.

    Uses an aggregate instead of a window, so rows are partially aggregated before the shuffle.
    """
    max_row = F.max(struct(*columns)).alias("greatest")
    return df.groupBy("invoice_id").agg(max_row).select("invoice_id", "greatest.*")
