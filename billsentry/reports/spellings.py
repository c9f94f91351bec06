"""Detect vendor ids that differ only in case or whitespace and so split a vendor's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lower, min_by, regexp_replace, struct

from billsentry.functions.money import sum_amounts
from billsentry.operators.alerts import (
    compute_all_findings,
    compute_findings_after_merges,
)
from billsentry.operators.skew import salted_join_summary
from billsentry.reports.alert_counts import compare_runs
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize

_WHITESPACE_PATTERN = r"[\t\n\f\r\p{Z}]+"


def find_id_variants(invoices: DataFrame) -> DataFrame:
    """Return each non-canonical vendor id with its invoice count, spend and canonical id.

    The canonical id is the variant with the most invoices, with ties broken by the lowest id. It
    is returned as ``surviving_vendor_id`` so the result can be applied like resolved vendor merges.
    """
    variant_stats = materialize(
        invoices.groupBy(VENDOR)
        .agg(
            count("*").alias("invoice_count"),
            sum_amounts("total_amount").alias("spend"),
        )
        .withColumn("plain_id", lower(regexp_replace(VENDOR, _WHITESPACE_PATTERN, "")))
    )
    most_frequent_id = min_by(VENDOR, struct(-col("invoice_count"), VENDOR))
    canonical_ids = (
        variant_stats.groupBy("plain_id")
        .agg(
            most_frequent_id.alias("surviving_vendor_id"), count("*").alias("row_count")
        )
        .filter(col("row_count") > 1)
    )
    return (
        salted_join_summary(variant_stats, canonical_ids, ["plain_id"])
        .filter(col(VENDOR) != col("surviving_vendor_id"))
        .select(VENDOR, "surviving_vendor_id", "invoice_count", "spend")
    )


def compute_id_variant_impact(
    invoices: DataFrame,
    lines: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Compare the distinct alerts per rule before and after merging vendor id variants.

    An invoice under a variant id looks like a missed invoice for the real vendor, and the next one
    under that id looks like billing resuming after a lapse. An alert that persists under a
    different variant is counted on both sides.
    """
    exact_findings = compute_all_findings(invoices, lines, settings)
    merged_findings = compute_findings_after_merges(
        invoices, lines, find_id_variants(invoices), settings
    )
    return compare_runs(exact_findings, merged_findings, "exact", "pooled")
