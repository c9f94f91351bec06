"""Invoices flagged by the vendor-not-seen, accrual and increase rules, and their review outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
)

from billsentry.operators.accrual import (
    exceeds_accrual_threshold,
    find_accrual_invoice_ids,
)
from billsentry.operators.skew import salted_join_summary
from billsentry.operators.timeline import build_vendor_timeline
from billsentry.operators.vendor_rules import exceeds_lapse_threshold, in_spike_month
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR

FLAG_COLUMNS = ("after_silence", "covers_future", "in_spike_month")

_VENDOR_DAY = (VENDOR, "invoice_date")


def build_review_queue(
    invoices: DataFrame,
    lines: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Return invoices with at least two ``FLAG_COLUMNS`` set, deduplicated by id, vendor and date.

    Any two flags include a vendor-day flag, so only invoices on flagged days are processed.
    """
    invoice_rows = invoices.select("invoice_id", *_VENDOR_DAY, "total_amount")
    flagged = (
        salted_join_summary(
            invoice_rows, _flag_vendor_days(invoices, settings), _VENDOR_DAY
        )
        .groupBy("invoice_id", *_VENDOR_DAY, "after_silence", "in_spike_month")
        .agg(F.max("total_amount").alias("total_amount"))
    )
    accrual_end_dates = find_accrual_invoice_ids(invoices, lines, settings.accrual_days)
    return (
        salted_join_summary(flagged, accrual_end_dates, ["invoice_id"], "left")
        .withColumn(
            "covers_future", coalesce(exceeds_accrual_threshold(settings), lit(False))
        )
        .withColumn("flag_count", sum(col(flag).cast("int") for flag in FLAG_COLUMNS))
        .filter(col("flag_count") >= 2)
        .select(*invoice_rows.columns, *FLAG_COLUMNS, "flag_count")
    )


def compute_dispute_rates(
    invoices: DataFrame,
    lines: DataFrame,
    reviews: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Count total, reviewed and disputed invoice ids for each combination of ``FLAG_COLUMNS``.

    This shows which rules justify the review effort. An id is flagged if any of its rows is, and
    its latest closed review sets the outcome. ``dispute_rate`` is null for groups with no reviews.
    """
    invoice_rows = invoices.select("invoice_id", *_VENDOR_DAY, "period_end_date")
    invoice_flags = (
        salted_join_summary(
            invoice_rows, _flag_vendor_days(invoices, settings), _VENDOR_DAY, "left"
        )
        .unionByName(
            lines.select("invoice_id", "period_end_date"), allowMissingColumns=True
        )
        .groupBy("invoice_id")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.max("period_end_date").alias("latest_end"),
            (count_if("after_silence") > 0).alias("after_silence"),
            (count_if("in_spike_month") > 0).alias("in_spike_month"),
        )
        .filter(col("invoice_date").isNotNull())
        .withColumn("covers_future", exceeds_accrual_threshold(settings))
    )
    latest_reviews = (
        reviews.filter(col("disputed").isin(0, 1))
        .groupBy("invoice_id")
        .agg(max_by("disputed", struct("reviewed_at", "review_id")).alias("disputed"))
    )
    return (
        invoice_flags.join(latest_reviews, "invoice_id", "left")
        .groupBy(*FLAG_COLUMNS)
        .agg(
            count("*").alias("invoice_count"),
            count("disputed").alias("reviewed_count"),
            count_if(col("disputed") == 1).alias("disputed_count"),
            avg("disputed").alias("dispute_rate"),
        )
    )


def _flag_vendor_days(invoices: DataFrame, settings: RuleSettings) -> DataFrame:
    return (
        build_vendor_timeline(invoices, settings)
        .select(
            *_VENDOR_DAY,
            col("invoice_count").alias("row_count"),
            exceeds_lapse_threshold(settings).alias("after_silence"),
            in_spike_month(settings).alias("in_spike_month"),
        )
        .filter(col("after_silence") | col("in_spike_month"))
    )
