"""Evaluate all rules on the full history, as of a given day, or after vendor merges."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, datediff, least, lit

from billsentry.functions.periods import start_of_day
from billsentry.operators.accrual import compute_accrual_findings
from billsentry.operators.findings import FINDING_COLUMNS
from billsentry.operators.skew import find_hot_keys
from billsentry.operators.timeline import build_vendor_timeline
from billsentry.operators.vendor_merges import with_surviving_ids
from billsentry.operators.vendor_rules import compute_vendor_findings
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR


def compute_all_findings(
    invoices: DataFrame,
    lines: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Compute findings for all five rules. The four vendor rules share one invoice scan."""
    vendor_findings = compute_vendor_findings(
        build_vendor_timeline(invoices, settings), settings
    )
    return vendor_findings.union(compute_accrual_findings(invoices, lines, settings))


def filter_received_before(df: DataFrame, day: date) -> DataFrame:
    """Return the rows received before the start of ``day``."""
    return df.filter(col("received_at") < start_of_day(day))


def compute_findings_as_of(
    invoices: DataFrame,
    lines: DataFrame,
    day: date,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Compute point-in-time findings as of the end of ``day``.

    Excludes invoices dated later and, for inputs with ``received_at``, rows received later.
    Daily alerts are truncated at that day.
    """

    def filter_received(df: DataFrame) -> DataFrame:
        has_received_at = "received_at" in df.columns
        return (
            filter_received_before(df, day + timedelta(days=1))
            if has_received_at
            else df
        )

    invoices_as_of = filter_received(invoices).filter(col("invoice_date") <= day)
    elapsed_days = datediff(lit(day), "alert_day") + 1
    return (
        compute_all_findings(invoices_as_of, filter_received(lines), settings)
        .filter(elapsed_days > 0)
        .withColumn("day_count", least("day_count", elapsed_days))
    )


def compute_findings_after_merges(
    invoices: DataFrame,
    lines: DataFrame,
    survivors: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Compute findings with every vendor id mapped to its surviving id.

    The accrual rule does not depend on the vendor, so only its output needs remapping.
    """
    hot_vendors = find_hot_keys(invoices, [VENDOR])
    merged_timeline = build_vendor_timeline(
        with_surviving_ids(invoices, survivors, hot_vendors), settings
    )
    accruals = compute_accrual_findings(invoices, lines, settings)
    remapped_accruals = with_surviving_ids(accruals, survivors, hot_vendors)
    return compute_vendor_findings(merged_timeline, settings).union(remapped_accruals)


def compare_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct findings of two runs, flagged with ``in_before`` and ``in_after``.

    Two findings produce either identical or disjoint sets of alerts, since the text of a daily
    alert includes its first day. Comparing findings is therefore equivalent to comparing alerts.
    """
    is_before = col("is_before")
    return (
        before.select(*FINDING_COLUMNS, lit(True).alias("is_before"))
        .union(after.select(*FINDING_COLUMNS, lit(False)))
        .groupBy(*FINDING_COLUMNS)
        .agg(
            bool_or(is_before).alias("in_before"), bool_or(~is_before).alias("in_after")
        )
    )
