"""Queries for standard alerts, what-if scenarios and alert summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsentry.operators.accrual import compute_accrual_findings
from billsentry.operators.alerts import (
    compute_all_findings,
    compute_findings_after_merges,
    compute_findings_as_of,
)
from billsentry.operators.findings import (
    ALERT_COLUMNS,
    LARGE_INCREASE,
    MISSING_INVOICE_RULES,
    MISSING_MONTH,
    MISSING_QUARTER,
    VENDOR_NOT_SEEN,
    build_alerts,
    build_numbered_alerts,
)
from billsentry.operators.profiles import (
    compute_findings_by_vendor_profile,
    compute_findings_for_all_profiles,
)
from billsentry.operators.timeline import build_monthly_timeline, build_vendor_timeline
from billsentry.operators.vendor_merges import resolve_surviving_ids
from billsentry.operators.vendor_rules import compute_vendor_findings
from billsentry.reports import alert_counts
from billsentry.reports.correction_effects import compute_alert_changes
from billsentry.settings import WHOLE_CALENDAR_RULE_SETTINGS
from billsentry.sources.tables import (
    read_invoices,
    read_lines,
    read_profiles,
    read_table,
)


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for all five rules, numbered from 0 in deterministic order."""
    return build_numbered_alerts(alert_findings(spark, data_dir))


def alert_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per incident, with the values used in its alert text."""
    return compute_all_findings(
        read_invoices(spark, data_dir), read_lines(spark, data_dir)
    )


def vendor_not_seen_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a vendor bills again after more than 90 days of inactivity."""
    timeline = build_vendor_timeline(read_invoices(spark, data_dir))
    return build_alerts(compute_vendor_findings(timeline, rules=[VENDOR_NOT_SEEN]))


def accrual_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an invoice or line item period ends more than 90 days after the invoice date."""
    return build_alerts(
        compute_accrual_findings(
            read_invoices(spark, data_dir), read_lines(spark, data_dir)
        )
    )


def large_month_increase_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a vendor's monthly spend spikes above its trailing-year mean."""
    monthly_timeline = build_monthly_timeline(read_invoices(spark, data_dir))
    return build_alerts(
        compute_vendor_findings(monthly_timeline, rules=[LARGE_INCREASE])
    )


def missing_month_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert daily from the usual billing day when a vendor skips a month after four billed ones."""
    timeline = build_vendor_timeline(read_invoices(spark, data_dir))
    return build_alerts(compute_vendor_findings(timeline, rules=[MISSING_MONTH]))


def missing_quarter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert daily when a vendor skips a quarter after two billed quarters in the same year."""
    timeline = build_vendor_timeline(read_invoices(spark, data_dir))
    return build_alerts(compute_vendor_findings(timeline, rules=[MISSING_QUARTER]))


def whole_calendar_missing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both missing-invoice rules on all periods, requiring three billed months, not four."""
    timeline = build_vendor_timeline(read_invoices(spark, data_dir))
    findings = compute_vendor_findings(
        timeline, WHOLE_CALENDAR_RULE_SETTINGS, MISSING_INVOICE_RULES
    )
    return build_alerts(findings, ["grain", *ALERT_COLUMNS])


def alerts_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 10, 20)
) -> DataFrame:
    """Return point-in-time alerts using only the data available at the end of ``day``."""
    findings = compute_findings_as_of(
        read_invoices(spark, data_dir), read_lines(spark, data_dir), day
    )
    return build_alerts(findings, ["rule_name", *ALERT_COLUMNS])


def alerts_by_vendor_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts using each vendor's threshold profile from the vendor directory."""
    findings = compute_findings_by_vendor_profile(
        read_invoices(spark, data_dir),
        read_lines(spark, data_dir),
        read_table(spark, data_dir, "vendor_directory"),
        read_profiles(spark, data_dir),
    )
    return build_alerts(findings, [*ALERT_COLUMNS, "profile_name"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and alerted vendors each profile would produce if applied to all vendors."""
    profiles = read_profiles(spark, data_dir)
    invoices = read_invoices(spark, data_dir)
    lines = read_lines(spark, data_dir)
    findings = compute_findings_for_all_profiles(invoices, lines, profiles)
    return alert_counts.count_alerts_by_profile(findings, profiles)


def surviving_vendor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vendor id involved in a merge to its surviving id."""
    return resolve_surviving_ids(read_table(spark, data_dir, "vendor_merges"))


def alerts_after_vendor_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts over merged histories, so an id change is not flagged as a missing invoice."""
    findings = compute_findings_after_merges(
        read_invoices(spark, data_dir),
        read_lines(spark, data_dir),
        surviving_vendor_ids(spark, data_dir),
    )
    return build_alerts(findings, ["rule_name", *ALERT_COLUMNS])


def alert_changes_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts added or removed by applying the correction feed."""
    corrections = read_table(spark, data_dir, "invoice_corrections")
    return compute_alert_changes(
        read_invoices(spark, data_dir), read_lines(spark, data_dir), corrections
    )


def alert_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and alerted vendors by type, spend category and year, with all subtotals."""
    vendor_directory = read_table(spark, data_dir, "vendor_directory")
    return alert_counts.build_summary_cube(
        alert_findings(spark, data_dir), vendor_directory
    )


def vendor_alert_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by incident count within each spend category."""
    return alert_counts.rank_vendors(
        read_invoices(spark, data_dir),
        read_lines(spark, data_dir),
        read_table(spark, data_dir, "vendor_directory"),
    )


def alert_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 alerts per rule for manual audit."""
    return alert_counts.sample_alerts_for_audit(alert_findings(spark, data_dir))
