"""Vendor billing cadence and spend metrics underlying the alerts, whether or not one fires."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsentry.reports import billing, missing, spend, tier_tuning
from billsentry.sources.tables import read_invoices, read_table


def invoice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between each vendor's consecutive billing dates."""
    return billing.compute_invoice_gaps(read_invoices(spark, data_dir))


def billing_day_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the days of the month on which each vendor bills."""
    return billing.compute_day_frequency(read_invoices(spark, data_dir))


def vendor_billing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vendor: date range, usual billing day, typical interval and spend."""
    return billing.build_billing_profile(read_invoices(spark, data_dir))


def vendor_period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's billed and unbilled months and quarters, with prior billing regularity."""
    return billing.build_period_calendar(read_invoices(spark, data_dir))


def billing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's streaks of consecutive billed months and the gaps between them."""
    return billing.find_longest_streaks(read_invoices(spark, data_dir))


def usual_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's usual billing day as of each month."""
    return billing.compute_usual_day_history(read_invoices(spark, data_dir))


def dormant_vendors(
    spark: SparkSession, data_dir: str, day: date = date(2024, 12, 31)
) -> DataFrame:
    """Find vendors inactive for over 90 days as of ``day``, whose next invoice would alert."""
    vendor_directory = read_table(spark, data_dir, "vendor_directory")
    return billing.dormant_vendors(
        read_invoices(spark, data_dir), vendor_directory, day
    )


def missed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missed month or quarter, flagging whether the standard rules detect it."""
    return missing.find_missed_periods(read_invoices(spark, data_dir))


def vendor_watched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each vendor's history the standard missing-month rule monitors."""
    return missing.compute_monitoring_coverage(read_invoices(spark, data_dir))


def overdue_invoice_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reminder for each day a monthly vendor's invoice is past its usual billing day."""
    return missing.build_overdue_reminders(read_invoices(spark, data_dir))


def missing_invoice_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expense to accrue for each month that a regular vendor did not bill."""
    return missing.estimate_month_end_accruals(read_invoices(spark, data_dir))


def vendor_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend per vendor-month with its trailing-year mean and relative increase."""
    return spend.compute_monthly_spend(read_invoices(spark, data_dir))


def month_to_date_spike_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first day month-to-date spend would have triggered the large-increase alert."""
    return spend.find_spike_onset(read_invoices(spark, data_dir))


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large increases against a mean excluding prior spikes, which could mask later ones."""
    return spend.spike_free_baseline(read_invoices(spark, data_dir))


def increase_tier_tuning(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Fit the increase rule's percentage thresholds on audited months; evaluate on later months."""
    audits = read_table(spark, data_dir, "spend_audits")
    return tier_tuning.tune_tiers(read_invoices(spark, data_dir), audits, cutoff)
