"""Invoice and line-item queries: service period coverage and checks that flag items for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsentry.operators import accrual
from billsentry.reports import (
    flagged_invoices,
    invoice_checks,
    prepayments,
    spike_products,
)
from billsentry.sources.tables import read_invoices, read_lines, read_table


def invoice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's latest header or line period end and the days from invoicing to it."""
    coverage = accrual.invoice_coverage(
        read_invoices(spark, data_dir), read_lines(spark, data_dir)
    )
    return coverage.drop("row_count")


def spike_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by spend for each vendor-month with a large increase."""
    invoices = read_invoices(spark, data_dir)
    lines = read_lines(spark, data_dir)
    return spike_products.get_top_spike_products(invoices, lines)


def prepaid_amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortize prepaid lines into a monthly expense and remaining balance per vendor."""
    return prepayments.build_amortization_schedule(
        read_invoices(spark, data_dir), read_lines(spark, data_dir)
    )


def double_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that repeat a vendor and amount within a week under a new invoice ID."""
    return invoice_checks.find_suspected_double_billing(read_invoices(spark, data_dir))


def service_period_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in each vendor's invoiced service periods."""
    return invoice_checks.find_service_gaps_and_overlaps(read_invoices(spark, data_dir))


def invoice_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices flagged by at least two alert rules."""
    invoices = read_invoices(spark, data_dir)
    lines = read_lines(spark, data_dir)
    return flagged_invoices.build_review_queue(invoices, lines)


def rule_dispute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invoice dispute rate for each combination of triggered rules."""
    invoices = read_invoices(spark, data_dir)
    lines = read_lines(spark, data_dir)
    reviews = read_table(spark, data_dir, "invoice_reviews")
    return flagged_invoices.compute_dispute_rates(invoices, lines, reviews)


def fixed_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a vendor changed a price it had charged three times in a row."""
    return invoice_checks.detect_price_changes(read_invoices(spark, data_dir))


def overdue_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and amount of invoices received after their due date, per vendor."""
    return invoice_checks.summarize_overdue_on_arrival(read_invoices(spark, data_dir))
