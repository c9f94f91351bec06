"""Forecasting, risk, segmentation and anomaly models trained on the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsentry.models import (
    anomalies,
    descriptions,
    disputes,
    forecasts,
    returns,
    segments,
)
from billsentry.models.vendor_matches import suggest_matches
from billsentry.sources.tables import read_invoices, read_table


def spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Forecast each active vendor's spend for the six months starting at the cutoff."""
    return forecasts.forecast_spend(read_invoices(spark, data_dir), cutoff)


def next_invoice_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the date of each vendor's first invoice on or after the cutoff."""
    return forecasts.forecast_next_invoice(read_invoices(spark, data_dir), cutoff)


def dispute_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the dispute risk for each review on or after the cutoff."""
    return disputes.dispute_risk(
        read_invoices(spark, data_dir),
        read_table(spark, data_dir, "invoice_lines"),
        read_table(spark, data_dir, "invoice_reviews"),
        cutoff,
    )


def prepaid_line_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict long service periods from descriptions to find accruals among undated lines."""
    raw_lines = read_table(spark, data_dir, "invoice_lines")
    return descriptions.long_period_probability(raw_lines, cutoff)


def vendor_return_model(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 9, 1),
) -> DataFrame:
    """Predict whether a vendor that missed a month will resume billing or has churned."""
    return returns.return_probability(
        read_invoices(spark, data_dir), first_month, last_month
    )


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into six segments by billing behaviour."""
    return segments.vendor_segments(read_invoices(spark, data_dir))


def spend_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vendor-month spend for anomalies, given seasonality, trend and similar vendors."""
    vendor_directory = read_table(spark, data_dir, "vendor_directory")
    return anomalies.anomaly_scores(read_invoices(spark, data_dir), vendor_directory)


def vendor_match_suggestions(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Suggest a likely duplicate for each vendor ID not merged before the cutoff."""
    return suggest_matches(
        read_table(spark, data_dir, "vendor_directory"),
        read_invoices(spark, data_dir),
        read_table(spark, data_dir, "vendor_merges"),
        cutoff,
    )
