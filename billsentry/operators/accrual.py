"""The invoice-level accrual rule: flag invoices that cover service far in the future."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest

from billsentry.operators.findings import ACCRUAL, Trigger, evaluate_triggers
from billsentry.operators.skew import salted_join_summary
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings, Thresholds
from billsentry.sources.schemas import VENDOR


def invoice_coverage(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest period end and ``days_ahead`` for each invoice id in either input.

    ``invoice_date`` is the earliest among the id's invoice rows; it and ``days_ahead`` are null for
    orphan lines. A union replaces a join, so an invoice with any number of lines is partially
    aggregated before the shuffle. ``row_count`` counts the invoice rows.
    """
    period_end = col("period_end_date")
    headers = invoices.select(
        "invoice_id", "invoice_date", period_end.alias("header_end")
    )
    line_items = lines.select("invoice_id", period_end.alias("line_end"))
    return (
        headers.unionByName(line_items, allowMissingColumns=True)
        .groupBy("invoice_id")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.max("header_end").alias("header_end"),
            F.max("line_end").alias("line_end"),
            count("line_end").alias("line_count"),
            count("header_end").alias("row_count"),
        )
        .withColumn("latest_end", greatest("header_end", "line_end"))
        .withColumn("days_ahead", datediff("latest_end", "invoice_date"))
    )


def find_accrual_invoice_ids(
    invoices: DataFrame, lines: DataFrame, accrual_days: int
) -> DataFrame:
    """Return the invoice ids covering more than ``accrual_days`` ahead, with their ``latest_end``.

    If an id's earliest row does not exceed the threshold, none of its rows does. This filters out
    most ids before the join back to the invoice rows.
    """
    over_threshold = invoice_coverage(invoices, lines).filter(
        col("days_ahead") > accrual_days
    )
    return over_threshold.select("invoice_id", "latest_end", "row_count")


def get_accrual_candidates(
    invoices: DataFrame, lines: DataFrame, accrual_days: int
) -> DataFrame:
    """Return the invoice rows matching ``find_accrual_invoice_ids``, with their ``latest_end``."""
    headers = invoices.select("invoice_id", VENDOR, "invoice_date")
    return salted_join_summary(
        headers, find_accrual_invoice_ids(invoices, lines, accrual_days), ["invoice_id"]
    )


def exceeds_accrual_threshold(settings: Thresholds = STANDARD_RULE_SETTINGS) -> Column:
    """Return whether ``latest_end`` is more than ``accrual_days`` after ``invoice_date``."""
    return datediff("latest_end", "invoice_date") > settings.accrual_days


def evaluate_accrual_candidates(
    candidates: DataFrame,
    settings: Thresholds = STANDARD_RULE_SETTINGS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one finding per candidate that fires the rule, without deduplicating rows or ids."""
    values = {
        "alert_day": col("invoice_date"),
        "invoice_id": col("invoice_id"),
        "covered_through": col("latest_end"),
    }
    return evaluate_triggers(
        candidates,
        [Trigger(ACCRUAL, exceeds_accrual_threshold(settings), values)],
        keep,
    )


def compute_accrual_findings(
    invoices: DataFrame,
    lines: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Compute accrual findings from clean invoices and lines."""
    return evaluate_accrual_candidates(
        get_accrual_candidates(invoices, lines, settings.accrual_days), settings
    )
