"""Fast approximate queries for counts, quantiles and heavy hitters, with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsentry.reports import estimates
from billsentry.sources.schemas import VENDOR
from billsentry.sources.tables import read_invoices, read_lines, read_table


def approx_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vendors and invoices per month, and distinct vendors per trailing year."""
    return estimates.estimate_active_vendors(read_invoices(spark, data_dir))


def approx_rule_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the metrics the rules evaluate, to help tune thresholds."""
    return estimates.estimate_rule_quantiles(
        read_invoices(spark, data_dir), read_lines(spark, data_dir)
    )


def approx_vendor_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's median and 95th-percentile invoice amount, to help detect outliers."""
    return estimates.estimate_vendor_amount_quantiles(read_invoices(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vendor, invoice and product keys that account for at least 1% of raw rows."""
    vendor_heavy_hitters = estimates.find_heavy_hitters(
        read_table(spark, data_dir, "invoices"), [VENDOR]
    )
    raw_lines = read_table(spark, data_dir, "invoice_lines")
    return vendor_heavy_hitters.union(
        estimates.find_heavy_hitters(
            raw_lines, ["invoice_id", "canonical_line_item_id"]
        )
    )
