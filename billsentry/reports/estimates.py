"""Approximate aggregates using sketches, which stay small regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from billsentry.functions.columns import as_column, explode_range, explode_variants
from billsentry.functions.money import AMOUNT_TYPE
from billsentry.functions.periods import month_start, count_months_within_days
from billsentry.functions.text import is_non_empty
from billsentry.operators.accrual import invoice_coverage
from billsentry.operators.timeline import build_vendor_timeline
from billsentry.reports.spend import increase_rate
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR

# 2^14 HLL registers give distinct counts a standard error of 0.8%.
DISTINCT_LOG_REGISTERS = 14
# KLL quantile sketch sizes. Rank errors are within 0.04% and 0.3% respectively, at 99% confidence.
RULE_SKETCH_SIZE = 8000
AMOUNT_SKETCH_SIZE = 1000
# A frequent-items sketch of this size has a count error below 0.1% of the total rows.
TRACKED_KEYS = 3000

_PARTITIONS_PER_MERGE = 256


def estimate_active_vendors(
    invoices: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Estimate monthly distinct vendors and invoice ids, plus trailing-window distinct vendors.

    The trailing estimate is a union of the monthly sketches, so the invoices are scanned once.
    """
    monthly_sketches = (
        _with_merge_group(invoices)
        .groupBy(month_start("invoice_date").alias("billed_month"), "merge_group")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(VENDOR, DISTINCT_LOG_REGISTERS).alias("vendors"),
            hll_sketch_agg("invoice_id", DISTINCT_LOG_REGISTERS).alias("ids"),
        )
    )

    def current_month_value(name: str) -> Column:
        return when(col("step") == 0, col(name))

    def estimate_distinct(sketches: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketches))

    max_month_offset = count_months_within_days("billed_month", settings.trailing_days)
    return (
        monthly_sketches.withColumn("step", explode_range(max_month_offset))
        .groupBy(add_months("billed_month", col("step")).alias("invoice_month"))
        .agg(
            F.sum(current_month_value("row_count")).alias("row_count"),
            estimate_distinct(current_month_value("vendors")).alias("vendor_estimate"),
            estimate_distinct(current_month_value("ids")).alias("invoice_estimate"),
            estimate_distinct(col("vendors")).alias("trailing_vendor_estimate"),
        )
        .filter(col("row_count").isNotNull())
    )


def estimate_rule_quantiles(
    invoices: DataFrame,
    lines: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Estimate percentiles of rule inputs: gap days, days ahead, monthly spend and increase rate."""

    def unpivot_measures(**measures: Column) -> Column:
        return explode_variants(
            *(
                {"measure_name": n, "value": v.cast("double")}
                for n, v in measures.items()
            )
        )

    is_last_in_month = col("closes_month")
    vendor_measures = build_vendor_timeline(invoices, settings).select(
        unpivot_measures(
            gap_days=col("gap_days"),
            spend=when(is_last_in_month, col("month_spend")),
            increase_rate=when(is_last_in_month, increase_rate()),
        )
    )
    invoice_measures = invoice_coverage(invoices, lines).select(
        unpivot_measures(days_ahead=col("days_ahead"))
    )
    quantiles = (
        {
            "pct": pct,
            "estimate": kll_sketch_get_quantile_double("sketch", lit(pct / 100)),
        }
        for pct in percentiles
    )
    return (
        _with_merge_group(
            vendor_measures.union(invoice_measures).filter(col("value").isNotNull())
        )
        .groupBy("measure_name", "merge_group")
        .agg(kll_sketch_agg_double("value", RULE_SKETCH_SIZE).alias("sketch"))
        .groupBy("measure_name")
        .agg(kll_merge_agg_double("sketch", RULE_SKETCH_SIZE).alias("sketch"))
        .select(
            "*",
            kll_sketch_get_n_double("sketch").alias("value_count"),
            explode_variants(*quantiles),
        )
        .select("measure_name", "pct", "value_count", "estimate")
    )


def estimate_vendor_amount_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate each vendor's median and 95th percentile invoice amount, without interpolation.

    The sketch stores integer cents because doubles lose precision on large amounts. The result is
    exact for vendors whose invoice count is below the sketch's capacity.
    """
    cents = (col("total_amount") * 100).cast("bigint")
    sketch = kll_sketch_agg_bigint(cents, AMOUNT_SKETCH_SIZE)

    def quantile_amount(index: int) -> Column:
        return (col("cents")[index].cast("decimal(18,0)") / 100).cast(AMOUNT_TYPE)

    return (
        invoices.groupBy(VENDOR)
        .agg(
            count("*").alias("invoice_count"),
            kll_sketch_get_quantile_bigint(sketch, lit([0.5, 0.95])).alias("cents"),
        )
        .withColumns(
            {"median_amount": quantile_amount(0), "p95_amount": quantile_amount(1)}
        )
        .drop("cents")
    )


def find_heavy_hitters(
    raw: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of each column's non-empty rows.

    The cutoff is 75% of that share to allow for sketch error in either direction. The table is
    scanned once, and only sketches are shuffled.
    """
    cutoff = 0.75 * min_share
    max_items_tracked = lit(TRACKED_KEYS)
    keys = explode_variants(
        *({"key_name": name, "key_value": as_column(name)} for name in columns)
    )
    sketch = call_function("approx_top_k_accumulate", "key_value", max_items_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(int(1 / cutoff) + 1)
    )
    return (
        _with_merge_group(raw.select(keys).filter(is_non_empty("key_value")))
        .groupBy("key_name", "merge_group")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
        .groupBy("key_name")
        .agg(F.sum("row_count").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "key_name",
            "total_rows",
            inline(top_items).alias("key_value", "row_estimate"),
        )
        .filter(col("row_estimate") >= cutoff * col("total_rows"))
        .select("key_name", "key_value", "total_rows", "row_estimate")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add a key for two-stage merging, so no task receives a sketch from every partition."""
    return df.withColumn(
        "merge_group", floor(spark_partition_id() / _PARTITIONS_PER_MERGE)
    )
