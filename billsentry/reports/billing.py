"""Vendor billing cadence metrics underlying the vendor-not-seen and missing-invoice rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    day,
    desc,
    lag,
    lead,
    lit,
    max_by,
    median,
    row_number,
    trunc,
    when,
)

from billsentry.functions.columns import explode_range, explode_variants
from billsentry.functions.money import sum_amounts
from billsentry.functions.periods import month_diff, quarter_diff
from billsentry.operators.skew import repartition_by_keys
from billsentry.operators.timeline import (
    aggregate_billing_days,
    vendor_month_window,
    most_frequent_day,
    aggregate_monthly_totals,
    build_monthly_timeline,
    build_vendor_timeline,
)
from billsentry.settings import (
    STANDARD_RULE_SETTINGS,
    WHOLE_CALENDAR_RULE_SETTINGS,
    RuleSettings,
)
from billsentry.sources.schemas import VENDOR


def compute_invoice_gaps(invoices: DataFrame) -> DataFrame:
    """Compute the days and calendar months between each vendor's consecutive invoice dates."""
    return build_vendor_timeline(invoices).select(
        VENDOR,
        "invoice_date",
        "invoice_count",
        "previous_date",
        "gap_days",
        "gap_months",
    )


def compute_day_frequency(invoices: DataFrame) -> DataFrame:
    """Rank each vendor's days of the month by invoice count. Rank 1 is the usual billing day."""
    frequency_window = Window.partitionBy(VENDOR).orderBy(
        desc("invoice_count"), "day_of_month"
    )
    return (
        invoices.groupBy(VENDOR, day("invoice_date").alias("day_of_month"))
        .agg(count("*").alias("invoice_count"))
        .withColumn("day_rank", row_number().over(frequency_window))
    )


def build_billing_profile(invoices: DataFrame) -> DataFrame:
    """Summarize each vendor's volume, date range, billed periods, usual day and exact median gap."""
    is_first_in_quarter = ~quarter_diff("previous_date", "invoice_date").eqNullSafe(0)
    return (
        build_vendor_timeline(invoices)
        .groupBy(VENDOR)
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            sum_amounts("day_spend").alias("spend"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            count_if("opens_month").cast("int").alias("billed_months"),
            count_if(is_first_in_quarter).cast("int").alias("billed_quarters"),
            F.min("usual_day").alias("usual_day"),
            median("gap_days").alias("median_gap_days"),
        )
    )


def build_period_calendar(
    invoices: DataFrame, settings: RuleSettings = WHOLE_CALENDAR_RULE_SETTINGS
) -> DataFrame:
    """Build each vendor's gap-filled months and quarters, through one period past its last invoice.

    ``prior_billed`` counts the billed periods in the lookback window defined by ``settings``. Each
    billed period is exploded to generate the unbilled periods after it, avoiding a calendar join.
    """
    period_window = Window.partitionBy(VENDOR, "grain").orderBy("period_start")
    period_months = col("months_long")
    step = col("step")
    periods_to_next = (month_diff("period_start", "next_billed") / period_months).cast(
        "int"
    )

    def count_prior_billed(lookback: int) -> Column:
        return (
            count("first_invoice_date")
            .over(period_window.rowsBetween(-lookback, -1))
            .cast("int")
        )

    prior_billed = when(
        col("grain") == "month", count_prior_billed(settings.months_required)
    ).otherwise(count_prior_billed(settings.quarters_required))
    return (
        _get_billed_periods(invoices)
        .withColumn("next_billed", lead("period_start").over(period_window))
        .withColumn("step", explode_range(coalesce(periods_to_next - 1, lit(1))))
        .select(
            VENDOR,
            "grain",
            add_months("period_start", step * period_months).alias("period_start"),
            when(step == 0, col("invoice_count")).otherwise(0).alias("invoice_count"),
            when(step == 0, col("first_invoice_date")).alias("first_invoice_date"),
        )
        .withColumn("prior_billed", prior_billed)
    )


def find_longest_streaks(invoices: DataFrame) -> DataFrame:
    """Return every maximal run of consecutive billed months per vendor, and the gap after each."""
    first_month = add_months("invoice_month", 1 - col("months_in_a_row"))
    return (
        build_monthly_timeline(invoices)
        .groupBy(VENDOR, first_month.alias("first_month"))
        .agg(
            F.max("invoice_month").alias("last_month"),
            F.max("months_in_a_row").alias("month_count"),
            sum_amounts("day_spend").alias("spend"),
            max_by(col("months_to_next") - 1, "invoice_month").alias("pause_months"),
        )
    )


def compute_usual_day_history(invoices: DataFrame) -> DataFrame:
    """Compute each vendor's usual billing day as of each billed month, and flag when it changes.

    Running counts never decrease, so the maximum seen up to a month is the current count of the
    most frequent day as of that month.
    """
    day_of_month_window = Window.partitionBy(VENDOR, "day_of_month").orderBy(
        "invoice_date"
    )
    has_shifted = col("usual_day") != lag("usual_day").over(vendor_month_window())
    cumulative_columns = {
        "usual_day": most_frequent_day("count_so_far", vendor_month_window()),
        "day_count": F.max("count_so_far").over(vendor_month_window()),
        "invoice_count": F.sum("invoice_count").over(vendor_month_window()),
    }
    return (
        build_vendor_timeline(invoices)
        .withColumn("count_so_far", F.sum("invoice_count").over(day_of_month_window))
        .withColumns(cumulative_columns)
        .filter("closes_month")
        .withColumn("shifted", coalesce(has_shifted, lit(False)))
        .select(VENDOR, "invoice_month", *cumulative_columns, "shifted")
    )


def dormant_vendors(
    invoices: DataFrame,
    directory: DataFrame,
    as_of_date: date,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Return vendors past the lapse threshold on ``as_of_date``, with their final year's spend."""
    return (
        aggregate_billing_days(invoices.filter(col("invoice_date") <= as_of_date))
        .withColumn("last_date", F.max("invoice_date").over(Window.partitionBy(VENDOR)))
        .withColumn("silent_days", datediff(lit(as_of_date), "last_date"))
        .filter(col("silent_days") > settings.lapse_days)
        .filter(datediff("last_date", "invoice_date") <= settings.trailing_days)
        .groupBy(VENDOR, "last_date", "silent_days")
        .agg(sum_amounts("day_spend").alias("final_year_spend"))
        .join(directory, VENDOR, "left")
        .select(VENDOR, "vendor_name", "last_date", "silent_days", "final_year_spend")
    )


def _get_billed_periods(invoices: DataFrame) -> DataFrame:
    """Return billed months and quarters per vendor, partitioned by vendor for downstream windows."""
    month = col("invoice_month")
    grain_variants = explode_variants(
        {"grain": "month", "months_long": 1, "period_start": month},
        {"grain": "quarter", "months_long": 3, "period_start": trunc(month, "quarter")},
    )
    return (
        repartition_by_keys(aggregate_monthly_totals(invoices), VENDOR)
        .select("*", grain_variants)
        .groupBy(VENDOR, "grain", "months_long", "period_start")
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            F.min("first_invoice_date").alias("first_invoice_date"),
        )
    )
