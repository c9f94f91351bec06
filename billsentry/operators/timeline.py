"""Build vendor billing timelines: one row per vendor and invoice date, with the rules' features.

Invoices are first aggregated by vendor and day, with partial aggregation before the shuffle. This
limits each vendor to one row per calendar day, so windows partitioned by vendor are safe from skew.
All windows share one additional shuffle, and Spark prunes those whose columns are unused.

A timeline adds these columns to the output of ``aggregate_billing_days``:

``invoice_month``, ``month_offset``, ``day_of_month``
    The month's start date, that date as days since the Unix epoch, and the day of the month.
``previous_date``, ``next_date``
    The vendor's previous and next invoice dates, null if there is none.
``gap_days``, ``gap_months``, ``months_to_next``
    The days and calendar months since the previous date, and the calendar months until the next.
``opens_month``, ``closes_month``
    Whether the row is the vendor's first or last billing day of the month, respectively.
``usual_day``
    The vendor's most frequent invoice day of month over its full history, ties to the earliest.
``watched_from``, ``watched_through``
    The first and last billed months when sorted as unpadded strings; see ``RuleSettings``.
``months_in_a_row``, ``quarters_in_a_row``
    The number of consecutive billed periods up to and including the current one.
``month_spend``, ``frame_spend``, ``frame_months``
    The month's total spend, and the spend and month count of its trailing frame: the current month
    and the billed months that start up to ``trailing_days`` before it.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    unix_date,
    when,
)

from billsentry.functions.money import TOTAL_TYPE
from billsentry.functions.periods import (
    month_index,
    month_start,
    month_diff,
    quarter_index,
    quarter_diff,
    unpadded_month,
)
from billsentry.operators.skew import repartition_by_keys
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR


def aggregate_billing_days(invoices: DataFrame) -> DataFrame:
    """Compute ``invoice_count``, ``day_spend`` and ``first_invoice_id`` per vendor and date."""
    return invoices.groupBy(VENDOR, "invoice_date").agg(
        count("*").alias("invoice_count"),
        F.sum("total_amount").alias("day_spend"),
        F.min("invoice_id").alias("first_invoice_id"),
    )


def aggregate_monthly_totals(invoices: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute spend, invoice count and first invoice date per vendor, month and ``extra_keys``."""
    return invoices.groupBy(
        *extra_keys, VENDOR, month_start("invoice_date").alias("invoice_month")
    ).agg(
        F.sum("total_amount").alias("spend"),
        count("*").alias("invoice_count"),
        F.min("invoice_date").alias("first_invoice_date"),
    )


def build_vendor_timeline(
    invoices: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Build the daily vendor timeline from cleaned invoices."""
    return build_timeline_from_days(aggregate_billing_days(invoices), settings)


def build_monthly_timeline(
    invoices: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Build a timeline with one row per vendor and billed month, when daily grain is not needed."""
    truncated_invoices = invoices.withColumn(
        "invoice_date", month_start("invoice_date")
    )
    return build_vendor_timeline(truncated_invoices, settings)


def build_timeline_from_days(
    days: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Build a timeline from rows with the output schema of ``aggregate_billing_days``."""
    return (
        repartition_by_keys(days, VENDOR)
        .withColumns(_calendar_columns())
        .withColumns(_adjacent_date_columns() | _billing_pattern_columns())
        .withColumns(gaps() | _month_boundary_columns())
        .withColumns(
            _streak_columns()
            | _month_spend_columns()
            | trailing_frame(settings.trailing_days)
        )
    )


def vendor_month_window() -> WindowSpec:
    """Return a per-vendor window ordered by month, whose default frame runs through month end."""
    return Window.partitionBy(VENDOR).orderBy("month_offset")


def vendor_day_window() -> WindowSpec:
    """Return a per-vendor window ordered by day, sharing its sort with ``vendor_month_window``."""
    return Window.partitionBy(VENDOR).orderBy("month_offset", "invoice_date")


def most_frequent_day(frequency_col: str, window: WindowSpec) -> Column:
    """Return the most frequent ``day_of_month`` in a window, breaking ties by earliest day.

    Frequency and day are packed into one number, which is much cheaper to compare than a struct.
    """
    sort_key = col("day_of_month") - 32 * col(frequency_col)
    return pmod(F.min(sort_key).over(window), 32).cast("int")


# Columns are immutable and take many JVM calls to build, so each set of expressions is cached.
@cache
def trailing_frame(days: int) -> dict[str, Column]:
    """Return ``frame_spend`` and ``frame_months`` for a lookback of ``days`` days."""
    return {
        "frame_spend": _trailing_sum(col("day_spend"), days),
        "frame_months": _trailing_sum(col("opens_month").cast("int"), days).cast("int"),
    }


@cache
def gaps() -> dict[str, Column]:
    """Return ``gap_days`` and ``gap_months`` between ``previous_date`` and ``invoice_date``."""
    return {
        "gap_days": datediff("invoice_date", "previous_date"),
        "gap_months": month_diff("previous_date", "invoice_date"),
    }


@cache
def _calendar_columns() -> dict[str, Column]:
    month = month_start("invoice_date")
    day = F.day("invoice_date")
    return {
        "invoice_month": month,
        "month_offset": unix_date(month).cast("bigint"),
        "day_of_month": day,
        "day_frequency": F.sum("invoice_count").over(Window.partitionBy(VENDOR, day)),
    }


@cache
def _adjacent_date_columns() -> dict[str, Column]:
    return {
        "previous_date": lag("invoice_date").over(vendor_day_window()),
        "next_date": lead("invoice_date").over(vendor_day_window()),
    }


@cache
def _billing_pattern_columns() -> dict[str, Column]:
    full_history_window = vendor_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month_label = unpadded_month(col("invoice_month"))
    return {
        "usual_day": most_frequent_day("day_frequency", full_history_window),
        "watched_from": min_by("invoice_month", month_label).over(full_history_window),
        "watched_through": max_by("invoice_month", month_label).over(
            full_history_window
        ),
    }


@cache
def _month_boundary_columns() -> dict[str, Column]:
    months_to_next = month_diff("invoice_date", "next_date")
    return {
        "months_to_next": months_to_next,
        "opens_month": ~gaps()["gap_months"].eqNullSafe(0),
        "closes_month": ~months_to_next.eqNullSafe(0),
    }


@cache
def _streak_columns() -> dict[str, Column]:
    def streak_length(period_index: Column, gap: Column) -> Column:
        streak_start = when(gap <= 1, None).otherwise(period_index)
        return period_index - F.max(streak_start).over(vendor_month_window()) + 1

    gap_quarters = quarter_diff("previous_date", "invoice_date")
    return {
        "months_in_a_row": streak_length(
            month_index("invoice_date"), col("gap_months")
        ),
        "quarters_in_a_row": streak_length(quarter_index("invoice_date"), gap_quarters),
    }


@cache
def _month_spend_columns() -> dict[str, Column]:
    current_month_window = vendor_month_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return {
        "month_spend": F.sum("day_spend").over(current_month_window).cast(TOTAL_TYPE)
    }


def _trailing_sum(value: Column, days: int) -> Column:
    """Subtract two running sums, so cost is independent of lookback, unlike a sliding frame."""
    preceding_window = vendor_month_window().rangeBetween(
        Window.unboundedPreceding, -days - 1
    )
    return F.sum(value).over(vendor_month_window()) - coalesce(
        F.sum(value).over(preceding_window), lit(0)
    )
