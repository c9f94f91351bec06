"""Missing-invoice reports: missed periods, monitoring coverage, reminders and accruals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    day,
    last_day,
    lead,
    when,
)

from billsentry.functions.columns import explode_range, explode_variants
from billsentry.functions.money import TOTAL_TYPE
from billsentry.functions.periods import (
    day_in_month,
    days_to_month_end,
    next_month_start,
    next_quarter_start,
)
from billsentry.operators.timeline import (
    vendor_month_window,
    build_monthly_timeline,
    build_vendor_timeline,
)
from billsentry.operators.vendor_rules import (
    is_next_month_monitored,
    misses_next_month,
    misses_next_quarter,
)
from billsentry.settings import (
    STANDARD_RULE_SETTINGS,
    WHOLE_CALENDAR_RULE_SETTINGS,
    RuleSettings,
)
from billsentry.sources.schemas import VENDOR


def find_missed_periods(invoices: DataFrame) -> DataFrame:
    """Return one row per vendor and missed month or quarter, with the date billing resumed.

    Periods are detected with the whole-calendar rules. ``caught_as_written`` indicates whether the
    standard rules also detect the period. ``alert_days`` is 0 if the usual billing day does not
    exist in the period's first month.
    """
    next_month = {
        "grain": "month",
        "period_start": next_month_start("invoice_date"),
        "missed": misses_next_month(WHOLE_CALENDAR_RULE_SETTINGS),
        "caught_as_written": misses_next_month(STANDARD_RULE_SETTINGS),
    }
    next_quarter = {
        "grain": "quarter",
        "period_start": next_quarter_start("invoice_date"),
        "missed": misses_next_quarter(WHOLE_CALENDAR_RULE_SETTINGS),
        "caught_as_written": misses_next_quarter(STANDARD_RULE_SETTINGS),
    }
    return (
        build_vendor_timeline(invoices)
        .select(
            VENDOR, "usual_day", "next_date", explode_variants(next_month, next_quarter)
        )
        .filter("missed")
        .select(
            VENDOR,
            "grain",
            "period_start",
            "usual_day",
            days_to_month_end(col("usual_day"), "period_start").alias("alert_days"),
            "caught_as_written",
            col("next_date").alias("next_invoice_date"),
        )
    )


def compute_monitoring_coverage(invoices: DataFrame) -> DataFrame:
    """Return each vendor's range of billed months and the range the standard rule monitors.

    A missed month raises no standard alert if it follows one of the ``unwatched_months``. The
    monitored range is empty when ``watched_from`` is later than ``watched_through``.
    """
    return (
        build_monthly_timeline(invoices)
        .groupBy(VENDOR)
        .agg(
            F.min("invoice_month").alias("first_month"),
            F.max("invoice_month").alias("last_month"),
            F.min("watched_from").alias("watched_from"),
            F.min("watched_through").alias("watched_through"),
            count("*").alias("billed_months"),
            count_if(~is_next_month_monitored()).alias("unwatched_months"),
        )
    )


def build_overdue_reminders(
    invoices: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Return one row per day a monthly vendor's invoice is overdue, from its usual billing day.

    Unlike the missing-month rule, this also covers months in which the invoice is issued late.
    In that case, ``resolved_on`` is the invoice date.
    """
    usual_day = col("usual_day")
    expected_month = next_month_start("invoice_date")
    last_overdue_day = coalesce(day("resolved_on") - 1, day(last_day(expected_month)))
    reminder_date = day_in_month(usual_day + col("days_overdue"), expected_month)
    return (
        build_vendor_timeline(invoices)
        .filter(
            col("closes_month") & (col("months_in_a_row") >= settings.months_required)
        )
        .withColumn("resolved_on", when(col("months_to_next") == 1, col("next_date")))
        .filter(usual_day <= last_overdue_day)
        .withColumn("days_overdue", explode_range(last_overdue_day - usual_day))
        .withColumn("reminder_date", reminder_date)
        .select(VENDOR, "reminder_date", usual_day, "days_overdue", "resolved_on")
    )


def estimate_month_end_accruals(
    invoices: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Estimate the accrual for each month a monthly vendor missed, using its trailing mean spend.

    ``next_month_spend`` shows whether catch-up billing occurred in the following month.
    """
    lookback_months = settings.months_required
    missed_month = next_month_start("invoice_date")
    trailing_spend = F.sum("month_spend").over(
        vendor_month_window().rowsBetween(1 - lookback_months, Window.currentRow)
    )
    next_spend = lead("month_spend").over(vendor_month_window())
    accrual_columns = {
        "missed_month": missed_month,
        "accrual_amount": F.round(trailing_spend / lookback_months, 2).cast(TOTAL_TYPE),
        "expected_date": day_in_month(col("usual_day"), missed_month),
        "next_month_spend": when(col("months_to_next") == 2, next_spend),
    }
    return (
        build_vendor_timeline(invoices)
        .filter("closes_month")
        .withColumns(accrual_columns)
        .filter(misses_next_month(replace(settings, whole_calendar=True)))
        .select(VENDOR, *accrual_columns)
    )
