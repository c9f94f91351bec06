"""The four vendor history rules, expressed as predicates on timeline rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    date_add,
    least,
    lit,
    quarter,
    transform,
    when,
)

from billsentry.functions.money import divide_half_even
from billsentry.functions.periods import (
    days_to_month_end,
    next_month_start,
    next_quarter_start,
    quarter_diff,
)
from billsentry.operators.findings import (
    LARGE_INCREASE,
    MISSING_MONTH,
    MISSING_QUARTER,
    VENDOR_NOT_SEEN,
    Rule,
    Trigger,
    evaluate_triggers,
)
from billsentry.settings import (
    STANDARD_RULE_SETTINGS,
    RowSettings,
    SpikeTier,
    Thresholds,
)

VENDOR_RULES = (VENDOR_NOT_SEEN, LARGE_INCREASE, MISSING_MONTH, MISSING_QUARTER)


def compute_vendor_findings(
    timeline: DataFrame,
    settings: Thresholds = STANDARD_RULE_SETTINGS,
    rules: Sequence[Rule] = VENDOR_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute findings for ``rules``. The timeline only needs the columns those rules read."""
    return evaluate_triggers(
        timeline, [vendor_trigger(rule, settings) for rule in rules], keep
    )


@lru_cache
def vendor_trigger(
    rule: Rule, settings: Thresholds = STANDARD_RULE_SETTINGS
) -> Trigger:
    """Build the trigger for one of ``VENDOR_RULES`` as column expressions over a timeline."""
    builders = {
        VENDOR_NOT_SEEN: _vendor_not_seen_trigger,
        LARGE_INCREASE: _large_increase_trigger,
        MISSING_MONTH: _missing_month_trigger,
        MISSING_QUARTER: _missing_quarter_trigger,
    }
    return builders[rule](settings)


def exceeds_lapse_threshold(settings: Thresholds = STANDARD_RULE_SETTINGS) -> Column:
    """Check whether the gap since the vendor's previous invoice date exceeds ``lapse_days``."""
    return coalesce(col("gap_days") > settings.lapse_days, lit(False))


def is_large_increase(
    spend: Column, total: Column, month_count: Column, settings: Thresholds
) -> Column:
    """Check whether ``spend`` exceeds a spike tier relative to the mean ``total / month_count``.

    Uses the lowest percentage among tiers whose minimum spend is exceeded. Cross-multiplying avoids
    division and keeps the comparison exact. Always false when the mean is zero or negative.
    """
    exceeds_threshold = (
        100 * (spend * month_count - total)
        > _spike_threshold_percent(spend, settings) * total
    )
    return coalesce((total > 0) & exceeds_threshold, lit(False))


def in_spike_month(settings: Thresholds = STANDARD_RULE_SETTINGS) -> Column:
    """Check whether the row's monthly spend is a large increase over its trailing mean."""
    spend = col("month_spend")
    total = col("frame_spend")
    month_count = col("frame_months")
    return is_large_increase(spend, total, month_count, settings)


def misses_next_month(settings: Thresholds = STANDARD_RULE_SETTINGS) -> Column:
    """Check whether the row is the last billing day before a month missing an expected invoice."""
    has_required_streak = col("months_in_a_row") >= settings.months_required
    is_monitored = lit(settings.whole_calendar) | is_next_month_monitored()
    return (
        _skips_next_period(col("months_to_next")) & has_required_streak & is_monitored
    )


def is_next_month_monitored() -> Column:
    """Check whether the standard missing-month rule covers the month after ``invoice_month``."""
    return col("invoice_month").between(col("watched_from"), col("watched_through"))


def misses_next_quarter(settings: Thresholds = STANDARD_RULE_SETTINGS) -> Column:
    """Check whether the row is the last billing day before a quarter missing an expected invoice."""
    has_required_streak = col("quarters_in_a_row") >= settings.quarters_required
    streak_fits_in_year = quarter("invoice_date") % 4 >= settings.quarters_required
    is_monitored = lit(settings.whole_calendar) | streak_fits_in_year
    return (
        _skips_next_period(quarter_diff("invoice_date", "next_date"))
        & has_required_streak
        & is_monitored
    )


def _spike_threshold_percent(spend: Column, settings: Thresholds) -> Column:
    """Return the lowest percentage among tiers whose minimum spend is exceeded, or null if none."""

    def tier_percent(tier: SpikeTier | Column) -> Column:
        return when(spend > tier.min_spend, tier.min_percent)

    if isinstance(settings, RowSettings):
        return array_min(transform(settings.spike_tiers, tier_percent))
    return reduce(least, map(tier_percent, settings.spike_tiers), lit(None).cast("int"))


def _skips_next_period(periods_to_next: Column) -> Column:
    """Check whether the next period is unbilled, including the one after a vendor's last invoice."""
    return coalesce(periods_to_next > 1, lit(True))


def _vendor_not_seen_trigger(settings: Thresholds) -> Trigger:
    finding_columns = {
        "alert_day": col("invoice_date"),
        "invoice_id": col("first_invoice_id"),
        "silent_months": col("gap_months"),
    }
    return Trigger(VENDOR_NOT_SEEN, exceeds_lapse_threshold(settings), finding_columns)


def _large_increase_trigger(settings: Thresholds) -> Trigger:
    total = col("frame_spend")
    month_count = col("frame_months")
    excess_numerator = col("month_spend") * month_count - total
    finding_columns = {
        "alert_day": col("invoice_month"),
        "excess_spend": divide_half_even(excess_numerator, month_count),
        "excess_percent": divide_half_even(100 * excess_numerator, total),
    }
    return Trigger(
        LARGE_INCREASE, col("closes_month") & in_spike_month(settings), finding_columns
    )


def _missing_month_trigger(settings: Thresholds) -> Trigger:
    return _missing_period_trigger(
        MISSING_MONTH, misses_next_month(settings), next_month_start("invoice_date")
    )


def _missing_quarter_trigger(settings: Thresholds) -> Trigger:
    period_start = next_quarter_start("invoice_date")
    return _missing_period_trigger(
        MISSING_QUARTER, misses_next_quarter(settings), period_start
    )


def _missing_period_trigger(
    rule: Rule, is_missed: Column, period_start: Column
) -> Trigger:
    """Build a trigger that alerts from ``usual_day`` to the end of a missed period's first month."""
    usual_day = col("usual_day")
    day_count = days_to_month_end(usual_day, period_start)
    finding_columns = {
        "alert_day": date_add(period_start, usual_day - 1),
        "day_count": day_count,
        "usual_day": usual_day,
    }
    return Trigger(rule, is_missed & (day_count > 0), finding_columns)
