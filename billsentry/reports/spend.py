"""Monthly spend reports: trailing mean comparison, spike onset and a spike-free baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    concat,
    datediff,
    inline,
    min_by,
    sort_array,
    struct,
    try_divide,
)

from billsentry.functions.columns import alias_columns
from billsentry.functions.money import TOTAL_TYPE, WIDEST_TYPE
from billsentry.operators.skew import repartition_by_keys
from billsentry.operators.timeline import (
    aggregate_monthly_totals,
    build_monthly_timeline,
    build_vendor_timeline,
)
from billsentry.operators.vendor_rules import is_large_increase
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR

_SCORED_MONTHS_TYPE = f"""array<struct<
    invoice_month: date, spend: {TOTAL_TYPE}, frame_months: int, baseline: double,
    is_spike: boolean>>"""


def increase_rate() -> Column:
    """Return (spend - mean) / mean for each timeline row, or null if the mean is 0."""
    frame_spend = col("frame_spend")
    excess = col("month_spend") * col("frame_months") - frame_spend
    # Adding zero normalizes the -0.0 produced by an unchanged negative spend to 0.0.
    return try_divide(excess.cast("double"), frame_spend.cast("double")) + 0.0


def compute_monthly_spend(
    invoices: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Return spend and its trailing mean per vendor-month. Unbilled months are not zero-filled."""
    return build_monthly_timeline(invoices, settings).select(
        VENDOR,
        "invoice_month",
        col("month_spend").alias("spend"),
        "frame_months",
        (col("frame_spend").cast("double") / col("frame_months")).alias(
            "trailing_mean"
        ),
        increase_rate().alias("increase_rate"),
    )


def find_spike_onset(
    invoices: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Return the first date in each vendor-month on which month-to-date spend was a spike.

    ``still_fires`` is false if credits later in the month reversed the increase.
    """
    month_window = Window.partitionBy(VENDOR, "month_offset").orderBy("invoice_date")
    running_spend = col("spend_so_far")
    running_frame_spend = col("frame_spend") - col("month_spend") + running_spend
    return (
        build_vendor_timeline(invoices, settings)
        .withColumn(
            "spend_so_far", F.sum("day_spend").over(month_window).cast(TOTAL_TYPE)
        )
        .filter(
            is_large_increase(
                running_spend, running_frame_spend, col("frame_months"), settings
            )
        )
        .groupBy(VENDOR, "invoice_month")
        .agg(
            F.min("invoice_date").alias("onset_date"),
            min_by(running_spend, "invoice_date").alias("onset_spend"),
            F.min("month_spend").alias("month_spend"),
            bool_or("closes_month").alias("still_fires"),
        )
    )


def spike_free_baseline(
    invoices: DataFrame, settings: RuleSettings = STANDARD_RULE_SETTINGS
) -> DataFrame:
    """Score each vendor-month against a trailing mean that excludes earlier spikes.

    Each result depends on the previous ones, which a window function cannot express. Instead, each
    vendor's monthly totals are collected into an array and folded in order inside the JVM. The
    array size is bounded by the number of calendar months.
    """
    history = sort_array(collect_list(struct("invoice_month", "spend")))
    scored_months = aggregate(
        "history",
        array().cast(_SCORED_MONTHS_TYPE),
        lambda acc, month: concat(acc, array(_score_month(month, acc, settings))),
    )
    return (
        repartition_by_keys(aggregate_monthly_totals(invoices), VENDOR)
        .groupBy(VENDOR)
        .agg(history.alias("history"))
        .select(VENDOR, inline(scored_months))
    )


def _score_month(month: Column, prior_months: Column, settings: RuleSettings) -> Column:
    """Build one ``_SCORED_MONTHS_TYPE`` element, given the previously scored months."""

    def is_baseline_month(prior: Column) -> Column:
        in_window = (
            datediff(month.invoice_month, prior.invoice_month) <= settings.trailing_days
        )
        return in_window & ~prior.is_spike

    def add_to_frame(frame: Column, prior: Column) -> Column:
        return struct(
            *alias_columns(total=frame.total + prior.spend, months=frame.months + 1)
        )

    def build_scored_month(frame: Column) -> Column:
        return struct(
            *alias_columns(
                invoice_month=month.invoice_month,
                spend=month.spend,
                frame_months=frame.months,
                baseline=frame.total.cast("double") / frame.months,
                is_spike=is_large_increase(
                    month.spend, frame.total, frame.months, settings
                ),
            )
        )

    initial_frame = struct(
        *alias_columns(total=month.spend.cast(WIDEST_TYPE), months=1)
    )
    return aggregate(
        F.filter(prior_months, is_baseline_month),
        initial_frame,
        add_to_frame,
        build_scored_month,
    )
