"""Forecasts of each vendor's spend and next invoice date.

Both models are fitted by rolling-origin backtesting. Vendors are snapshotted at evenly spaced
forecast *origins* across their history, labelled with actual outcomes, and grouped into cohorts.
Cohort keys have low cardinality, so the fitted table has a few hundred rows at most and can be
broadcast. Gaps are collected from each vendor's timeline, which has at most one row per day.
Data dated on or after the cutoff is excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    max_by,
    median,
    mode,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from billsentry.functions.columns import explode_variants
from billsentry.functions.money import sum_amounts
from billsentry.functions.periods import day_in_month, month_start, month_diff
from billsentry.models.fitting import clip, cohort_medians
from billsentry.operators.timeline import build_monthly_timeline, build_vendor_timeline
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize

DAYS_PER_MONTH = 30.44

# Caps on cohort keys and outcomes. Vendors beyond these limits behave similarly.
MAX_CADENCE_MONTHS = 13
MAX_MISSED_CYCLES = 2
MAX_PERCENT_OF_TYPICAL = 500


def forecast_spend(invoices: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Forecast ``months`` months of spend from ``cutoff`` for vendors active in the prior year.

    Each forecast is the vendor's typical monthly spend times a fitted percentage. The percentage
    depends on billing cadence, regularity, missed cycles, and whether an invoice is expected that
    month: near 100 for a quarterly vendor's next billing month, and 0 for the months in between.
    """
    if cutoff.day != 1:
        raise ValueError(f"the cutoff has to be the first day of a month, not {cutoff}")
    cohort_cols = ["cadence", "steady", "beats_missed", "on_beat"]
    typical_spend = col("typical")
    snapshots = (
        materialize(_spend_snapshots(invoices, cutoff, months))
        .select("*", posexplode("followed").alias("step", "actual"))
        .withColumn(
            "on_beat", (col("silent_months") + col("step")) % col("cadence") == 0
        )
    )
    percent_of_typical = clip(
        rint(100 * col("actual") / typical_spend), 0, MAX_PERCENT_OF_TYPICAL
    )
    backtests = snapshots.filter((col("origin") < cutoff) & (typical_spend > 0))
    cohort_stats = cohort_medians(
        backtests.withColumn("outcome", percent_of_typical), cohort_cols
    )
    percent = coalesce("median", when(col("on_beat"), 100).otherwise(0))
    return (
        snapshots.filter(col("origin") == cutoff)
        .join(broadcast(cohort_stats), cohort_cols, "left")
        .select(
            VENDOR,
            add_months("origin", col("step")).alias("forecast_month"),
            "prior_year_spend",
            (coalesce(typical_spend, lit(0.0)) * percent / 100).alias("forecast_spend"),
        )
    )


def forecast_next_invoice(
    invoices: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Predict the next invoice date on or after ``cutoff``, assuming one falls within ``months``.

    Covers vendors with at least three invoice dates. Each prediction is an anchor date plus a
    fitted offset in days. Each cohort uses the anchor with the lower backtest error: the vendor's
    next expected billing date or, for irregular billing, the cutoff itself.
    """
    cohort_cols = ["by_calendar", "steady", "pace", "beats_missed"]
    snapshots = materialize(_date_snapshots(invoices, cutoff, months))
    anchor_variants = explode_variants(
        {"from_origin": False, "outcome": datediff("actual", "beat")},
        {"from_origin": True, "outcome": datediff("actual", "origin")},
    )
    backtests = snapshots.filter(col("actual") < add_months("origin", months))
    cohort_stats = (
        cohort_medians(
            backtests.select(*cohort_cols, anchor_variants),
            [*cohort_cols, "from_origin"],
        )
        .groupBy(cohort_cols)
        .agg(F.min(struct("mean_error", "from_origin", "median")).alias("best"))
    )
    anchor = when(col("best.from_origin"), col("origin")).otherwise(col("beat"))
    predicted_date = date_add(anchor, coalesce("best.median", lit(0)))
    return (
        snapshots.filter(col("origin") == cutoff)
        .join(broadcast(cohort_stats), cohort_cols, "left")
        .select(
            VENDOR,
            "last_date",
            greatest(predicted_date, "origin").alias("predicted_date"),
        )
    )


def _spend_snapshots(invoices: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Compute historical cadence and subsequent spend (``followed``) per vendor and origin."""
    month_offset = col("months_ahead")
    spend = col("day_spend").cast("double")
    in_prior_year = month_offset.between(-12, -1)
    actuals = (
        F.sum(when(month_offset == step, spend).otherwise(0.0))
        for step in range(months)
    )
    return (
        build_monthly_timeline(invoices.filter(col("invoice_date") < cutoff))
        .withColumn("origin", _explode_origins(cutoff, months))
        .withColumn("months_ahead", month_diff("origin", "invoice_month"))
        .groupBy(VENDOR, "origin")
        .agg(
            sum_amounts(when(in_prior_year, col("day_spend"))).alias(
                "prior_year_spend"
            ),
            median(when(in_prior_year & (spend > 0), spend)).alias("typical"),
            sort_array(collect_list(when(month_offset < 0, col("gap_months")))).alias(
                "gaps"
            ),
            F.min(when(month_offset < 0, -month_offset)).alias("silent_months"),
            array(*actuals).alias("followed"),
        )
        .filter(col("prior_year_spend").isNotNull())
        .withColumn("cadence", least(_gap_quartile(2), lit(MAX_CADENCE_MONTHS)))
        .withColumn(
            "steady", coalesce(_gap_quartile(1) == _gap_quartile(3), lit(False))
        )
        .withColumn(
            "beats_missed", _count_missed_cycles(col("silent_months"), col("cadence"))
        )
        .drop("gaps")
    )


def _date_snapshots(invoices: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Compute cadence and expected (``beat``) and ``actual`` next dates per vendor and origin."""
    gap_days = col("gap")
    gap_months = col("gap_months")
    calendar_drift_days = F.abs(gap_days - gap_months * DAYS_PER_MONTH)
    cadence_features = {
        "by_calendar": (gap_months > 0) & (calendar_drift_days <= 2 + gap_months),
        "steady": _gap_quartile(3) - _gap_quartile(1) <= 0.3 * gap_days,
        "pace": floor(log2(gap_days)),
        "beats_missed": _count_missed_cycles(datediff("origin", "last_date"), gap_days),
    }
    return (
        build_vendor_timeline(invoices.filter(col("invoice_date") < cutoff))
        .withColumn("origin", _explode_origins(cutoff, months))
        .filter(col("invoice_date") < col("origin"))
        .groupBy(VENDOR, "origin")
        .agg(
            F.max("invoice_date").alias("last_date"),
            max_by("next_date", "invoice_date").alias("actual"),
            sort_array(collect_list("gap_days")).alias("gaps"),
            mode("day_of_month", deterministic=True).alias("usual_day"),
        )
        .filter(size("gaps") >= 2)
        .withColumn("gap", _gap_quartile(2))
        .withColumn("gap_months", rint(gap_days / DAYS_PER_MONTH).cast("int"))
        .withColumns(cadence_features)
        .withColumn("beat", _next_expected_date())
        .drop("gaps")
    )


def _next_expected_date() -> Column:
    """Return the first billing date on or after the origin, using a cycle in months or days."""

    def round_up_to_cycle(elapsed: Column, cycle_length: Column) -> Column:
        return (greatest(ceil(elapsed / cycle_length), lit(1)) * cycle_length).cast(
            "int"
        )

    months = round_up_to_cycle(month_diff("last_date", "origin"), col("gap_months"))
    days = round_up_to_cycle(datediff("origin", "last_date"), col("gap"))
    calendar_date = day_in_month(
        col("usual_day"), add_months(month_start("last_date"), months)
    )
    return when(col("by_calendar"), calendar_date).otherwise(
        date_add("last_date", days)
    )


def _count_missed_cycles(elapsed: Column, cycle_length: Column) -> Column:
    return least(floor((elapsed - 1) / cycle_length), lit(MAX_MISSED_CYCLES))


def _explode_origins(cutoff: date, months: int) -> Column:
    """Explode into one row per origin, from the cutoff back to the last before the row's date."""
    n_steps = ceil(month_diff("invoice_date", lit(cutoff)) / months).cast("int")
    steps = sequence(lit(0), n_steps)
    return explode(
        transform(steps, lambda step: add_months(lit(cutoff), -months * step))
    )


def _gap_quartile(quartile: int) -> Column:
    """Return the given quartile of the sorted ``gaps`` array, or null if it is empty."""
    return get("gaps", floor(((size("gaps") - 1) * quartile + 1) / 4).cast("int"))
