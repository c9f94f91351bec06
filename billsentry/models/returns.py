"""Predict whether a monthly vendor that missed a month will resume billing or has churned."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
)

from billsentry.functions.periods import next_month_start
from billsentry.models.fitting import as_features, clip, log_magnitude, with_probability
from billsentry.operators.timeline import vendor_month_window, build_monthly_timeline
from billsentry.operators.vendor_rules import misses_next_month
from billsentry.settings import RuleSettings
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize

RETURN_MONTHS = 3
REG_PARAM = 1e-3


def return_probability(
    invoices: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Predict a monthly vendor's return probability for each missed month in the inclusive range.

    A vendor returns if it bills in any of the next three months. The model trains on examples whose
    outcome was known before ``start_date``. Features use only data from before the missed month:
    earlier billing gaps, history length, and declining spend or a large final settlement.
    """
    features = _features()
    label = when(col("months_to_next") <= RETURN_MONTHS + 1, 1).otherwise(0)
    examples = materialize(
        build_monthly_timeline(invoices)
        .withColumns(_cumulative_history())
        .filter(misses_next_month(RuleSettings(whole_calendar=True)))
        .select(
            VENDOR,
            next_month_start("invoice_date").alias("missed_month"),
            label.alias("label"),
            lit(1).alias("weight"),
            *as_features(features),
        )
    )
    train_df = examples.filter(add_months("missed_month", RETURN_MONTHS) < start_date)
    inference_df = examples.filter(col("missed_month").between(start_date, end_date))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    scored_df = with_probability(
        inference_df, "return_probability", train_df, assembler, REG_PARAM
    )
    return scored_df.select(VENDOR, "missed_month", "return_probability")


def _cumulative_history() -> dict[str, Column]:
    """Return running vendor aggregates through the current month. Size columns use log spend."""
    log_spend = log_magnitude("day_spend")
    history_window = vendor_month_window()
    return {
        "size": log_spend,
        "billed_months": count("*").over(history_window),
        "invoices": F.sum("invoice_count").over(history_window),
        "pauses": count_if(col("gap_months") > 1).over(history_window),
        "mean_size": avg(log_spend).over(history_window),
        "size_spread": stddev_pop(log_spend).over(history_window),
        "recent_size": avg(log_spend).over(
            history_window.rowsBetween(-1, Window.currentRow)
        ),
    }


def _features() -> dict[str, Column]:
    billed_months = col("billed_months")
    log_deviation = col("size") - col("mean_size")
    return {
        "history": log(billed_months),
        "came_back_before": col("pauses") > 0,
        "pause_share": col("pauses") / billed_months,
        "last_month_low": clip(-log_deviation, 0, 1),
        "last_month_doubled": clip(log_deviation - log(lit(2)), 0, 2),
        "tapering": clip(col("mean_size") - col("recent_size"), 0, 1),
        "unevenness": clip(col("size_spread"), 0, 2),
        "busyness": log(col("invoices") / billed_months),
    }
