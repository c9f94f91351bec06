"""Tune the percentage thresholds of the large-increase rule against audit outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from billsentry.functions.columns import map_lookup, explode_range, alias_columns
from billsentry.functions.parsing import DATE
from billsentry.functions.periods import month_start
from billsentry.operators.timeline import build_monthly_timeline
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR, VENDOR_MONTH_KEY

MAX_CANDIDATE_PERCENT = 1200


def get_latest_audit_outcomes(audits: DataFrame) -> DataFrame:
    """Return the ``overcharged`` flag from the latest closed audit of each vendor-month."""
    latest_outcome = max_by(col("overcharged") == 1, struct("audited_at", "audit_id"))
    return (
        audits.filter(col("overcharged").isin(0, 1))
        .groupBy(
            VENDOR, month_start(DATE.parse("invoice_month")).alias("invoice_month")
        )
        .agg(latest_outcome.alias("overcharged"))
    )


def tune_tiers(
    invoices: DataFrame,
    audits: DataFrame,
    cutoff: date,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Fit each tier's threshold on months before ``cutoff`` and evaluate it on the rest.

    The lowest percentage with the fewest training errors is selected. A tier without training
    data keeps its configured threshold. Months are bucketed by the percentage at which they stop
    alerting, so all candidates can be evaluated with running sums over a small histogram.
    """
    is_overcharged = col("overcharged")
    is_train = col("invoice_month") < cutoff
    subsets = {
        "train_bad": is_train & is_overcharged,
        "train_fine": is_train & ~is_overcharged,
        "test_bad": ~is_train & is_overcharged,
        "test_fine": ~is_train & ~is_overcharged,
    }
    tier_window = Window.partitionBy("min_spend")
    higher_percent_window = tier_window.orderBy("percent").rowsBetween(
        1, Window.unboundedFollowing
    )
    configured_percent = map_lookup(col("min_spend"), dict(settings.spike_tiers))
    # The error count minus the number of overcharged months, which is constant across thresholds.
    error_score = col("firing_train_fine") - col("firing_train_bad")
    train_months = F.sum(col("train_bad") + col("train_fine"))
    candidate = when(
        col("percent") <= MAX_CANDIDATE_PERCENT, struct(error_score, "percent")
    )
    best_percent = F.min(candidate).over(tier_window).percent
    test_metrics = {
        f"{variant}_{outcome}": _count_at_percent(
            f"{variant}_percent", f"firing_{subset}"
        )
        for variant in ("written", "tuned")
        for outcome, subset in (("caught", "test_bad"), ("false", "test_fine"))
    }
    return (
        _get_audited_months(invoices, audits, settings)
        .unionByName(
            _build_threshold_grid(invoices, settings), allowMissingColumns=True
        )
        .groupBy("min_spend", "percent")
        .agg(
            *(
                count_if(condition).alias(subset)
                for subset, condition in subsets.items()
            )
        )
        .withColumns(
            {
                f"firing_{subset}": zeroifnull(
                    F.sum(subset).over(higher_percent_window)
                )
                for subset in subsets
            }
        )
        .withColumn("written_percent", configured_percent)
        .withColumn(
            "tuned_percent",
            when(train_months.over(tier_window) > 0, best_percent).otherwise(
                configured_percent
            ),
        )
        .groupBy("min_spend", "written_percent", "tuned_percent")
        .agg(
            train_months.alias("train_months"),
            F.sum(col("test_bad") + col("test_fine")).alias("test_months"),
            F.sum("test_bad").alias("test_overcharged"),
            *alias_columns(**test_metrics),
        )
    )


def _get_audited_months(
    invoices: DataFrame, audits: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Return audited months in a tier, with the lowest integer ``percent`` that raises no alert."""
    spend = col("month_spend")
    frame_spend = col("frame_spend")
    matching_tiers = (
        when(spend > tier.min_spend, tier.min_spend) for tier in settings.spike_tiers
    )
    excess = greatest(100 * (spend * col("frame_months") - frame_spend), lit(0))
    # Use the remainder to get an exact ceiling, since plain decimal division would round.
    percent = (excess - excess % frame_spend) / frame_spend + (
        excess % frame_spend > 0
    ).cast("int")
    return (
        build_monthly_timeline(invoices, settings)
        .withColumn("min_spend", array_max(array(*matching_tiers)))
        .filter((frame_spend > 0) & col("min_spend").isNotNull())
        .join(get_latest_audit_outcomes(audits), list(VENDOR_MONTH_KEY))
        .withColumn(
            "percent",
            least(percent, lit(_get_max_grid_percent(settings) + 1)).cast("int"),
        )
    )


def _build_threshold_grid(invoices: DataFrame, settings: RuleSettings) -> DataFrame:
    tier_min_spend = explode(lit([tier.min_spend for tier in settings.spike_tiers]))
    tiers = invoices.sparkSession.range(1, numPartitions=1).select(
        tier_min_spend.alias("min_spend")
    )
    return tiers.withColumn("percent", explode_range(_get_max_grid_percent(settings)))


def _get_max_grid_percent(settings: RuleSettings) -> int:
    return max(
        MAX_CANDIDATE_PERCENT, *(tier.min_percent for tier in settings.spike_tiers)
    )


def _count_at_percent(percent_column: str, count_column: str) -> Column:
    return F.max(when(col("percent") == col(percent_column), col(count_column)))
