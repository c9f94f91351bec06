"""Anomaly scoring for monthly vendor spend, without fixed tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, greatest, lit, log1p, median

from billsentry.functions.periods import month_index
from billsentry.models.fitting import clip
from billsentry.operators.skew import salted_join_summary
from billsentry.operators.timeline import aggregate_monthly_totals
from billsentry.reports.alert_counts import with_category
from billsentry.sources.schemas import VENDOR, VENDOR_MONTH_KEY
from billsentry.storage.scratch import materialize

# Clip log-spend deviations to this limit during fitting, so spikes do not distort the fit.
MAX_DEVIATION = 1.0
# Clip the offset from a vendor's median month too, to limit the leverage of a mistyped year.
MAX_YEARS = 3.0
# Prior strengths: the evidence needed to move an estimate halfway from its prior. Units are
# vendor-months for category seasonality, squared years for trend, and months for vendor spread.
SEASON_PRIOR = 10
TREND_PRIOR = 2
SPREAD_PRIOR = 4
# Keeps the first small price change of a fixed-price vendor from scoring as extreme.
MIN_SPREAD = 0.05
# Scale factors from median and mean absolute deviation to standard deviation, assuming normality.
_MEDIAN_TO_SPREAD = 1.4826
_MEAN_TO_SPREAD = 1.2533


def anomaly_scores(invoices: DataFrame, directory: DataFrame) -> DataFrame:
    """Return ``spend``, ``expected_spend`` and ``anomaly_score`` for each vendor-month.

    Expected log spend is the vendor's median plus its category's seasonal effect plus a trend. The
    score is the signed residual in robust standard deviations; magnitudes above about 4 warrant
    review. Vendor trend and spread are shrunk toward the category estimates, less so as the
    vendor's history grows. A month with a net credit is scored as zero spend.
    """
    monthly_spend = materialize(_centred_months(invoices, directory))

    years = col("years")
    residual = col("residual")
    peer_residual = col("deviation") - col("season_effect") - col("peer_trend") * years
    sum_xy = _over_vendor(
        F.sum(years * clip(peer_residual, -MAX_DEVIATION, MAX_DEVIATION))
    )
    vendor_trend = sum_xy / (_over_vendor(F.sum(years * years)) + TREND_PRIOR)

    degrees_of_freedom = _over_vendor(count("*")) - 1
    vendor_weight = degrees_of_freedom / (degrees_of_freedom + SPREAD_PRIOR)
    vendor_spread = _MEDIAN_TO_SPREAD * _over_vendor(median(F.abs(residual)))
    spread = vendor_weight * vendor_spread + (1 - vendor_weight) * col("peer_spread")
    return (
        salted_join_summary(
            monthly_spend, _category_effects(monthly_spend), ["category", "season"]
        )
        .withColumn("residual", peer_residual - vendor_trend * years)
        .select(
            *VENDOR_MONTH_KEY,
            "category",
            "spend",
            greatest(expm1(col("log_spend") - residual), lit(0.0)).alias(
                "expected_spend"
            ),
            (residual / greatest(spread, lit(MIN_SPREAD))).alias("anomaly_score"),
        )
    )


def _centred_months(invoices: DataFrame, directory: DataFrame) -> DataFrame:
    """Centre monthly log spend (``deviation``) and time (``years``) on each vendor's medians."""
    log_spend = log1p(greatest(col("spend").cast("double"), lit(0.0)))
    month = month_index("invoice_month")
    years = (month - _over_vendor(median(month))) / 12
    return with_category(aggregate_monthly_totals(invoices), directory).select(
        *VENDOR_MONTH_KEY,
        "category",
        "spend",
        log_spend.alias("log_spend"),
        F.month("invoice_month").alias("season"),
        (log_spend - _over_vendor(median(log_spend))).alias("deviation"),
        clip(years, -MAX_YEARS, MAX_YEARS).alias("years"),
    )


def _category_effects(monthly_spend: DataFrame) -> DataFrame:
    """Estimate each category's ``peer_trend``, ``peer_spread`` and monthly ``season_effect``."""
    years = col("years")
    deviation = clip(col("deviation"), -MAX_DEVIATION, MAX_DEVIATION)

    def sum_over_category(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("category"))

    return (
        monthly_spend.groupBy("category", "season")
        .agg(
            count("*").alias("row_count"),
            F.sum(deviation).alias("total"),
            F.sum(F.abs(deviation)).alias("distance"),
            F.sum(years * deviation).alias("rise"),
            F.sum(years * years).alias("run"),
        )
        .select(
            "category",
            "season",
            "row_count",
            (col("total") / (col("row_count") + SEASON_PRIOR)).alias("season_effect"),
            (
                sum_over_category("rise") / (sum_over_category("run") + TREND_PRIOR)
            ).alias("peer_trend"),
            (
                _MEAN_TO_SPREAD
                * sum_over_category("distance")
                / sum_over_category("row_count")
            ).alias("peer_spread"),
        )
    )


def _over_vendor(aggregate: Column) -> Column:
    """Apply an aggregate over a per-vendor window, which is bounded at one row per month."""
    return aggregate.over(Window.partitionBy(VENDOR))
