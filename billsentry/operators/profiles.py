"""Evaluate all rules with named threshold profiles: each vendor's own, or all for every vendor.

``profiles`` is a table of any size, with a ``profile_name`` and the fields of ``RuleSettings``. It
is joined to the timelines, so additional profiles need no additional invoice scans.
"""

from __future__ import annotations

from dataclasses import asdict, fields

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from billsentry.functions.columns import ColumnOrName, typed_literal, explode_range
from billsentry.functions.money import TOTAL_TYPE
from billsentry.operators.accrual import (
    get_accrual_candidates,
    evaluate_accrual_candidates,
)
from billsentry.operators.skew import find_hot_keys, salted_join
from billsentry.operators.timeline import vendor_day_window, build_vendor_timeline
from billsentry.operators.vendor_rules import compute_vendor_findings
from billsentry.session import shuffle_partitions
from billsentry.settings import STANDARD_RULE_SETTINGS, RowSettings
from billsentry.sources.schemas import VENDOR

_THRESHOLD_COLUMNS = [field.name for field in fields(RowSettings)]


def compute_findings_by_vendor_profile(
    invoices: DataFrame, lines: DataFrame, directory: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute findings using each vendor's thresholds, tagged with the applied ``profile_name``.

    ``directory`` maps vendors to profiles. Unlisted vendors and those with a null or unknown
    profile get the standard thresholds and a null ``profile_name``.
    """
    vendor_profiles = directory.select(VENDOR, "profile_name")
    profile_settings = _pack_profile_settings(profiles)
    vendor_settings = salted_join(vendor_profiles, profile_settings, ["profile_name"])
    defaults = asdict(STANDARD_RULE_SETTINGS) | {
        "spike_tiers": [tier._asdict() for tier in STANDARD_RULE_SETTINGS.spike_tiers]
    }
    effective_settings = coalesce(
        "settings", typed_literal(defaults, dict(profile_settings.dtypes)["settings"])
    )
    candidates = _get_profile_accrual_candidates(invoices, lines, profiles)
    hot_vendors = find_hot_keys(invoices, [VENDOR])
    return _apply_profile_rules(
        _build_timeline_with_months(invoices)
        .join(vendor_settings, VENDOR, "left")
        .withColumn("settings", effective_settings),
        salted_join(
            candidates, vendor_settings, [VENDOR], "left", hot_vendors
        ).withColumn("settings", effective_settings),
    )


def compute_findings_for_all_profiles(
    invoices: DataFrame, lines: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute findings for all vendors under every profile, tagged with ``profile_name``.

    Rows are hashed into buckets, and each bucket is joined with its own replica of the profiles.
    """
    num_buckets = shuffle_partitions(invoices.sparkSession)
    replicated = _pack_profile_settings(profiles).withColumn(
        "lane", explode_range(num_buckets - 1)
    )

    def cross_join_profiles(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        return df.withColumn("lane", pmod(F.hash(*keys), lit(num_buckets))).join(
            replicated, "lane"
        )

    return _apply_profile_rules(
        cross_join_profiles(_build_timeline_with_months(invoices), VENDOR),
        cross_join_profiles(
            _get_profile_accrual_candidates(invoices, lines, profiles),
            VENDOR,
            spark_partition_id(),
        ),
    )


def _pack_profile_settings(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "profile_name", struct(*_THRESHOLD_COLUMNS).alias("settings")
    )


def _build_timeline_with_months(invoices: DataFrame) -> DataFrame:
    """Build the timeline, adding all of a vendor's billed ``months`` to each month's last row."""
    closes_month = col("closes_month")
    history_window = vendor_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    months = collect_list(when(closes_month, struct("month_offset", "month_spend")))
    return build_vendor_timeline(invoices).withColumn(
        "months", when(closes_month, months.over(history_window))
    )


def _get_profile_accrual_candidates(
    invoices: DataFrame, lines: DataFrame, profiles: DataFrame
) -> DataFrame:
    min_accrual_days = least(
        F.min("accrual_days"), lit(STANDARD_RULE_SETTINGS.accrual_days)
    )
    return get_accrual_candidates(
        invoices, lines, profiles.agg(min_accrual_days).first()[0]
    )


def _apply_profile_rules(timeline: DataFrame, candidates: DataFrame) -> DataFrame:
    """Apply the rules to inputs whose rows have a ``profile_name`` and its ``settings``."""
    settings = RowSettings(*(col(f"settings.{name}") for name in _THRESHOLD_COLUMNS))
    current_offset = col("month_offset")
    trailing_days = settings.trailing_days
    frame = F.filter(
        "months",
        lambda month: (current_offset - month.month_offset).between(0, trailing_days),
    )
    spend = aggregate(
        frame.month_spend,
        lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: (acc + amount).cast(TOTAL_TYPE),
    )
    timeline = timeline.withColumns(
        {"frame_spend": spend, "frame_months": array_size(frame)}
    )
    vendor_findings = compute_vendor_findings(timeline, settings, keep=["profile_name"])
    return vendor_findings.union(
        evaluate_accrual_candidates(candidates, settings, keep=["profile_name"])
    )
