"""Alert counts, rankings and samples. Counts come from findings, without rendering messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    when,
    xxhash64,
    year,
)

from billsentry.operators.accrual import compute_accrual_findings
from billsentry.operators.alerts import compare_findings
from billsentry.operators.findings import (
    ACCRUAL,
    ALERT_COLUMNS,
    LARGE_INCREASE,
    MISSING_MONTH,
    MISSING_QUARTER,
    RULES,
    VENDOR_NOT_SEEN,
    explode_daily_alerts,
    with_alert_columns,
)
from billsentry.operators.skew import salted_join_summary
from billsentry.operators.timeline import build_vendor_timeline
from billsentry.operators.vendor_rules import VENDOR_RULES, vendor_trigger
from billsentry.session import default_settings
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize

NO_CATEGORY = "(none)"
SUBTOTAL = "(all)"

_INCIDENT_COUNT_COLUMNS = {
    VENDOR_NOT_SEEN: "not_seen_count",
    ACCRUAL: "accrual_count",
    LARGE_INCREASE: "increase_count",
    MISSING_MONTH: "missed_months",
    MISSING_QUARTER: "missed_quarters",
}

# For rank filters up to this threshold, Spark limits window groups in each task before the shuffle.
_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_category(per_vendor: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the vendor's spend ``category``. Assumes only a few rows per vendor."""
    categories = directory.select(VENDOR, "category")
    return per_vendor.join(categories, VENDOR, "left").fillna(NO_CATEGORY, ["category"])


def count_alerts_by_profile(findings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count alerts and alerted vendors per ``profile_name`` and rule, including zero counts."""
    placeholders = profiles.select("profile_name", *_placeholder_findings())
    return (
        findings.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("profile_name", "rule_name")
        .agg(
            F.sum("day_count").alias("alert_count"),
            count_distinct(VENDOR).alias("vendor_count"),
        )
    )


def compare_runs(
    first_findings: DataFrame,
    second_findings: DataFrame,
    first_name: str,
    second_name: str,
) -> DataFrame:
    """Count each run's distinct alerts per rule, and those that appear only in that run."""

    def count_alerts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("day_count")).otherwise(0))

    in_first = col("in_before")
    in_second = col("in_after")
    placeholders = first_findings.sparkSession.range(1, numPartitions=1).select(
        _placeholder_findings()
    )
    return (
        compare_findings(first_findings, second_findings)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(
            count_alerts_where(in_first).alias(f"{first_name}_alerts"),
            count_alerts_where(in_second).alias(f"{second_name}_alerts"),
            count_alerts_where(~in_second).alias(f"only_{first_name}"),
            count_alerts_where(~in_first).alias(f"only_{second_name}"),
        )
    )


def build_summary_cube(findings: DataFrame, directory: DataFrame) -> DataFrame:
    """Count alerts and alerted vendors by type, spend category and year, with all subtotals."""
    dimensions = ["alert_type", "category", "alert_year"]
    per_vendor = (
        with_alert_columns(findings)
        .groupBy(
            VENDOR, "alert_type", year("alert_day").cast("string").alias("alert_year")
        )
        .agg(F.sum("day_count").alias("alerts"))
    )
    return (
        with_category(per_vendor, directory)
        .cube(*dimensions)
        .agg(
            F.sum("alerts").alias("alert_count"),
            count_distinct(VENDOR).alias("vendor_count"),
        )
        .filter(col("alert_count") > 0)
        .fillna(SUBTOTAL, dimensions)
    )


def rank_vendors(
    invoices: DataFrame,
    lines: DataFrame,
    directory: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Count incidents per vendor and rule, and rank vendors by total within each spend category.

    Categories can be heavily skewed, so ranks are derived from a histogram of incident counts
    instead of a window over the category's vendors. Ties share a rank.
    """
    count_columns = list(_INCIDENT_COUNT_COLUMNS.values())
    vendors = materialize(
        with_category(
            _count_incidents_by_vendor(invoices, lines, settings), directory
        ).select(
            VENDOR,
            "category",
            *count_columns,
            sum(map(col, count_columns)).alias("incident_count"),
        )
    )
    category_window = Window.partitionBy("category").orderBy(desc("incident_count"))
    higher_ranked_count = F.sum("row_count").over(category_window) - col("row_count")
    ranks = (
        vendors.groupBy("category", "incident_count")
        .agg(count("*").alias("row_count"))
        .withColumn("category_rank", (higher_ranked_count + 1).cast("int"))
    )
    ranked = salted_join_summary(vendors, ranks, ["category", "incident_count"])
    return ranked.select(*vendors.columns, "category_rank")


def sample_alerts_for_audit(
    findings: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct alerts per rule, with the rule's population size.

    Selects the alerts with the lowest key hashes, so the sample is deterministic for a given input
    and seed. Each task applies the limit locally before the shuffle.
    """
    population = materialize(findings.distinct())
    totals = population.groupBy("rule_name").agg(
        F.sum("day_count").alias("population_size")
    )
    key_columns = [VENDOR, "alert_day", "invoice_id"]
    sample_hash = xxhash64(lit(seed), "rule_name", *key_columns)
    sample_window = Window.partitionBy("rule_name").orderBy(sample_hash, *key_columns)
    ranked = explode_daily_alerts(population).withColumn(
        "sample_number", row_number().over(sample_window)
    )
    with default_settings(
        findings.sparkSession, {_WINDOW_GROUP_LIMIT_KEY: str(size + 1)}
    ):
        sampled = materialize(ranked.filter(col("sample_number") <= size))
    return (
        with_alert_columns(sampled)
        .join(totals, "rule_name")
        .select("rule_name", "sample_number", "population_size", *ALERT_COLUMNS)
    )


def _placeholder_findings() -> list[Column]:
    """Return columns for one empty finding per rule, so rules that never fire get a zero count."""
    rule_names = explode(lit([rule.name for rule in RULES])).alias("rule_name")
    return [rule_names, lit(0).alias("day_count")]


def _count_incidents_by_vendor(
    invoices: DataFrame, lines: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Count distinct findings per vendor and rule, including vendors with no findings."""
    conditions = {
        _INCIDENT_COUNT_COLUMNS[rule]: vendor_trigger(rule, settings).fires
        for rule in VENDOR_RULES
    }
    vendor_rule_counts = (
        build_vendor_timeline(invoices, settings)
        .groupBy(VENDOR)
        .agg(
            *(
                count(when(condition, 1)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    accrual_counts = (
        compute_accrual_findings(invoices, lines, settings)
        .groupBy(VENDOR)
        .agg(
            count_distinct("invoice_id", "alert_day").alias(
                _INCIDENT_COUNT_COLUMNS[ACCRUAL]
            )
        )
    )
    return vendor_rule_counts.join(accrual_counts, VENDOR, "left").fillna(0)
