"""The five rules, the typed *findings* they produce, and the human-readable *alerts*.

A finding is one incident with its evidence. It expands to ``day_count`` alerts on consecutive days
starting at ``alert_day``: a single alert, except for a missing invoice, which is reported daily.
Findings are several times smaller than their alerts, so jobs count and compare findings and render
the alert text last.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_add, inline, lit, struct, when

from billsentry.functions.columns import (
    ColumnOrName,
    map_lookup,
    explode_range,
    alias_columns,
)
from billsentry.functions.money import WIDEST_TYPE
from billsentry.functions.periods import (
    iso_day,
    month_start,
    unpadded_day,
    unpadded_month,
)
from billsentry.functions.text import format_template
from billsentry.operators.ordering import (
    ORIGIN_COLUMN,
    in_ranges,
    with_global_row_number,
    with_row_number_no_shuffle,
)
from billsentry.sources.schemas import VENDOR


@dataclass(frozen=True)
class Rule:
    """A rule's labels and message template. ``grain`` is the granularity of a missed period."""

    name: str
    alert_type: str
    location: str
    date_style: Callable[[Column], Column]
    message: str
    grain: str | None = None


# Alert message templates and names. Downstream consumers of alert files match on these strings.
_VENDOR_NOT_SEEN_TEMPLATE = (
    "First new bill in {silent_months} months from vendor {vendor}"
)
_ACCRUAL_TEMPLATE = (
    "Line items from vendor {vendor} in this invoice cover future periods"
    " (through {covered_through})"
)
_LARGE_INCREASE_TEMPLATE = "Monthly spend with {vendor} is ${excess_spend} ({excess_percent}%) higher than average"
_MISSING_INVOICE_TEMPLATE = (
    "{vendor} generally charges between on {usual_day} day of each {grain} invoices are sent."
    " On {alert_date}, an invoice from {vendor} has not been received"
)

VENDOR_NOT_SEEN = Rule(
    name="vendor_not_seen_alerts",
    alert_type="vendor_not_seen_in_a_while",
    location="invoice",
    date_style=iso_day,
    message=_VENDOR_NOT_SEEN_TEMPLATE,
)
ACCRUAL = Rule(
    name="accrual_alerts",
    alert_type="accrual_alert",
    location="invoice",
    date_style=iso_day,
    message=_ACCRUAL_TEMPLATE,
)
LARGE_INCREASE = Rule(
    name="large_month_increase_alerts",
    alert_type="large_month_increase_mtd",
    location="vendor",
    date_style=unpadded_month,
    message=_LARGE_INCREASE_TEMPLATE,
)
MISSING_MONTH = Rule(
    name="missing_month_alerts",
    alert_type="no_invoice_received",
    location="vendor",
    date_style=unpadded_day,
    message=_MISSING_INVOICE_TEMPLATE,
    grain="month",
)
MISSING_QUARTER = Rule(
    name="missing_quarter_alerts",
    alert_type="no_invoice_received",
    location="vendor",
    date_style=unpadded_day,
    message=_MISSING_INVOICE_TEMPLATE,
    grain="quarter",
)

RULES = (VENDOR_NOT_SEEN, ACCRUAL, LARGE_INCREASE, MISSING_MONTH, MISSING_QUARTER)
MISSING_INVOICE_RULES = (MISSING_MONTH, MISSING_QUARTER)
ALERT_TYPES = tuple(dict.fromkeys(rule.alert_type for rule in RULES))

# Values used in the alert text; each rule populates its own columns and leaves the others null.
EVIDENCE_COLUMN_TYPES = {
    "silent_months": "int",
    "covered_through": "date",
    "excess_spend": WIDEST_TYPE,
    "excess_percent": WIDEST_TYPE,
    "usual_day": "int",
}
FINDING_COLUMNS = (
    "rule_name",
    VENDOR,
    "alert_day",
    "day_count",
    "invoice_id",
    *EVIDENCE_COLUMN_TYPES,
)
FINDING_SCHEMA = f"""rule_name STRING, {VENDOR} STRING, alert_day DATE, day_count INT,
    invoice_id STRING, {", ".join(map(" ".join, EVIDENCE_COLUMN_TYPES.items()))}"""
ALERT_COLUMNS = (
    "alert_date",
    "alert_text",
    "alert_type",
    "alert_location",
    "invoice_id",
    VENDOR,
)
ALERT_SCHEMA = ", ".join(f"{name} STRING" for name in ALERT_COLUMNS)

_ALERT_ORDER = ("type_rank", VENDOR, "alert_day", "rule_rank", "invoice_id")


@dataclass(frozen=True, eq=False)
class Trigger:
    """A rule bound to a row predicate (``fires``) and its finding's expressions (``values``)."""

    rule: Rule
    fires: Column
    values: Mapping[str, Column]

    @cached_property
    def finding(self) -> list[Column]:
        """The ``FINDING_COLUMNS`` expressions for a row that fires the trigger."""
        columns = {"rule_name": self.rule.name, **_finding_defaults(), **self.values}
        return alias_columns(**{name: columns[name] for name in FINDING_COLUMNS})


def evaluate_triggers(
    df: DataFrame, triggers: Sequence[Trigger], keep: Sequence[str] = ()
) -> DataFrame:
    """Emit a finding per row and fired trigger in one pass; ``keep`` lists passthrough columns."""
    if len(triggers) == 1:
        return df.filter(triggers[0].fires).select(*triggers[0].finding, *keep)
    # Projecting predicates and values together would generate a method too large for the JVM to compile.
    flagged = df.withColumns({trigger.rule.name: trigger.fires for trigger in triggers})
    finding_structs = (
        when(col(trigger.rule.name), struct(*trigger.finding)) for trigger in triggers
    )
    return flagged.select(inline(array(*finding_structs)), *keep).filter(
        col("rule_name").isNotNull()
    )


def build_alerts(
    findings: DataFrame, columns: Sequence[ColumnOrName] = ALERT_COLUMNS
) -> DataFrame:
    """Expand findings into alerts; ``columns`` may also include finding columns."""
    return with_alert_columns(explode_daily_alerts(findings)).select(*columns)


def build_numbered_alerts(
    findings: DataFrame, columns: Sequence[ColumnOrName] = ALERT_COLUMNS
) -> DataFrame:
    """Like ``build_alerts``, with a leading ``alert_id`` column as in ``with_alert_ids``."""
    return with_alert_columns(explode_daily_alerts_with_ids(findings)).select(
        "alert_id", *columns
    )


def explode_daily_alerts(findings: DataFrame) -> DataFrame:
    """Explode findings into one row per alert day, without rendering the text columns."""
    return (
        findings.withColumn("_offset", explode_range(col("day_count") - 1))
        .withColumn("alert_day", date_add("alert_day", "_offset"))
        .drop("day_count", "_offset")
    )


def with_alert_ids(daily_alerts: DataFrame, start: int = 0) -> DataFrame:
    """Prepend a gapless ``alert_id`` column to the output of ``explode_daily_alerts``.

    Rows are ordered by type, vendor, day, monthly before quarterly, and invoice id. Alerts that tie
    are identical, so the ids are deterministic for a given input.
    """
    return with_global_row_number(
        daily_alerts.withColumns(_rank_columns()), _ALERT_ORDER, "alert_id", start
    ).drop(*_rank_columns())


def explode_daily_alerts_with_ids(findings: DataFrame) -> DataFrame:
    """Explode findings into numbered alerts, caching and shuffling only the findings.

    Equivalent to ``with_alert_ids(explode_daily_alerts(findings))``. Daily alerts never cross a
    month boundary, so it is enough to co-locate those of one vendor and month, whose days
    interleave, in the same partition.
    """
    is_daily = col("rule_name").isin([rule.name for rule in MISSING_INVOICE_RULES])
    period = when(is_daily, month_start("alert_day")).otherwise(col("alert_day"))
    partition_keys = [
        "type_rank",
        VENDOR,
        period,
        "invoice_id",
        when(~is_daily, col(ORIGIN_COLUMN)),
    ]
    with in_ranges(
        findings.withColumns(_rank_columns()), partition_keys
    ) as partitioned:
        return with_row_number_no_shuffle(
            explode_daily_alerts(partitioned), _ALERT_ORDER, "alert_id"
        ).drop(*_rank_columns())


def with_alert_columns(daily_alerts: DataFrame) -> DataFrame:
    """Add ``grain`` and the remaining ``ALERT_COLUMNS`` to ``explode_daily_alerts`` output."""
    return daily_alerts.withColumns(_label_columns()).withColumn(
        "alert_text", _format_message()
    )


@cache
def _finding_defaults() -> dict[str, Column]:
    null_evidence = {
        name: lit(None).cast(sql_type)
        for name, sql_type in EVIDENCE_COLUMN_TYPES.items()
    }
    return {
        VENDOR: col(VENDOR),
        "day_count": lit(1),
        "invoice_id": lit(""),
        **null_evidence,
    }


@cache
def _rank_columns() -> dict[str, Column]:
    return {
        "type_rank": _lookup_by_rule(lambda rule: ALERT_TYPES.index(rule.alert_type)),
        "rule_rank": _lookup_by_rule(RULES.index),
    }


@cache
def _label_columns() -> dict[str, Column]:
    return {
        "alert_date": _lookup_by_rule(lambda rule: rule.date_style(col("alert_day"))),
        "alert_type": _lookup_by_rule(lambda rule: rule.alert_type),
        "alert_location": _lookup_by_rule(lambda rule: rule.location),
        "grain": _lookup_by_rule(lambda rule: rule.grain),
    }


@cache
def _format_message() -> Column:
    return _lookup_by_rule(lambda rule: format_template(rule.message, vendor=VENDOR))


def _lookup_by_rule(get_value: Callable[[Rule], object]) -> Column:
    return map_lookup(col("rule_name"), {rule.name: get_value(rule) for rule in RULES})
