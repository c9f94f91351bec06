"""Identify prepaid line items and amortize them over their service periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    greatest,
    least,
    lit,
    struct,
)

from billsentry.functions.columns import explode_range
from billsentry.functions.money import sum_amounts
from billsentry.functions.periods import month_start, month_diff
from billsentry.operators.skew import salted_join
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR

_AMORTIZATION_INPUT_COLUMNS = ("period_start_date", "period_end_date", "total_amount")


def find_prepaid_lines(
    invoices: DataFrame,
    lines: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Return priced lines whose period ends more than ``accrual_days`` after the invoice date.

    Each line gets the vendor and date of the earliest invoice row with its invoice id. Ties are
    broken by the lowest vendor id.
    """
    earliest_invoices = (
        invoices.groupBy("invoice_id")
        .agg(F.min(struct("invoice_date", VENDOR)).alias("earliest"))
        .select("invoice_id", "earliest.*")
    )
    start, end, amount = map(col, _AMORTIZATION_INPUT_COLUMNS)
    valid_lines = lines.filter(amount.isNotNull() & (start <= end)).select(
        "invoice_id", *_AMORTIZATION_INPUT_COLUMNS
    )
    is_prepaid = datediff(end, "invoice_date") > settings.accrual_days
    return salted_join(valid_lines, earliest_invoices, ["invoice_id"]).filter(
        is_prepaid
    )


def build_amortization_schedule(
    invoices: DataFrame,
    lines: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Return the expense and remaining balance of prepaid lines per vendor and month.

    Lines come from ``find_prepaid_lines``. The cumulative amortized amount is rounded at each
    month end and the expense is its monthly change, so a line's expenses sum to its amount to the
    cent. Lines with the same vendor, period and amount are grouped and amortized once.
    """
    start, end, amount = map(col, _AMORTIZATION_INPUT_COLUMNS)
    month = col("expense_month")
    line_count = col("count")
    closing = col("closing")
    period_days = datediff(end, start) + 1

    def amortized_before(day: Column) -> Column:
        elapsed_days = least(greatest(datediff(day, start), lit(0)), period_days)
        return F.round(amount * elapsed_days / period_days, 2)

    return (
        find_prepaid_lines(invoices, lines, settings)
        .groupBy(VENDOR, *_AMORTIZATION_INPUT_COLUMNS)
        .count()
        .withColumn("step", explode_range(month_diff(start, end)))
        .withColumn("expense_month", add_months(month_start(start), col("step")))
        .withColumn("opening", amortized_before(month))
        .withColumn("closing", amortized_before(add_months(month, 1)))
        .groupBy(VENDOR, month)
        .agg(
            F.sum(line_count).alias("line_count"),
            sum_amounts((closing - col("opening")) * line_count).alias("expense"),
            sum_amounts((amount - closing) * line_count).alias("remaining"),
        )
    )
