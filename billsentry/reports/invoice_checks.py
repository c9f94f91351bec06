"""Invoice-level checks: double billing, service gaps and overlaps, price changes and due dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lag,
    lead,
    least,
    posexplode,
    sort_array,
    struct,
    to_date,
    when,
)

from billsentry.functions.columns import all_of
from billsentry.functions.money import divide_half_even, sum_amounts
from billsentry.operators.ordering import with_predecessor
from billsentry.sources.schemas import VENDOR


def find_suspected_double_billing(
    invoices: DataFrame, within_days: int = 6
) -> DataFrame:
    """Find invoices with the same vendor and amount as another id up to ``within_days`` earlier.

    Redeliveries of an id are deduplicated to the earliest date and not flagged. Each invoice is
    compared only with its predecessor, so n matching invoices yield n - 1 rows, not all pairs.
    """
    match_keys = [VENDOR, "total_amount"]
    charges = invoices.filter(col("total_amount") > 0).select(
        *match_keys, "invoice_id", "invoice_date"
    )
    deduplicated = charges.groupBy(*match_keys, "invoice_id").agg(
        F.min("invoice_date").alias("invoice_date")
    )
    return (
        with_predecessor(deduplicated, match_keys, ["invoice_date", "invoice_id"])
        .select(
            *deduplicated.columns,
            col("predecessor.invoice_id").alias("earlier_invoice_id"),
            datediff("invoice_date", "predecessor.invoice_date").alias("days_apart"),
        )
        .filter(col("days_apart") <= within_days)
    )


def find_service_gaps_and_overlaps(invoices: DataFrame) -> DataFrame:
    """Find gaps and overlaps between each distinct service period and the vendor's earlier ones.

    A large vendor has far more periods than distinct dates, so the running maximum end date is
    computed in two stages, each bounded by the number of calendar days: over the distinct end dates
    for one start date, and across the vendor's start dates.
    """
    start = col("period_start_date")
    end = col("period_end_date")
    ends_by_start = (
        invoices.filter(start <= end)
        .groupBy(VENDOR, start)
        .agg(sort_array(collect_set(end)).alias("ends"))
    )
    preceding_window = (
        Window.partitionBy(VENDOR)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_ends = ends_by_start.select(
        VENDOR, start, F.max(array_max("ends")).over(preceding_window).alias("carry")
    )
    gap_days = datediff(start, "covered_until") - 1
    overlap_days = datediff(least(end, "covered_until"), start) + 1
    return (
        ends_by_start.join(prior_max_ends, [VENDOR, "period_start_date"])
        .select("*", posexplode("ends").alias("place", "period_end_date"))
        .withColumn("covered_until", greatest("carry", get("ends", col("place") - 1)))
        .filter(gap_days != 0)
        .select(
            VENDOR,
            start,
            end,
            "covered_until",
            when(gap_days > 0, "gap").otherwise("overlap").alias("break_type"),
            when(gap_days > 0, gap_days).otherwise(overlap_days).alias("break_days"),
        )
    )


def detect_price_changes(invoices: DataFrame, min_billing_days: int = 3) -> DataFrame:
    """Detect changes to a vendor's price after it was stable for ``min_billing_days`` billing days.

    Small increases never reach a spike tier but are a recurring cost. A day has a price only if
    all its charges are equal; credits are ignored. ``lasting`` indicates whether the next billing
    day also has the new price, and is null if there is no later billing day.
    """
    vendor_window = Window.partitionBy(VENDOR).orderBy("invoice_date")
    min_amount = F.min("total_amount")
    max_amount = F.max("total_amount")
    new_price = col("new_price")
    old_price = col("old_price")
    prior_prices = [
        lag(new_price, offset).over(vendor_window)
        for offset in range(1, min_billing_days + 1)
    ]
    has_next_invoice = lead("invoice_date").over(vendor_window).isNotNull()
    return (
        invoices.filter(col("total_amount") > 0)
        .groupBy(VENDOR, "invoice_date")
        .agg(when(min_amount == max_amount, min_amount).alias("new_price"))
        .withColumns(
            {
                "old_price": when(
                    all_of(price == prior_prices[0] for price in prior_prices),
                    prior_prices[0],
                ),
                "lasting": when(
                    has_next_invoice,
                    new_price.eqNullSafe(lead(new_price).over(vendor_window)),
                ),
            }
        )
        .filter(new_price != old_price)
        .withColumn(
            "change_percent", divide_half_even(100 * (new_price - old_price), old_price)
        )
        .select(
            VENDOR, "invoice_date", old_price, new_price, "change_percent", "lasting"
        )
    )


def summarize_overdue_on_arrival(invoices: DataFrame) -> DataFrame:
    """Summarize vendors with invoices that were already overdue when first received.

    Invoices are deduplicated by vendor, invoice id and valid due date, so a late redelivery does
    not count as overdue. The amount comes from the first delivery; ties use the lowest amount.
    """
    first_delivery = F.min(struct("received_at", "total_amount")).alias("first")
    days_overdue = datediff(to_date("first.received_at"), "due_date")
    return (
        invoices.filter(col("due_date").isNotNull())
        .groupBy(VENDOR, "invoice_id", "due_date")
        .agg(first_delivery)
        .groupBy(VENDOR)
        .agg(
            count("*").alias("invoice_count"),
            count_if(days_overdue > 0).alias("overdue_count"),
            sum_amounts(when(days_overdue > 0, col("first.total_amount"))).alias(
                "overdue_amount"
            ),
            F.max(days_overdue).alias("max_days_overdue"),
        )
        .filter(col("overdue_count") > 0)
    )
