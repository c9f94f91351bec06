"""Monthly vendor spend table, updated incrementally with each delivery of invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from billsentry.functions.money import TOTAL_TYPE, sum_amounts
from billsentry.operators.timeline import aggregate_monthly_totals
from billsentry.sources.schemas import VENDOR, VENDOR_MONTH_KEY
from billsentry.storage.scratch import cached, materialize
from billsentry.storage.tables import KeyedTable, IdempotencyKey

_DELIVERY_TOTALS_SCHEMA = (
    f"spend {TOTAL_TYPE}, invoice_count BIGINT, first_invoice_date DATE"
)
_SCHEMA = f"""{VENDOR} STRING, invoice_month DATE, {_DELIVERY_TOTALS_SCHEMA}, delivery_count BIGINT,
    shares ARRAY<STRUCT<delivery STRING, {_DELIVERY_TOTALS_SCHEMA}>>"""


def vendor_month_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the vendor-month totals table at ``path``, with delivery subtotals in ``shares``."""
    return KeyedTable(spark, path, VENDOR_MONTH_KEY, _SCHEMA)


def apply_delivery(table: KeyedTable, invoices: DataFrame, delivery_id: str) -> None:
    """Merge a delivery's totals into the affected vendor-month rows.

    Replaying a delivery is a no-op; if its rows have changed, its previous subtotals are replaced.
    """
    with cached(aggregate_monthly_totals(invoices)) as totals:
        _upsert_totals(table, totals, delivery_id)


def apply_yearly_deliveries(table: KeyedTable, invoices: DataFrame) -> None:
    """Apply one delivery per ``received_at`` year, resuming from the first uncommitted one.

    All years are aggregated in a single pass to avoid rescanning the invoices for each year.
    """
    invoices_with_year = invoices.withColumn("year", F.year("received_at"))
    totals = materialize(aggregate_monthly_totals(invoices_with_year, "year"))
    for (year,) in sorted(totals.select("year").distinct().collect()):
        _upsert_totals(
            table, totals.filter(col("year") == year).drop("year"), f"received-{year}"
        )


def _upsert_totals(table: KeyedTable, totals: DataFrame, delivery_id: str) -> None:
    idempotency_key = IdempotencyKey.of(delivery_id, totals)
    affected_keys = totals.select(*VENDOR_MONTH_KEY)
    if table.includes(idempotency_key):
        return
    if table.includes(IdempotencyKey(delivery_id)):
        previous_rows = table.read().filter(
            array_contains("shares.delivery", delivery_id)
        )
        affected_keys = materialize(
            affected_keys.union(previous_rows.select(*VENDOR_MONTH_KEY)).distinct()
        )
    existing_subtotals = table.lookup(affected_keys).select(
        *VENDOR_MONTH_KEY, inline("shares")
    )
    subtotal = struct("delivery", "spend", "invoice_count", "first_invoice_date")
    merged = (
        totals.withColumn("delivery", lit(delivery_id))
        .unionByName(existing_subtotals.filter(col("delivery") != delivery_id))
        .groupBy(*VENDOR_MONTH_KEY)
        .agg(
            sum_amounts("spend").alias("spend"),
            F.sum("invoice_count").alias("invoice_count"),
            F.min("first_invoice_date").alias("first_invoice_date"),
            count("*").alias("delivery_count"),
            collect_list(subtotal).alias("shares"),
        )
    )
    table.upsert(merged, idempotency_key, clear=affected_keys)
