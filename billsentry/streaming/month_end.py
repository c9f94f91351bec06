"""Month-end notices for regular vendors whose expected invoice has not arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    last_day,
    lit,
    to_date,
    when,
)

from billsentry.functions.columns import all_of, explode_range
from billsentry.functions.periods import month_index, month_start
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.cleaning import get_clean_rows
from billsentry.sources.schemas import INVOICE, VENDOR
from billsentry.storage.tables import KeyedTable, IdempotencyKey
from billsentry.streaming.running import StreamJob, for_each_batch

_NOTICE_KEY = (VENDOR, "missed_month")
_NOTICE_SCHEMA = f"{VENDOR} STRING, missed_month DATE, arrived_on DATE"


def issue_month_end_notices(
    raw: DataFrame,
    folder: str,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
    interval: str | None = None,
) -> StreamJob:
    """Write a notice for each vendor and month that closed without the expected invoice.

    Event time is ``received_at``: a month closes once any invoice arrives in a later month. Candidate
    notices are staged in the ``expected`` table and emitted when their month closes, so no further
    row from that vendor is needed. An invoice that arrives after the close keeps the notice in
    place and sets ``arrived_on``. A notice is corrected only by a row that arrived before the close
    but was processed out of order.
    """
    expected_table = KeyedTable(
        raw.sparkSession, f"{folder}/expected", _NOTICE_KEY, _NOTICE_SCHEMA
    )
    notices_table = KeyedTable(
        raw.sparkSession, f"{folder}/notices", _NOTICE_KEY, _NOTICE_SCHEMA
    )
    missed_month = month_index("missed_month")

    def write_batch(updates_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        overdue_df = updates_df.filter("overdue_at_close").select(
            *_NOTICE_KEY, "arrived_on"
        )
        expected_table.upsert(overdue_df, idempotency_key, clear=updates_df)

        prev_open_month = notices_table.latest().notes.get("open_month", 0)
        open_month = max(
            prev_open_month, updates_df.agg(F.max("last_arrival_month")).first()[0] or 0
        )
        due_df = overdue_df.filter(missed_month < prev_open_month)
        if open_month > prev_open_month:
            due_df = due_df.union(
                expected_table.read().filter(
                    missed_month.between(prev_open_month, open_month - 1)
                )
            )
        revised_df = updates_df.filter(missed_month < prev_open_month)
        notices_table.upsert(
            due_df, idempotency_key, clear=revised_df, notes={"open_month": open_month}
        )

    arrivals_df = _arrivals_by_month(
        get_clean_rows(raw, INVOICE), settings.months_required
    )
    return StreamJob(
        [for_each_batch(arrivals_df, write_batch, folder, "notices", interval)],
        notices_table.read,
    )


def _arrivals_by_month(invoices_df: DataFrame, months_required: int) -> DataFrame:
    """Flag each vendor-month that closed without an invoice after consecutive billed months.

    An invoice contributes to its own month and to each later month whose lookback includes it.
    """

    def first_arrival(months_before: int) -> Column:
        return F.min(when(col("months_before") == months_before, col("arrival")))

    def arrived_by_close(months_before: int) -> Column:
        return coalesce(
            first_arrival(months_before) <= last_day("missed_month"), lit(False)
        )

    is_regular = all_of(map(arrived_by_close, range(1, months_required + 1)))
    return (
        invoices_df.withColumn("billed_month", month_start("invoice_date"))
        .withColumn("arrival", to_date("received_at"))
        .withColumn("months_before", explode_range(months_required))
        .withColumn("missed_month", add_months("billed_month", col("months_before")))
        .groupBy(*_NOTICE_KEY)
        .agg(
            first_arrival(0).alias("arrived_on"),
            (is_regular & ~arrived_by_close(0)).alias("overdue_at_close"),
            month_index(F.max("arrival")).alias("last_arrival_month"),
        )
    )
