"""Invoice history table (SCD Type 2): one row per version, with its validity interval.

Events can be heavily skewed by invoice ID. Hot keys are flagged and their events are spread across
tasks; all other events are sorted once, by ID and time, to build the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when

from billsentry.functions.columns import alias_columns
from billsentry.operators.corrections import get_valid_corrections
from billsentry.operators.ordering import (
    find_large_groups,
    with_group_row_number,
    with_predecessor,
)
from billsentry.operators.skew import salted_join
from billsentry.sources.schemas import INVOICE_COLUMNS
from billsentry.storage.scratch import materialize
from billsentry.storage.tables import IdempotencyKey, StoredTable

_ID = ["invoice_id"]
_TIME = ["valid_from"]
_IS_HOT_KEY = "is_busy"


def update_history(
    table: StoredTable, invoices: DataFrame, corrections: DataFrame
) -> None:
    """Rebuild the history table from invoices and corrections, unless it is already up to date.

    Late-arriving rows can split or renumber old versions, so all events are reprocessed.
    """
    events = materialize(build_invoice_events(invoices, corrections))
    # The hot-key flag is based on sampling, so it may differ between runs on the same input.
    idempotency_key = IdempotencyKey.of("events", events.drop(_IS_HOT_KEY))
    if not table.includes(idempotency_key):
        table.replace(build_versions(events), idempotency_key)


def build_invoice_events(invoices: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build one event per invoice ID and timestamp, with the new ``values`` (null for a void).

    Deliveries at or after an invoice's first correction are ignored. Timestamp ties are broken by
    the highest ``correction_id``, then by the highest values. ``is_busy`` flags hot keys with too
    many events for a single window partition.
    """
    values = struct(*INVOICE_COLUMNS[1:])
    valid_corrections = get_valid_corrections(corrections)
    first_changes = valid_corrections.groupBy(_ID).agg(
        F.min("changed_at").alias("first_change")
    )
    deliveries = invoices.select(
        *_ID, *alias_columns(valid_from=col("received_at"), values=values)
    )
    is_superseded = coalesce(col("valid_from") >= col("first_change"), lit(False))
    change_columns = alias_columns(
        valid_from=col("changed_at"), values=when(~col("voided"), values)
    )
    hot_keys = find_large_groups(
        deliveries.select(_ID).union(valid_corrections.select(_ID)), _ID
    )
    return (
        salted_join(deliveries, first_changes, _ID, "left", hot=hot_keys)
        .filter(~is_superseded)
        .unionByName(
            valid_corrections.select(*_ID, "correction_id", *change_columns),
            allowMissingColumns=True,
        )
        .groupBy(*_ID, "valid_from")
        .agg(F.max(struct("correction_id", "values")).alias("deciding"))
        .join(broadcast(hot_keys), _ID, "left")
        .select(
            *_ID,
            "valid_from",
            "deciding.*",
            col("_tasks").isNotNull().alias(_IS_HOT_KEY),
        )
    )


def build_versions(events: DataFrame) -> DataFrame:
    """Collapse events into one row per maximal interval with an active, unchanged invoice."""
    changes = (
        with_predecessor(events, _ID, _TIME, large=_IS_HOT_KEY)
        .filter(~col("values").eqNullSafe(col("predecessor.values")))
        .select(*events.columns)
    )
    # In reverse order, the predecessor is the next change, which closes the interval. A row with a
    # null valid_from gets a null valid_to.
    valid_to = when(col("valid_from").isNotNull(), col("predecessor.valid_from"))
    intervals = (
        with_predecessor(changes, _ID, _TIME, backwards=True, large=_IS_HOT_KEY)
        .filter(col("values").isNotNull())
        .select(*events.columns, valid_to.alias("valid_to"))
    )
    version_number = col("version_number").cast("int")
    return with_group_row_number(
        intervals, _ID, _TIME, "version_number", start=1, large=_IS_HOT_KEY
    ).select(
        *_ID, version_number, "valid_from", "valid_to", "values.*", "correction_id"
    )
