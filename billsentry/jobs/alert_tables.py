"""Alert tables partitioned by month, with full-refresh and backfill jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsentry.functions.periods import month_start
from billsentry.operators.findings import (
    ALERT_COLUMNS,
    explode_daily_alerts,
    explode_daily_alerts_with_ids,
    with_alert_columns,
)
from billsentry.storage.scratch import cached
from billsentry.storage.tables import MonthlyTable, IdempotencyKey

_PUBLISHED = "published"
_MONTH = "alert_month"


def monthly_alerts_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the alerts table at ``path``, partitioned by ``alert_month``."""
    return MonthlyTable(spark, path, _MONTH)


def publish_alerts(table: MonthlyTable, findings: DataFrame) -> None:
    """Assign IDs to a run's alerts and atomically overwrite the table with them.

    Readers see the previous version until the write completes. Retrying an interrupted run produces
    the same IDs; rerunning a completed one with the same findings is a no-op.
    """
    with cached(findings):
        idempotency_key = IdempotencyKey.of(_PUBLISHED, findings)
        if not table.includes(idempotency_key):
            alerts = with_alert_columns(
                _rebalance_by_month(explode_daily_alerts_with_ids(findings))
            )
            table.replace(
                alerts.select("alert_id", *ALERT_COLUMNS, _MONTH), idempotency_key
            )


def store_alerts(table: MonthlyTable, findings: DataFrame, run_id: str) -> None:
    """Overwrite the table once per ``run_id``, omitting alert IDs to allow per-month backfills."""
    table.replace(_monthly_alerts(findings), IdempotencyKey(run_id))


def backfill_alerts(
    table: MonthlyTable, findings: DataFrame, start: date, end: date
) -> None:
    """Rebuild the monthly partitions from ``start`` to ``end`` inclusive using ``findings``.

    The findings must be computed over the full history, since a vendor's usual billing day depends
    on all of it. Only findings within the range are rendered and written.
    """
    if start > end:
        raise ValueError(f"the range {start} to {end} is empty")
    table.replace_months(_monthly_alerts(findings), start, end)


def _monthly_alerts(findings: DataFrame) -> DataFrame:
    return with_alert_columns(
        explode_daily_alerts(_rebalance_by_month(findings))
    ).select(_MONTH, *ALERT_COLUMNS)


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month before alert text is rendered, to keep the shuffled rows narrow.

    Rebalancing gives a small month a single file and spreads a large month across multiple tasks.
    """
    return df.withColumn(_MONTH, month_start("alert_day")).hint("rebalance", _MONTH)
