"""Persistent history of all alerts ever raised, updated by merging in each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from billsentry.operators.findings import (
    ALERT_SCHEMA,
    explode_daily_alerts,
    with_alert_ids,
    with_alert_columns,
)
from billsentry.session import default_settings
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import cached, materialize
from billsentry.storage.tables import KeyedTable, IdempotencyKey

# Natural key that identifies an alert across runs, regardless of its text. The join sorts by these
# columns in order, so the lowest-cardinality column comes last.
ALERT_KEY_COLUMNS = [VENDOR, "alert_date", "invoice_id", "rule_name"]

_SCHEMA = f"""alert_id BIGINT, rule_name STRING, {ALERT_SCHEMA}, status STRING, changed_by STRING,
    merge_number INT"""

# Whole-stage codegen would fuse the join and text rendering into a method too large to JIT-compile.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class AlertHistory:
    """A table with one row per distinct alert, keyed by a stable ``alert_id``.

    Each merge writes only the changed alerts, tagged with the run ID.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["alert_id"], _SCHEMA)

    def merge(self, findings: DataFrame, run_id: str) -> None:
        """Merge a run's full set of findings. Replaying a run with the same findings is a no-op.

        New alerts are assigned IDs greater than all existing ones.
        """
        findings = materialize(findings.distinct())
        idempotency_key = IdempotencyKey.of(run_id, findings)
        merge_number = self._merges_so_far() + 1
        if self.table.includes(idempotency_key):
            return
        existing = self.table.read().drop("changed_by", "merge_number")
        incoming = explode_daily_alerts(findings)

        def upsert_changes(
            updates: DataFrame, new_alerts: DataFrame, next_id: int
        ) -> None:
            inserts = with_alert_columns(
                with_alert_ids(new_alerts, next_id)
            ).withColumn("status", lit("new"))
            changes = updates.select(existing.columns).union(
                inserts.select(existing.columns)
            )
            changes = changes.withColumns(
                {"changed_by": lit(run_id), "merge_number": lit(merge_number)}
            )
            self.table.upsert(changes, idempotency_key, notes={"merges": merge_number})

        if self.is_empty():
            upsert_changes(existing.limit(0), incoming, next_id=0)
            return
        next_id = existing.agg(coalesce(F.max("alert_id") + 1, lit(0))).first()[0]
        is_new = col("status") == "new"
        spark = self.table.spark
        with default_settings(spark, _CODEGEN_CONF), cached(
            _diff_alerts(existing, incoming)
        ) as diff:
            upsert_changes(
                diff.filter(~is_new),
                diff.filter(is_new).select(incoming.columns),
                next_id,
            )

    def is_empty(self) -> bool:
        """Return True if no run has been merged yet."""
        return not self._merges_so_far()

    def read(self) -> DataFrame:
        """Return all alerts with their ``status`` as of the latest run.

        The status is ``new``, ``unchanged``, ``updated`` (text changed), ``withdrawn`` or
        ``reopened`` (raised again after being withdrawn).
        """
        status = col("status")
        is_status_current = (col("merge_number") == self._merges_so_far()) | (
            status == "withdrawn"
        )
        current_status = when(is_status_current, status).otherwise("unchanged")
        current = self.table.read().withColumn("status", current_status)
        return current.drop("changed_by", "merge_number")

    def _merges_so_far(self) -> int:
        return self.table.latest().notes.get("merges", 0)


def _diff_alerts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Diff existing alerts against ``explode_daily_alerts`` output, keeping columns from both.

    ``status`` holds the change type; ``new`` alerts have no ID yet. Text and labels are rendered
    after the join so that it shuffles and sorts narrower rows.
    """
    target = existing.withColumnRenamed("alert_text", "stored_text")
    source = with_alert_columns(incoming).select(*incoming.columns, "alert_date")
    joined = target.join(source, ALERT_KEY_COLUMNS, "full").withColumnRenamed(
        "alert_date", "known_date"
    )
    is_raised = col("alert_day").isNotNull()
    was_withdrawn = col("status") == "withdrawn"
    new_text = when(is_raised, col("alert_text"))
    stored_text = col("stored_text")
    is_unchanged = when(was_withdrawn, ~is_raised).otherwise(new_text == stored_text)
    change_type = (
        when(col("alert_id").isNull(), "new")
        .when(was_withdrawn, when(new_text.isNotNull(), "reopened"))
        .when(new_text.isNull(), "withdrawn")
        .when(new_text != stored_text, "updated")
    )
    return (
        with_alert_columns(joined)
        .filter(~coalesce(is_unchanged, lit(False)))
        .withColumn("alert_date", col("known_date"))
        .withColumns(
            {"status": change_type, "alert_text": coalesce(new_text, stored_text)}
        )
        .select(*dict.fromkeys([*existing.columns, *incoming.columns]))
    )
