"""Impact of invoice corrections on alerts, including indirect effects on other months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from billsentry.operators.accrual import compute_accrual_findings
from billsentry.operators.alerts import compare_findings
from billsentry.operators.corrections import (
    upsert_versions,
    get_latest_corrections,
    get_latest_invoice_versions,
    get_effective_changes,
    get_active_invoices,
)
from billsentry.operators.findings import ALERT_COLUMNS, build_alerts
from billsentry.operators.skew import salted_join
from billsentry.operators.timeline import build_vendor_timeline
from billsentry.operators.vendor_rules import compute_vendor_findings
from billsentry.session import run_concurrently
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize


def compute_alert_changes(
    invoices: DataFrame,
    lines: DataFrame,
    corrections: DataFrame,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Return the alerts added or removed by corrections. A changed message appears as both.

    Only affected data is evaluated before and after: the vendor rules for vendors that gain or lose
    an invoice, and the accrual rule for the corrected invoices.
    """
    latest_versions = materialize(get_latest_invoice_versions(invoices))
    changes = materialize(
        get_effective_changes(latest_versions, get_latest_corrections(corrections))
    )
    old_invoices = get_active_invoices(changes.select("replaced.*"))
    new_invoices = get_active_invoices(changes)
    affected_vendors = (
        old_invoices.select(VENDOR).union(new_invoices.select(VENDOR)).distinct()
    )
    latest_line_ends = lines.groupBy("invoice_id").agg(
        F.max("period_end_date").alias("period_end_date")
    )
    history, changed_lines = run_concurrently(
        invoices.sparkSession,
        lambda: materialize(
            salted_join(latest_versions, affected_vendors, [VENDOR], "left_semi")
        ),
        lambda: materialize(
            latest_line_ends.join(changes.select("invoice_id"), "invoice_id")
        ),
    )

    def compute_findings(versions: DataFrame, changed_invoices: DataFrame) -> DataFrame:
        timeline = build_vendor_timeline(get_active_invoices(versions), settings)
        accruals = compute_accrual_findings(changed_invoices, changed_lines, settings)
        return compute_vendor_findings(timeline, settings).union(accruals)

    before = compute_findings(history, old_invoices)
    after = compute_findings(upsert_versions(history, changes), new_invoices)
    changed_findings = compare_findings(before, after).filter(
        col("in_before") != col("in_after")
    )
    effect = when(col("in_after"), "added").otherwise("removed").alias("effect")
    return build_alerts(changed_findings, [effect, "rule_name", *ALERT_COLUMNS])
