"""Streaming vendor rules. Each job keeps ``<folder>/alerts`` identical to the output of a batch run.

The jobs reuse the batch rules. Each maintains the minimal state needed to re-evaluate its rules
for the keys affected by a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    day,
    explode,
    floor,
    lead,
    lit,
    mode,
    when,
    zeroifnull,
)

from billsentry.functions.columns import explode_range
from billsentry.functions.periods import month_start, count_months_within_days
from billsentry.operators.findings import (
    ALERT_COLUMNS,
    ALERT_SCHEMA,
    FINDING_SCHEMA,
    LARGE_INCREASE,
    MISSING_INVOICE_RULES,
    VENDOR_NOT_SEEN,
    build_alerts,
)
from billsentry.operators.timeline import (
    aggregate_billing_days,
    gaps,
    build_timeline_from_days,
)
from billsentry.operators.vendor_rules import (
    exceeds_lapse_threshold,
    compute_vendor_findings,
)
from billsentry.session import run_concurrently
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.cleaning import get_clean_rows
from billsentry.sources.schemas import INVOICE, VENDOR
from billsentry.storage.scratch import cached
from billsentry.storage.tables import KeyedTable, IdempotencyKey
from billsentry.streaming.running import StreamJob, for_each_batch

_SESSION_COLUMNS = (VENDOR, "invoice_date", "first_invoice_id", "last_date")
_SESSION_SCHEMA = (
    f"{VENDOR} STRING, invoice_date DATE, first_invoice_id STRING, last_date DATE"
)


def watch_silent_vendors(
    raw: DataFrame,
    folder: str,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
    interval: str | None = None,
) -> StreamJob:
    """Emit vendor inactivity alerts, and update or retract them when a late invoice fills the gap.

    A late invoice can only shorten a gap, so it is enough to store each vendor's billing *sessions*
    (periods of activity separated by long gaps) rather than the individual dates within them.
    """
    spark = raw.sparkSession
    alerts_table = KeyedTable(spark, f"{folder}/alerts", [VENDOR], ALERT_SCHEMA)
    sessions_table = KeyedTable(spark, f"{folder}/spells", [VENDOR], _SESSION_SCHEMA)

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        daily_df = aggregate_billing_days(batch_df).withColumn(
            "last_date", col("invoice_date")
        )
        existing_df = sessions_table.lookup(batch_df.select(VENDOR).distinct())
        with cached(
            _merge_billing_sessions(
                daily_df.select(*_SESSION_COLUMNS).union(existing_df), settings
            )
        ) as merged_df:
            findings_df = compute_vendor_findings(
                merged_df, settings, [VENDOR_NOT_SEEN]
            )
            run_concurrently(
                spark,
                lambda: alerts_table.upsert(
                    build_alerts(findings_df), idempotency_key, clear=merged_df
                ),
                lambda: sessions_table.upsert(
                    merged_df.select(*_SESSION_COLUMNS), idempotency_key
                ),
            )

    invoices_df = get_clean_rows(raw, INVOICE).select(*INVOICE.needed)
    return StreamJob(
        [for_each_batch(invoices_df, write_batch, folder, "alerts", interval)],
        alerts_table.read,
    )


def watch_large_increases(
    raw: DataFrame,
    folder: str,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
    interval: str | None = None,
) -> StreamJob:
    """Emit, update and retract large-increase alerts as month-to-date spend changes.

    An invoice is added to the state of every month whose trailing window includes it. Spark then
    emits only the vendor-months whose result may have changed, so no history is reread.
    """
    alerts_table = KeyedTable(
        raw.sparkSession, f"{folder}/alerts", [VENDOR, "alert_date"], ALERT_SCHEMA
    )
    age_in_months = col("age_in_months")
    month_bit = call_function("shiftleft", lit(1).cast("bigint"), age_in_months % 64)
    # Track billed months in a bitmap, using as many 64-bit words as the trailing window needs.
    billed_month_counts = (
        zeroifnull(
            bit_count(bit_or(when(floor(age_in_months / 64) == word_index, month_bit)))
        )
        for word_index in range(settings.trailing_days // (64 * 28) + 1)
    )
    monthly_spend_df = (
        get_clean_rows(raw, INVOICE)
        .withColumn("billed", month_start("invoice_date"))
        .withColumn(
            "age_in_months",
            explode_range(count_months_within_days("billed", settings.trailing_days)),
        )
        .groupBy(VENDOR, add_months("billed", age_in_months).alias("invoice_month"))
        .agg(
            F.sum(when(age_in_months == 0, col("total_amount"))).alias("month_spend"),
            F.sum("total_amount").alias("frame_spend"),
            sum(billed_month_counts).alias("frame_months"),
        )
        .filter(col("month_spend").isNotNull())
    )

    def write_batch(updates_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        timeline_df = updates_df.withColumn("closes_month", lit(True))
        findings_df = compute_vendor_findings(timeline_df, settings, [LARGE_INCREASE])
        updated_keys_df = updates_df.withColumn(
            "alert_date", LARGE_INCREASE.date_style(col("invoice_month"))
        )
        alerts_table.upsert(
            build_alerts(findings_df), idempotency_key, clear=updated_keys_df
        )

    return StreamJob(
        [for_each_batch(monthly_spend_df, write_batch, folder, "alerts", interval)],
        alerts_table.read,
    )


def watch_missing_invoices(
    raw: DataFrame,
    folder: str,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
    interval: str | None = None,
) -> StreamJob:
    """Keep missing-invoice alerts up to date, including their ``grain`` column.

    Each vendor's state holds its billed months and its invoice count per day of the month. A late
    invoice can change the usual billing day, so all findings for an affected vendor are recomputed.
    Only findings are stored, one per missed period; daily alert messages are generated on read.
    """
    findings_table = KeyedTable(
        raw.sparkSession, f"{folder}/alerts", [VENDOR], FINDING_SCHEMA
    )
    vendors_df = (
        get_clean_rows(raw, INVOICE)
        .groupBy(VENDOR)
        .agg(
            collect_set(month_start("invoice_date")).alias("billed_months"),
            mode(day("invoice_date"), deterministic=True).alias("commonest_day"),
        )
    )

    def write_batch(updates_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        # Counts and spend are placeholders: these rules ignore them once the usual day is known.
        months_df = updates_df.select(
            VENDOR, "commonest_day", explode("billed_months").alias("invoice_date")
        ).withColumns({"invoice_count": lit(1), "day_spend": lit(0)})
        timeline_df = build_timeline_from_days(months_df).withColumn(
            "usual_day", col("commonest_day")
        )
        findings_df = compute_vendor_findings(
            timeline_df, settings, MISSING_INVOICE_RULES
        )
        findings_table.upsert(findings_df, idempotency_key, clear=updates_df)

    def read_alerts() -> DataFrame:
        return build_alerts(findings_table.read(), ["grain", *ALERT_COLUMNS])

    return StreamJob(
        [for_each_batch(vendors_df, write_batch, folder, "alerts", interval)],
        read_alerts,
    )


def _merge_billing_sessions(
    sessions_df: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Merge sessions (``invoice_date`` to ``last_date``) whose gap is within the lapse threshold."""
    vendor_window = Window.partitionBy(VENDOR).orderBy(
        "invoice_date", "first_invoice_id"
    )
    preceding_window = vendor_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = vendor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_date = F.max("last_date")
    return (
        sessions_df.withColumns(
            {
                "previous_date": max_date.over(preceding_window),
                "final": max_date.over(full_window),
            }
        )
        .withColumns(gaps())
        .filter(col("previous_date").isNull() | exceeds_lapse_threshold(settings))
        .withColumn(
            "last_date", coalesce(lead("previous_date").over(vendor_window), "final")
        )
    )
