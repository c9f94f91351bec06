"""DuckDB reference SQL for the final state of the tables in ``plans.stored``."""

from billsentry.plans.common_sql import (
    ALERT_SELECT_LIST,
    CLEAN_INVOICES,
    CORRECTED_INVOICES,
    INVOICE_SELECT_LIST,
    STANDARD_ALERTS,
    VALID_CORRECTIONS,
    alerts_received_before_sql,
    numbered_alerts_sql,
)

_ALERT_MONTH = "date_trunc('month', alert_day)::DATE AS alert_month"

ALERTS_TABLE_PUBLISH = f"SELECT alert_id, {ALERT_SELECT_LIST}, {_ALERT_MONTH} FROM ({numbered_alerts_sql(STANDARD_ALERTS)})"

_IDENTITY = "rule_name, canonical_vendor_id, alert_date, invoice_id"
_FIRST_RUN = f"SELECT DISTINCT * FROM ({alerts_received_before_sql('2024-07-01')})"
ALERTS_INCREMENTAL_MERGE = f"""
    WITH earlier AS ({numbered_alerts_sql(_FIRST_RUN)}),
    later AS (SELECT DISTINCT * FROM ({STANDARD_ALERTS}))
    SELECT alert_id, rule_name, alert_date,
           coalesce(later.alert_text, earlier.alert_text) AS alert_text,
           earlier.alert_type, earlier.alert_location, invoice_id, canonical_vendor_id,
           CASE WHEN later.alert_text = earlier.alert_text THEN 'unchanged'
                WHEN later.alert_text <> earlier.alert_text THEN 'updated'
                ELSE 'withdrawn' END AS status
    FROM earlier LEFT JOIN later USING ({_IDENTITY})
    UNION ALL
    SELECT alert_id + (SELECT count(*) FROM earlier), rule_name, {ALERT_SELECT_LIST}, 'new'
    FROM ({numbered_alerts_sql(f"FROM later ANTI JOIN earlier USING ({_IDENTITY})")})"""

_IN_RANGE = "alert_day BETWEEN DATE '2023-07-01' AND DATE '2023-12-31'"
ALERTS_BACKFILL = f"""
    SELECT {_ALERT_MONTH}, {ALERT_SELECT_LIST} FROM ({STANDARD_ALERTS}) WHERE {_IN_RANGE}
    UNION ALL
    SELECT {_ALERT_MONTH}, {ALERT_SELECT_LIST} FROM ({alerts_received_before_sql("2024-01-01")})
    WHERE NOT ({_IN_RANGE})"""

INVOICE_CORRECTIONS_MERGE = CORRECTED_INVOICES

_VALUES = "invoice_date, period_end_date, total_amount, canonical_vendor_id"
INVOICE_VERSION_HISTORY = f"""
    WITH usable AS ({VALID_CORRECTIONS}),
    events AS (
        SELECT {INVOICE_SELECT_LIST}, changed_at AS valid_from, correction_id FROM usable
        UNION ALL
        SELECT {INVOICE_SELECT_LIST}, received_at, NULL FROM ({CLEAN_INVOICES}) i WHERE NOT EXISTS (
            FROM usable u WHERE u.invoice_id = i.invoice_id AND u.changed_at <= i.received_at)),
    deciding AS (
        SELECT *, concat_ws('|', {_VALUES}) AS state FROM events QUALIFY row_number() OVER (
            PARTITION BY invoice_id, valid_from ORDER BY correction_id DESC, ({_VALUES}) DESC) = 1),
    turns AS (
        SELECT * FROM deciding
        QUALIFY state <> lag(state, 1, '') OVER (PARTITION BY invoice_id ORDER BY valid_from)),
    stretches AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY invoice_id ORDER BY valid_from) AS valid_to
        FROM turns)
    SELECT invoice_id,
           row_number() OVER (PARTITION BY invoice_id ORDER BY valid_from)::INT AS version_number,
           valid_from, valid_to, {_VALUES}, correction_id
    FROM stretches WHERE state <> ''"""

MONTHLY_SPEND_INCREMENTAL = f"""
    SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS invoice_month,
           sum(total_amount)::DECIMAL(28,2) AS spend, count(*) AS invoice_count,
           min(invoice_date) AS first_invoice_date,
           count(DISTINCT year(received_at)) AS delivery_count
    FROM ({CLEAN_INVOICES}) GROUP BY ALL"""
