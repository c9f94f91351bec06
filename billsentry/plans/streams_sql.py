"""DuckDB reference SQL for the ``plans.streams`` output tables after all input is processed."""

from billsentry.plans import alerts_sql
from billsentry.plans.common_sql import (
    ALERT_SELECT_LIST,
    CLEAN_INVOICES,
    CORRECTED_INVOICES,
    INVOICE_SELECT_LIST,
    STANDARD_ALERTS,
)
from billsentry.plans.intake_sql import SCREENED_ROWS

STREAM_INVOICE_DEDUP = f"SELECT DISTINCT {INVOICE_SELECT_LIST} FROM ({CLEAN_INVOICES})"

STREAM_INTAKE_MONITOR = f"""
    SELECT source_table, received_at::DATE - back::INT AS window_start, count(*) AS row_count,
           count(*) FILTER (reason = 'missing') AS missing_count,
           count(*) FILTER (reason = 'malformed') AS malformed_count,
           count(*) FILTER (reason IS NULL) AS clean_count
    FROM (SELECT *, unnest(range(7)) AS back FROM ({SCREENED_ROWS})) GROUP BY ALL"""

STREAM_VENDOR_NOT_SEEN = alerts_sql.VENDOR_NOT_SEEN_ALERTS

STREAM_ACCRUAL_ALERTS = f"SELECT DISTINCT * FROM ({alerts_sql.ACCRUAL_ALERTS})"

STREAM_LARGE_MONTH_INCREASE = alerts_sql.LARGE_MONTH_INCREASE_ALERTS

STREAM_MISSING_INVOICES = f"SELECT grain, {ALERT_SELECT_LIST} FROM ({STANDARD_ALERTS}) WHERE grain IS NOT NULL"

STREAM_MONTH_END_NOTICES = f"""
    WITH bills AS ({CLEAN_INVOICES}),
    arrivals AS (
        SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS month,
               min(received_at) AS arrived FROM bills GROUP BY ALL),
    expected AS (
        SELECT canonical_vendor_id, (month + to_months(n))::DATE AS month,
               month + to_months(n + 1) AS closing
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS n FROM arrivals)
        WHERE arrived < closing GROUP BY ALL HAVING count(*) = 4)
    SELECT canonical_vendor_id, month AS missed_month, arrived::DATE AS arrived_on
    FROM expected LEFT JOIN arrivals USING (canonical_vendor_id, month)
    WHERE (arrived IS NULL OR arrived >= closing)
      AND closing <= (SELECT max(received_at) FROM bills)"""

STREAM_CORRECTED_SPEND = f"""
    SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS invoice_month,
           count(*) AS invoice_count, sum(total_amount)::DECIMAL(28,2) AS spend
    FROM ({CORRECTED_INVOICES}) GROUP BY ALL"""
