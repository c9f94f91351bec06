"""DuckDB reference SQL for the queries in ``plans.intake``.

Queries over uploaded files have no reference SQL; their tests parse the files with Python's csv
module.
"""

from __future__ import annotations

from collections.abc import Sequence

from billsentry.plans.common_sql import (
    CLEAN_INVOICES,
    CLEAN_LINES,
    INVOICE_STRING_COLUMNS,
    INVOICE_SELECT_LIST,
    LINE_STRING_COLUMNS,
    STANDARD_ALERTS,
    alerts_after_merges_sql,
    all_non_empty_sql,
    rule_alerts_sql,
    compare_runs_sql,
    typed_invoices_sql,
    typed_lines_sql,
    parse_amount_sql,
    parse_date_sql,
)


def _is_invalid_sql(name: str) -> str:
    if name.endswith("_date"):
        return f"{parse_date_sql(name)} IS NULL"
    return f"{parse_amount_sql(name)} IS NULL" if name == "total_amount" else "false"


def _validate_table_sql(
    table: str, string_columns: Sequence[str], checked: Sequence[str]
) -> str:
    missing_exprs = ", ".join(
        f"IF({all_non_empty_sql(name)}, NULL, '{name}')"
        for name in sorted(string_columns)
    )
    malformed_exprs = ", ".join(
        f"IF({_is_invalid_sql(name)}, '{name}', NULL)" for name in sorted(checked)
    )
    return f"""
    SELECT '{table}' AS source_table, invoice_id, received_at,
           CASE WHEN gaps <> '' THEN 'missing' WHEN faults <> '' THEN 'malformed' END AS reason,
           IF(gaps <> '', gaps, faults) AS bad_columns
    FROM (SELECT *, concat_ws(',', {missing_exprs}) AS gaps, concat_ws(',', {malformed_exprs}) AS faults
          FROM {table})"""


def _column_profile_sql(table: str, string_columns: Sequence[str], name: str) -> str:
    other_columns = [column for column in string_columns if column != name]
    return f"""
    SELECT '{table}' AS source_table, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(*) FILTER ({name} = '') AS empty_count,
           count(*) FILTER ({name} <> '' AND {_is_invalid_sql(name)}) AS invalid_count,
           count(*) FILTER (NOT {all_non_empty_sql(name)} AND {all_non_empty_sql(*other_columns)}) AS only_missing_count,
           count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_length
    FROM {table}"""


def _invoice_totals_sql(table: str) -> str:
    amount = parse_amount_sql("total_amount")
    return f"""
    SELECT invoice_id, count(*) AS n, sum({amount})::DECIMAL(28,2) AS total
    FROM {table} WHERE invoice_id <> '' AND {amount} IS NOT NULL GROUP BY invoice_id"""


INVOICES_CLEAN = f"SELECT {INVOICE_SELECT_LIST}, received_at FROM ({CLEAN_INVOICES})"

INVOICE_LINES_CLEAN = f"""
    SELECT invoice_id, line_number, period_start_date, period_end_date, total_amount,
           canonical_line_item_id, received_at
    FROM ({CLEAN_LINES})"""

SCREENED_ROWS = f"""
    {_validate_table_sql("invoices", INVOICE_STRING_COLUMNS, ["invoice_date", "period_end_date", "total_amount"])}
    UNION ALL {_validate_table_sql("invoice_lines", LINE_STRING_COLUMNS, ["period_end_date"])}"""

REJECTED_ROWS = f"SELECT * FROM ({SCREENED_ROWS}) WHERE reason IS NOT NULL"

COLUMN_QUALITY_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, string_columns, name)
    for table, string_columns in (
        ("invoices", INVOICE_STRING_COLUMNS),
        ("invoice_lines", LINE_STRING_COLUMNS),
    )
    for name in string_columns
)

REPEATED_INVOICE_IDS = f"""
    SELECT invoice_id, count(*) AS row_count, count(DISTINCT ({INVOICE_SELECT_LIST})) AS version_count,
           count(DISTINCT canonical_vendor_id) AS vendor_count,
           sum(total_amount)::DECIMAL(28,2) AS summed_amount,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM ({CLEAN_INVOICES}) GROUP BY invoice_id HAVING count(*) > 1"""

INVOICE_LINE_RECONCILIATION = f"""
    SELECT invoice_id, coalesce(h.n, 0) AS invoice_rows, coalesce(l.n, 0) AS line_rows,
           h.total AS invoice_total, l.total AS line_total,
           CASE WHEN h.n IS NULL THEN 'orphan_lines' WHEN l.n IS NULL THEN 'no_lines'
                WHEN h.total = l.total THEN 'balanced' ELSE 'unbalanced' END AS status
    FROM ({_invoice_totals_sql("invoices")}) h FULL JOIN ({_invoice_totals_sql("invoice_lines")}) l USING (invoice_id)"""

_LENIENT_ALERTS = rule_alerts_sql(
    typed_invoices_sql("invoices", "invoice_id", "canonical_vendor_id"),
    typed_lines_sql("invoice_lines", "invoice_id"),
)
NULL_DROP_ALERT_IMPACT = compare_runs_sql(
    STANDARD_ALERTS, _LENIENT_ALERTS, "strict", "lenient"
)

LATE_ARRIVAL_REPORT = f"""
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, count(*) AS invoice_count,
           count(*) FILTER (late) AS late_count,
           coalesce(sum(total_amount) FILTER (late), 0)::DECIMAL(28,2) AS late_amount,
           list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_delay_days,
           max(delay) AS max_delay_days
    FROM (SELECT *, (received_at::DATE - invoice_date)::INT AS delay,
                 received_at::DATE > last_day(invoice_date) AS late FROM ({CLEAN_INVOICES}))
    GROUP BY 1"""

VENDOR_ID_VARIANTS = rf"""
    SELECT canonical_vendor_id,
           first(canonical_vendor_id) OVER (
               PARTITION BY lower(regexp_replace(canonical_vendor_id, '[\s\pZ]', '', 'g'))
               ORDER BY count(*) DESC, canonical_vendor_id) AS surviving_vendor_id,
           count(*) AS invoice_count, sum(total_amount)::DECIMAL(28,2) AS spend
    FROM ({CLEAN_INVOICES}) GROUP BY canonical_vendor_id
    QUALIFY canonical_vendor_id <> surviving_vendor_id"""

ID_VARIANT_ALERT_IMPACT = compare_runs_sql(
    STANDARD_ALERTS, alerts_after_merges_sql(VENDOR_ID_VARIANTS), "exact", "pooled"
)
