"""Shared DuckDB SQL for data cleaning, invoice corrections and the five alert rules."""

from __future__ import annotations


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a string as a date, or returns null if it is invalid."""
    matches_format = (
        f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"
    )
    return f"(CASE WHEN {matches_format} AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END)"


def parse_amount_sql(expr: str) -> str:
    """Build SQL that parses a string as a decimal amount, or returns null if it is invalid."""
    matches_format = f"regexp_full_match({expr}, ' *[+-]?[0-9]{{1,15}}([.][0-9]+)? *')"
    return (
        f"(CASE WHEN {matches_format} THEN try_cast(trim({expr}) AS DECIMAL(18,2)) END)"
    )


def all_non_empty_sql(*columns: str) -> str:
    """Build a predicate that is true when all columns are non-null and non-empty."""
    return "(" + " AND ".join(f"coalesce({name}, '') <> ''" for name in columns) + ")"


def typed_invoices_sql(source: str, *required_columns: str) -> str:
    """Select typed invoices with non-empty ``required_columns`` and valid dates and amounts."""
    return f"""
    SELECT * FROM (
        SELECT * REPLACE ({parse_date_sql("invoice_date")} AS invoice_date,
                          {parse_date_sql("period_end_date")} AS period_end_date,
                          {parse_amount_sql("total_amount")} AS total_amount)
        FROM {source} WHERE {all_non_empty_sql(*required_columns)})
    WHERE invoice_date IS NOT NULL AND period_end_date IS NOT NULL AND total_amount IS NOT NULL"""


def typed_lines_sql(source: str, *required_columns: str) -> str:
    """Select typed line items with non-empty ``required_columns`` and a valid period end date."""
    return f"""
    SELECT * FROM (
        SELECT * REPLACE ({parse_date_sql("period_end_date")} AS period_end_date)
        FROM {source} WHERE {all_non_empty_sql(*required_columns)})
    WHERE period_end_date IS NOT NULL"""


INVOICE_STRING_COLUMNS = (
    "invoice_id",
    "invoice_date",
    "due_date",
    "period_start_date",
    "period_end_date",
    "total_amount",
    "canonical_vendor_id",
)
LINE_STRING_COLUMNS = (
    "invoice_id",
    "line_number",
    "period_start_date",
    "period_end_date",
    "total_amount",
    "canonical_line_item_id",
    "description",
)

CLEAN_INVOICES = typed_invoices_sql("invoices", *INVOICE_STRING_COLUMNS)
CLEAN_LINES = f"""
    SELECT * REPLACE ({parse_date_sql("period_start_date")} AS period_start_date,
                      {parse_amount_sql("total_amount")} AS total_amount)
    FROM ({typed_lines_sql("invoice_lines", *LINE_STRING_COLUMNS)})"""

INVOICE_SELECT_LIST = (
    "invoice_id, invoice_date, period_end_date, total_amount, canonical_vendor_id"
)
ALERT_SELECT_LIST = "alert_date, alert_text, alert_type, alert_location, invoice_id, canonical_vendor_id"

RULE_NAMES = """
    SELECT unnest(['vendor_not_seen_alerts', 'accrual_alerts', 'large_month_increase_alerts',
                   'missing_month_alerts', 'missing_quarter_alerts']) AS rule_name"""

# Message templates for the four alert types, passed to DuckDB's format().
_VENDOR_NOT_SEEN_TEMPLATE = "First new bill in {} months from vendor {}"
_ACCRUAL_TEMPLATE = (
    "Line items from vendor {} in this invoice cover future periods (through {})"
)
_LARGE_INCREASE_TEMPLATE = "Monthly spend with {} is ${} ({}%) higher than average"
_MISSING_INVOICE_TEMPLATE = (
    "{} generally charges between on {} day of each {} invoices are sent."
    " On {}, an invoice from {} has not been received"
)

# The standard thresholds, as a select list matching the rule_settings schema.
STANDARD_SETTINGS = """
    NULL::VARCHAR AS profile_name, 90 AS lapse_days, 90 AS accrual_days, 365 AS trailing_days,
    [{min_spend: 10000, min_percent: 50}, {min_spend: 1000, min_percent: 200},
     {min_spend: 100, min_percent: 500}] AS spike_tiers,
    4 AS months_required, 2 AS quarters_required"""

LATEST_INVOICES = f"""
    SELECT {INVOICE_SELECT_LIST} FROM ({CLEAN_INVOICES})
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, invoice_date DESC,
        period_end_date DESC, total_amount DESC, canonical_vendor_id DESC) = 1"""

VALID_CORRECTIONS = f"""
    FROM ({typed_invoices_sql("invoice_corrections", "invoice_id", "canonical_vendor_id")})
    WHERE change_type = 'upsert'
    UNION ALL BY NAME
    SELECT invoice_id, change_type, changed_at, correction_id FROM invoice_corrections
    WHERE change_type = 'void' AND invoice_id <> ''"""

CORRECTED_INVOICES = f"""
    WITH usable AS ({VALID_CORRECTIONS}),
    deciding AS (
        SELECT * FROM usable QUALIFY row_number() OVER (
            PARTITION BY invoice_id ORDER BY changed_at DESC, correction_id DESC) = 1)
    SELECT {INVOICE_SELECT_LIST}, correction_id FROM deciding WHERE change_type = 'upsert'
    UNION ALL
    SELECT *, NULL FROM ({LATEST_INVOICES})
    WHERE invoice_id NOT IN (SELECT invoice_id FROM deciding)"""


def vendor_history_ctes(invoices: str = CLEAN_INVOICES) -> str:
    """Build the ``bills``, ``days``, ``months``, ``periods`` and ``usual`` CTEs."""
    return f"""
    bills AS (
        SELECT *, canonical_vendor_id AS vendor, date_trunc('month', invoice_date)::DATE AS month
        FROM ({invoices})),
    days AS (
        SELECT vendor, month, invoice_date, count(*) AS invoice_count,
               min(invoice_id) AS invoice_id, sum(total_amount) AS spend,
               lag(invoice_date) OVER (PARTITION BY vendor ORDER BY invoice_date) AS previous_date
        FROM bills GROUP BY vendor, month, invoice_date),
    months AS (
        SELECT vendor, month, sum(total_amount) AS spend, count(*) AS invoice_count,
               min(invoice_date) AS first_date, year(month) || '-' || month(month) AS label
        FROM bills GROUP BY vendor, month),
    periods AS (
        SELECT vendor, 'month' AS grain, 1 AS span, month AS start, invoice_count, first_date
        FROM months
        UNION ALL
        SELECT vendor, 'quarter', 3, date_trunc('quarter', month)::DATE, count(*), min(invoice_date)
        FROM bills GROUP BY ALL),
    usual AS (
        SELECT vendor, usual_day FROM (
            SELECT vendor, day(invoice_date)::INT AS usual_day, count(*) AS n
            FROM bills GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY vendor ORDER BY n DESC, usual_day) = 1)"""


STANDARD_THRESHOLDS = f"SELECT vendor, {STANDARD_SETTINGS} FROM usual"


def missed_periods_sql(limits: str) -> str:
    """Select unbilled periods after the required billing streak; requires ``vendor_history_ctes``.

    ``watched`` indicates whether the standard rules monitor the period.
    """
    return f"""
    SELECT vendor, profile_name, grain, missed, usual_day,
           IF(grain = 'month', start >= lo AND start <= hi, quarter(missed) > required) AS watched
    FROM (
        SELECT *, (start + to_months(span))::DATE AS missed,
               greatest(IF(grain = 'month', months_required, quarters_required), 1) AS required
        FROM periods JOIN ({limits}) USING (vendor) JOIN usual USING (vendor)
        JOIN (SELECT vendor, arg_min(month, label) AS lo, arg_max(month, label) AS hi
              FROM months GROUP BY vendor) USING (vendor)) p
    WHERE NOT EXISTS (FROM periods q WHERE q.vendor = p.vendor AND q.grain = p.grain
                                       AND q.start = p.missed)
      AND required = (
          SELECT count(*) FROM periods q WHERE q.vendor = p.vendor AND q.grain = p.grain
          AND date_diff('month', q.start, p.missed) // p.span BETWEEN 1 AND p.required)"""


def daily_missing_alerts_sql(missed_periods: str) -> str:
    """Build SQL that expands rows from ``missed_periods_sql`` into daily alerts."""
    return f"""
    SELECT 'missing_' || grain || '_alerts' AS rule_name, grain, profile_name, usual_day,
           missed + (n - 1)::INT AS alert_day,
           year(missed) || '-' || month(missed) || '-' || n AS alert_date,
           format('{_MISSING_INVOICE_TEMPLATE}', vendor, usual_day, grain, alert_date, vendor) AS alert_text,
           'no_invoice_received' AS alert_type, 'vendor' AS alert_location, '' AS invoice_id,
           vendor AS canonical_vendor_id
    FROM (SELECT *, unnest(range(usual_day, day(last_day(missed)) + 1)) AS n
          FROM ({missed_periods}))"""


def format_quotient_sql(hundredths: str, divisor: str) -> str:
    """Format a positive quotient of integers, in hundredths, as a decimal rounded half to even."""
    quotient = f"({hundredths} // {divisor})"
    twice_remainder = f"2 * ({hundredths} % {divisor})"
    rounded = f"({quotient} + ({twice_remainder} + {quotient} % 2 > {divisor})::INT)"
    return f"({rounded} // 100) || '.' || lpad(({rounded} % 100)::VARCHAR, 2, '0')"


def rule_alerts_sql(
    invoices: str = CLEAN_INVOICES,
    lines: str = CLEAN_LINES,
    limits: str = STANDARD_THRESHOLDS,
) -> str:
    """Select all alerts with ``rule_name``, ``alert_day``, ``profile_name`` and supporting values.

    ``limits`` must return one or more threshold rows per ``vendor`` and may read the ``usual`` CTE.
    """
    return f"""
    WITH {vendor_history_ctes(invoices)},
    limits AS ({limits}),
    ends AS (
        SELECT invoice_id, max(period_end_date) AS latest_end FROM (
            SELECT invoice_id, period_end_date FROM bills
            UNION ALL SELECT invoice_id, period_end_date FROM ({lines}))
        GROUP BY invoice_id),
    frames AS (
        SELECT m.vendor, m.month, m.label, m.spend, l.profile_name, l.spike_tiers,
               count(*) AS n, sum((f.spend * 100)::HUGEINT) AS total,
               sum(((m.spend - f.spend) * 100)::HUGEINT) AS excess
        FROM months m JOIN limits l ON l.vendor = m.vendor
        JOIN months f ON f.vendor = m.vendor
                     AND m.month - f.month BETWEEN 0 AND greatest(l.trailing_days, 0)
        GROUP BY ALL)
    SELECT 'vendor_not_seen_alerts' AS rule_name, profile_name, invoice_date AS alert_day,
           invoice_date::VARCHAR AS alert_date,
           date_diff('month', previous_date, invoice_date)::INT AS silent_months,
           format('{_VENDOR_NOT_SEEN_TEMPLATE}', silent_months, vendor) AS alert_text,
           'vendor_not_seen_in_a_while' AS alert_type, 'invoice' AS alert_location, invoice_id,
           vendor AS canonical_vendor_id
    FROM days JOIN limits USING (vendor)
    WHERE invoice_date - previous_date > greatest(lapse_days, 0)
    UNION ALL BY NAME
    SELECT 'accrual_alerts' AS rule_name, profile_name, invoice_date AS alert_day,
           invoice_date::VARCHAR AS alert_date, latest_end AS covered_through,
           format('{_ACCRUAL_TEMPLATE}', vendor, latest_end::VARCHAR) AS alert_text,
           'accrual_alert' AS alert_type, 'invoice' AS alert_location, invoice_id,
           vendor AS canonical_vendor_id
    FROM bills JOIN ends USING (invoice_id) JOIN limits USING (vendor)
    WHERE latest_end - invoice_date > greatest(accrual_days, 0)
    UNION ALL BY NAME
    SELECT 'large_month_increase_alerts' AS rule_name, profile_name, month AS alert_day,
           label AS alert_date, {format_quotient_sql("excess", "n")} AS excess_spend,
           {format_quotient_sql("(10000 * excess)", "total")} AS excess_percent,
           format('{_LARGE_INCREASE_TEMPLATE}', vendor, excess_spend, excess_percent) AS alert_text,
           'large_month_increase_mtd' AS alert_type, 'vendor' AS alert_location, '' AS invoice_id,
           vendor AS canonical_vendor_id
    FROM frames
    WHERE total > 0 AND list_bool_or(
        [spend > t.min_spend AND 100 * excess > t.min_percent * total FOR t IN spike_tiers])
    UNION ALL BY NAME
    {daily_missing_alerts_sql(f"FROM ({missed_periods_sql('FROM limits')}) WHERE watched")}"""


def numbered_alerts_sql(alerts: str) -> str:
    """Build SQL that adds a zero-based ``alert_id`` to rows from ``rule_alerts_sql``."""
    alert_types = """['vendor_not_seen_in_a_while', 'accrual_alert', 'large_month_increase_mtd',
                'no_invoice_received']"""
    order_by = f"""list_position({alert_types}, alert_type), canonical_vendor_id, alert_day, rule_name,
                invoice_id"""
    return f"SELECT row_number() OVER (ORDER BY {order_by}) - 1 AS alert_id, * FROM ({alerts})"


def alerts_received_before_sql(cutoff_date: str) -> str:
    """Build ``rule_alerts_sql`` over the rows received before ``cutoff_date``."""
    cutoff_filter = f"WHERE received_at < TIMESTAMP '{cutoff_date}'"
    return rule_alerts_sql(
        f"FROM ({CLEAN_INVOICES}) {cutoff_filter}",
        f"FROM ({CLEAN_LINES}) {cutoff_filter}",
    )


def alerts_after_merges_sql(surviving_ids: str) -> str:
    """Build ``rule_alerts_sql`` with each vendor id mapped to its ``surviving_vendor_id``, if any."""
    return rule_alerts_sql(
        f"""
        SELECT * REPLACE (coalesce(surviving_vendor_id, canonical_vendor_id) AS canonical_vendor_id)
        FROM (FROM ({CLEAN_INVOICES}) LEFT JOIN ({surviving_ids}) USING (canonical_vendor_id))"""
    )


def compare_runs_sql(
    first_alerts: str, second_alerts: str, first_name: str, second_name: str
) -> str:
    """Count distinct alerts per rule in two ``rule_alerts_sql`` runs, and those unique to each."""
    return f"""
    WITH compared AS (
        SELECT rule_name, in_first, in_second
        FROM (SELECT DISTINCT rule_name, {ALERT_SELECT_LIST}, true AS in_first FROM ({first_alerts}))
        FULL JOIN (SELECT DISTINCT rule_name, {ALERT_SELECT_LIST}, true AS in_second FROM ({second_alerts}))
        USING (rule_name, {ALERT_SELECT_LIST}))
    SELECT rule_name, count(in_first) AS {first_name}_alerts,
           count(in_second) AS {second_name}_alerts,
           count(in_first) FILTER (in_second IS NULL) AS only_{first_name},
           count(in_second) FILTER (in_first IS NULL) AS only_{second_name}
    FROM ({RULE_NAMES}) LEFT JOIN compared USING (rule_name) GROUP BY rule_name"""


STANDARD_ALERTS = rule_alerts_sql()
