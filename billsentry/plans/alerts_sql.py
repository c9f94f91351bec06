"""DuckDB reference queries for ``plans.alerts``."""

from billsentry.plans.common_sql import (
    ALERT_SELECT_LIST,
    CLEAN_INVOICES,
    CLEAN_LINES,
    CORRECTED_INVOICES,
    LATEST_INVOICES,
    RULE_NAMES,
    STANDARD_ALERTS,
    STANDARD_THRESHOLDS,
    alerts_after_merges_sql,
    daily_missing_alerts_sql,
    vendor_history_ctes,
    numbered_alerts_sql,
    rule_alerts_sql,
    missed_periods_sql,
)

ALL_ALERTS = f"SELECT alert_id, {ALERT_SELECT_LIST} FROM ({numbered_alerts_sql(STANDARD_ALERTS)})"

ALERT_FINDINGS = f"""
    SELECT rule_name, canonical_vendor_id, alert_day,
           IF(grain IS NULL, 1, last_day(alert_day) - alert_day + 1)::INT AS day_count, invoice_id,
           silent_months, covered_through, excess_spend::DECIMAL(38,2) AS excess_spend,
           excess_percent::DECIMAL(38,2) AS excess_percent, usual_day
    FROM ({STANDARD_ALERTS}) WHERE grain IS NULL OR day(alert_day) = usual_day"""

_OF_RULE = f"SELECT {ALERT_SELECT_LIST} FROM ({STANDARD_ALERTS}) WHERE rule_name ="
VENDOR_NOT_SEEN_ALERTS = f"{_OF_RULE} 'vendor_not_seen_alerts'"
ACCRUAL_ALERTS = f"{_OF_RULE} 'accrual_alerts'"
LARGE_MONTH_INCREASE_ALERTS = f"{_OF_RULE} 'large_month_increase_alerts'"
MISSING_MONTH_ALERTS = f"{_OF_RULE} 'missing_month_alerts'"
MISSING_QUARTER_ALERTS = f"{_OF_RULE} 'missing_quarter_alerts'"

THREE_MONTH_LIMITS = (
    f"SELECT * REPLACE (3 AS months_required) FROM ({STANDARD_THRESHOLDS})"
)
WHOLE_CALENDAR_MISSING_ALERTS = f"""
    WITH {vendor_history_ctes()}
    SELECT grain, {ALERT_SELECT_LIST}
    FROM ({daily_missing_alerts_sql(missed_periods_sql(THREE_MONTH_LIMITS))})"""

_AS_OF = "DATE '2024-10-20'"
_KNOWN_ALERTS = rule_alerts_sql(
    f"FROM ({CLEAN_INVOICES}) WHERE received_at::DATE <= {_AS_OF} AND invoice_date <= {_AS_OF}",
    f"FROM ({CLEAN_LINES}) WHERE received_at::DATE <= {_AS_OF}",
)
ALERTS_AS_OF = f"SELECT rule_name, {ALERT_SELECT_LIST} FROM ({_KNOWN_ALERTS}) WHERE alert_day <= {_AS_OF}"

_OWN_LIMITS = f"""
    WITH listed AS (
        SELECT canonical_vendor_id AS vendor, rule_settings.*
        FROM vendor_directory JOIN rule_settings USING (profile_name))
    FROM listed
    UNION ALL BY NAME
    FROM ({STANDARD_THRESHOLDS}) WHERE vendor NOT IN (SELECT vendor FROM listed)"""
ALERTS_BY_VENDOR_SETTINGS = f"SELECT {ALERT_SELECT_LIST}, profile_name FROM ({rule_alerts_sql(limits=_OWN_LIMITS)})"

_EVERY_PROFILE = "unnest((SELECT list(s) FROM rule_settings s), max_depth := 2)"
THRESHOLD_SWEEP = f"""
    SELECT profile_name, rule_name, count(alert_day) AS alert_count,
           count(DISTINCT canonical_vendor_id) AS vendor_count
    FROM (SELECT rule_name, {_EVERY_PROFILE} FROM ({RULE_NAMES}))
    LEFT JOIN ({rule_alerts_sql(limits=f"SELECT vendor, {_EVERY_PROFILE} FROM usual")})
        USING (profile_name, rule_name)
    GROUP BY ALL"""

SURVIVING_VENDOR_IDS = """
    WITH RECURSIVE holding AS (
        SELECT old_vendor_id, new_vendor_id FROM vendor_merges
        WHERE old_vendor_id <> '' AND new_vendor_id <> '' AND old_vendor_id <> new_vendor_id
        QUALIFY
        row_number() OVER (PARTITION BY old_vendor_id ORDER BY merged_at DESC, merge_id DESC) = 1),
    paths(path) AS (
        SELECT DISTINCT [unnest([old_vendor_id, new_vendor_id])] FROM holding
        UNION ALL
        SELECT list_append(path, new_vendor_id) FROM paths JOIN holding ON old_vendor_id = path[-1]
        WHERE NOT list_contains(path, new_vendor_id))
    SELECT path[1] AS canonical_vendor_id,
           IF(new_vendor_id IS NULL, path[-1], list_min(path[list_position(path, new_vendor_id):]))
               AS surviving_vendor_id,
           IF(new_vendor_id IS NULL, len(path) - 1, NULL)::INT AS hops
    FROM paths LEFT JOIN holding ON old_vendor_id = path[-1]
    WHERE new_vendor_id IS NULL OR list_contains(path, new_vendor_id)"""

ALERTS_AFTER_VENDOR_MERGES = f"SELECT rule_name, {ALERT_SELECT_LIST} FROM ({alerts_after_merges_sql(SURVIVING_VENDOR_IDS)})"

ALERT_CHANGES_AFTER_CORRECTIONS = f"""
    WITH earlier AS (SELECT rule_name, {ALERT_SELECT_LIST} FROM ({rule_alerts_sql(LATEST_INVOICES)})),
    later AS (SELECT rule_name, {ALERT_SELECT_LIST} FROM ({rule_alerts_sql(CORRECTED_INVOICES)}))
    SELECT 'added' AS effect, * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later)"""

ALERT_SUMMARY_CUBE = f"""
    SELECT coalesce(kind, '(all)') AS alert_type, coalesce(spend_kind, '(all)') AS category,
           coalesce(in_year, '(all)') AS alert_year, count(*) AS alert_count,
           count(DISTINCT canonical_vendor_id) AS vendor_count
    FROM (SELECT alert_type AS kind, coalesce(category, '(none)') AS spend_kind,
                 year(alert_day)::VARCHAR AS in_year, canonical_vendor_id
          FROM ({STANDARD_ALERTS}) LEFT JOIN vendor_directory USING (canonical_vendor_id))
    GROUP BY CUBE (kind, spend_kind, in_year) HAVING count(*) > 0"""

VENDOR_ALERT_RANKING = f"""
    WITH incidents AS (
        SELECT DISTINCT canonical_vendor_id, rule_name, invoice_id,
               IF(grain IS NULL, alert_day, last_day(alert_day))
        FROM ({STANDARD_ALERTS})),
    counted AS (
        SELECT canonical_vendor_id, coalesce(category, '(none)') AS category,
               count(*) FILTER (rule_name = 'vendor_not_seen_alerts') AS not_seen_count,
               count(*) FILTER (rule_name = 'accrual_alerts') AS accrual_count,
               count(*) FILTER (rule_name = 'large_month_increase_alerts') AS increase_count,
               count(*) FILTER (rule_name = 'missing_month_alerts') AS missed_months,
               count(*) FILTER (rule_name = 'missing_quarter_alerts') AS missed_quarters,
               count(rule_name) AS incident_count
        FROM (SELECT DISTINCT canonical_vendor_id FROM ({CLEAN_INVOICES}))
        LEFT JOIN incidents USING (canonical_vendor_id)
        LEFT JOIN vendor_directory USING (canonical_vendor_id)
        GROUP BY ALL)
    SELECT *,
           (rank() OVER (PARTITION BY category ORDER BY incident_count DESC))::INT AS category_rank
    FROM counted"""
