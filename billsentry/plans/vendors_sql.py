"""DuckDB SQL equivalents of the queries in ``plans.vendors``.

The spike-free baseline has no SQL equivalent; its test iterates over vendor months in Python.
"""

from billsentry.plans.alerts_sql import THREE_MONTH_LIMITS
from billsentry.plans.common_sql import (
    STANDARD_THRESHOLDS,
    vendor_history_ctes,
    missed_periods_sql,
    parse_date_sql,
)

_WITH = f"WITH {vendor_history_ctes()}"

INVOICE_GAPS = f"""{_WITH}
    SELECT vendor AS canonical_vendor_id, invoice_date, invoice_count, previous_date,
           (invoice_date - previous_date)::INT AS gap_days,
           date_diff('month', previous_date, invoice_date)::INT AS gap_months
    FROM days"""

BILLING_DAY_FREQUENCY = f"""{_WITH}
    SELECT *, (rank() OVER (PARTITION BY canonical_vendor_id
                            ORDER BY invoice_count DESC, day_of_month))::INT AS day_rank
    FROM (SELECT canonical_vendor_id, day(invoice_date)::INT AS day_of_month,
                 count(*) AS invoice_count FROM bills GROUP BY ALL)"""

VENDOR_BILLING_PROFILE = f"""{_WITH}
    SELECT canonical_vendor_id, count(*) AS invoice_count,
           sum(total_amount)::DECIMAL(28,2) AS spend,
           min(invoice_date) AS first_date, max(invoice_date) AS last_date,
           count(DISTINCT month)::INT AS billed_months,
           count(DISTINCT date_trunc('quarter', month))::INT AS billed_quarters,
           usual_day, median_gap_days
    FROM bills JOIN usual USING (vendor)
    JOIN (SELECT vendor, median(invoice_date - previous_date) AS median_gap_days
          FROM days GROUP BY vendor) USING (vendor)
    GROUP BY ALL"""

VENDOR_PERIOD_CALENDAR = f"""{_WITH},
    calendar AS (
        SELECT vendor, grain, span, unnest(generate_series(
            min(start), max(start) + to_months(span), to_months(span)))::DATE AS start
        FROM periods GROUP BY vendor, grain, span),
    preceded AS (
        SELECT vendor, grain, (start + to_months(span * n))::DATE AS start, count(*) AS billed
        FROM (SELECT *, unnest(IF(grain = 'month', [1, 2, 3], [1, 2])) AS n FROM periods)
        GROUP BY ALL)
    SELECT vendor AS canonical_vendor_id, grain, start AS period_start,
           coalesce(invoice_count, 0) AS invoice_count, first_date AS first_invoice_date,
           coalesce(billed, 0)::INT AS prior_billed
    FROM calendar LEFT JOIN periods USING (vendor, grain, start)
    LEFT JOIN preceded USING (vendor, grain, start)"""

BILLING_STREAKS = f"""{_WITH},
    runs AS (
        SELECT vendor AS canonical_vendor_id, min(month) AS first_month, max(month) AS last_month,
               count(*)::INT AS month_count, sum(spend)::DECIMAL(28,2) AS spend
        FROM (SELECT *, year(month) * 12 + month(month)
                        - row_number() OVER (PARTITION BY vendor ORDER BY month) AS run FROM months)
        GROUP BY vendor, run)
    SELECT *, (date_diff('month', last_month, lead(first_month) OVER (
        PARTITION BY canonical_vendor_id ORDER BY first_month)) - 1)::INT AS pause_months
    FROM runs"""

USUAL_DAY_HISTORY = f"""{_WITH},
    counts AS (
        SELECT m.vendor, m.month, day(d.invoice_date)::INT AS day, sum(d.invoice_count) AS n
        FROM months m JOIN days d ON d.vendor = m.vendor AND d.month <= m.month GROUP BY ALL),
    leaders AS (
        SELECT vendor AS canonical_vendor_id, month AS invoice_month,
               first(day ORDER BY n DESC, day) AS usual_day, max(n)::BIGINT AS day_count,
               sum(n)::BIGINT AS invoice_count
        FROM counts GROUP BY vendor, month)
    SELECT *, usual_day <> lag(usual_day, 1, usual_day) OVER (
        PARTITION BY canonical_vendor_id ORDER BY invoice_month) AS shifted
    FROM leaders"""

DORMANT_VENDORS = f"""{_WITH},
    latest AS (
        SELECT vendor, max(invoice_date) AS last_date,
               (DATE '2024-12-31' - max(invoice_date))::INT AS silent_days
        FROM bills WHERE invoice_date <= DATE '2024-12-31' GROUP BY vendor)
    SELECT canonical_vendor_id, vendor_name, last_date, silent_days,
           sum(total_amount)::DECIMAL(28,2) AS final_year_spend
    FROM latest JOIN bills USING (vendor) LEFT JOIN vendor_directory USING (canonical_vendor_id)
    WHERE silent_days > 90 AND last_date - invoice_date BETWEEN 0 AND 365 GROUP BY ALL"""

MISSED_PERIODS = f"""{_WITH}
    SELECT vendor AS canonical_vendor_id, grain, missed AS period_start, p.usual_day,
           len(range(p.usual_day, day(last_day(missed)) + 1))::INT AS alert_days,
           coalesce(standard.watched, false) AS caught_as_written,
           (SELECT min(invoice_date) FROM days d WHERE d.vendor = p.vendor AND d.month > p.missed)
               AS next_invoice_date
    FROM ({missed_periods_sql(THREE_MONTH_LIMITS)}) p
    LEFT JOIN ({missed_periods_sql(STANDARD_THRESHOLDS)}) standard USING (vendor, grain, missed)"""

VENDOR_WATCHED_MONTHS = f"""{_WITH},
    spans AS (
        SELECT vendor, min(month) AS first_month, max(month) AS last_month,
               first(month ORDER BY label) AS watched_from,
               last(month ORDER BY label) AS watched_through
        FROM months GROUP BY vendor)
    SELECT vendor AS canonical_vendor_id, first_month, last_month, watched_from, watched_through,
           count(*) AS billed_months,
           count(*) FILTER (month < watched_from OR month > watched_through) AS unwatched_months
    FROM months JOIN spans USING (vendor) GROUP BY ALL"""

_EXPECTED = """
    expected AS (
        SELECT vendor, (month + to_months(n))::DATE AS month, sum(spend) AS recent_spend
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS n FROM months) GROUP BY ALL HAVING count(*) = 4)"""

OVERDUE_INVOICE_REMINDERS = f"""{_WITH}, {_EXPECTED}
    SELECT vendor AS canonical_vendor_id, month + (n - 1)::INT AS reminder_date, usual_day,
           (n - usual_day)::INT AS days_overdue, first_date AS resolved_on
    FROM (SELECT *, unnest(range(usual_day, day(last_day(month)) + 1)) AS n
          FROM expected JOIN usual USING (vendor) LEFT JOIN months USING (vendor, month))
    WHERE first_date IS NULL OR n < day(first_date)"""

MISSING_INVOICE_ACCRUALS = f"""{_WITH}, {_EXPECTED}
    SELECT e.vendor AS canonical_vendor_id, e.month AS missed_month,
           round(recent_spend * 0.25, 2)::DECIMAL(28,2) AS accrual_amount,
           least(e.month + (usual_day - 1), last_day(e.month)) AS expected_date,
           later.spend::DECIMAL(28,2) AS next_month_spend
    FROM (FROM expected ANTI JOIN months USING (vendor, month)) e JOIN usual USING (vendor)
    LEFT JOIN months later ON later.vendor = e.vendor AND later.month = last_day(e.month) + 1"""

VENDOR_MONTHLY_SPEND = f"""{_WITH}
    SELECT m.vendor AS canonical_vendor_id, m.month AS invoice_month,
           m.spend::DECIMAL(28,2) AS spend, count(*)::INT AS frame_months,
           sum(f.spend)::DOUBLE / count(*) AS trailing_mean,
           sum(m.spend - f.spend)::DOUBLE / nullif(sum(f.spend), 0)::DOUBLE AS increase_rate
    FROM months m JOIN months f ON f.vendor = m.vendor AND m.month - f.month BETWEEN 0 AND 365
    GROUP BY m.vendor, m.month, m.spend"""

MONTH_TO_DATE_SPIKE_ONSET = f"""{_WITH},
    earlier AS (
        SELECT m.vendor, m.month, m.spend AS month_spend, count(f.month) + 1 AS n,
               coalesce(sum(f.spend), 0) AS earlier_spend
        FROM months m
        LEFT JOIN months f ON f.vendor = m.vendor AND m.month - f.month BETWEEN 1 AND 365
        GROUP BY ALL),
    running AS (
        SELECT *, sum(spend) OVER (PARTITION BY vendor, month ORDER BY invoice_date) AS s,
               max(invoice_date) OVER (PARTITION BY vendor, month) AS last_date
        FROM days JOIN earlier USING (vendor, month))
    SELECT vendor AS canonical_vendor_id, month AS invoice_month, min(invoice_date) AS onset_date,
           first(s ORDER BY invoice_date)::DECIMAL(28,2) AS onset_spend,
           month_spend::DECIMAL(28,2) AS month_spend, max(invoice_date) = last_date AS still_fires
    FROM (SELECT *, s + earlier_spend AS total FROM running)
    WHERE total > 0 AND (s > 10000 AND 2 * s * n > 3 * total OR s > 1000 AND s * n > 3 * total
                         OR s > 100 AND s * n > 6 * total)
    GROUP BY vendor, month, month_spend, last_date"""

INCREASE_TIER_TUNING = f"""{_WITH},
    tiers(min_spend, written_percent) AS (VALUES (100, 500), (1000, 200), (10000, 50)),
    verdicts AS (
        SELECT canonical_vendor_id AS vendor,
               date_trunc('month', {parse_date_sql("invoice_month")})::DATE AS month,
               arg_max(overcharged, (audited_at, audit_id)) = 1 AS bad
        FROM spend_audits WHERE overcharged IN (0, 1) GROUP BY ALL),
    audited AS (
        SELECT m.vendor, m.month, bad, m.month < DATE '2024-01-01' AS trains,
               if(m.spend > 10000, 10000, if(m.spend > 1000, 1000, 100)) AS min_spend,
               sum(m.spend - f.spend) AS excess, sum(f.spend) AS total
        FROM months m JOIN verdicts USING (vendor, month)
        JOIN months f ON f.vendor = m.vendor AND m.month - f.month BETWEEN 0 AND 365
        WHERE m.spend > 100 GROUP BY ALL HAVING sum(f.spend) > 0),
    tried AS (
        SELECT min_spend, written_percent, p::INT AS p, count(*) FILTER (trains) AS train_months,
               count(*) FILTER (NOT trains) AS test_months,
               count(*) FILTER (NOT trains AND bad) AS test_overcharged,
               count(*) FILTER (trains AND (100 * excess > p * total) <> bad) AS errors,
               count(*) FILTER (NOT trains AND 100 * excess > p * total AND bad) AS caught,
               count(*) FILTER (NOT trains AND 100 * excess > p * total AND NOT bad) AS mistaken
        FROM tiers CROSS JOIN range(1201) r(p) LEFT JOIN audited USING (min_spend) GROUP BY ALL)
    SELECT min_spend, w.written_percent, t.p AS tuned_percent, w.train_months, w.test_months,
           w.test_overcharged, w.caught AS written_caught, w.mistaken AS written_false,
           t.caught AS tuned_caught, t.mistaken AS tuned_false
    FROM tried w JOIN tried t USING (min_spend)
    WHERE w.p = w.written_percent AND (t.train_months > 0 OR t.p = w.p)
    QUALIFY row_number() OVER (PARTITION BY min_spend ORDER BY t.errors, t.p) = 1"""
