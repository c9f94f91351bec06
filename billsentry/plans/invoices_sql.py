"""DuckDB reference SQL for the queries in ``plans.invoices``."""

from billsentry.plans.common_sql import (
    CLEAN_INVOICES,
    CLEAN_LINES,
    STANDARD_ALERTS,
    format_quotient_sql,
    parse_date_sql,
)

INVOICE_COVERAGE = f"""
    SELECT invoice_id, invoice_date, header_end, line_end, coalesce(n, 0) AS line_count,
           greatest(header_end, line_end) AS latest_end,
           (latest_end - invoice_date)::INT AS days_ahead
    FROM (SELECT invoice_id, min(invoice_date) AS invoice_date, max(period_end_date) AS header_end
          FROM ({CLEAN_INVOICES}) GROUP BY invoice_id)
    FULL JOIN (SELECT invoice_id, max(period_end_date) AS line_end, count(*) AS n
               FROM ({CLEAN_LINES}) GROUP BY invoice_id) USING (invoice_id)"""

SPIKE_DRIVERS = f"""
    WITH costs AS (
        SELECT canonical_vendor_id, invoice_month, canonical_line_item_id,
               sum(total_amount)::DECIMAL(28,2) AS amount
        FROM (SELECT DISTINCT invoice_id, canonical_vendor_id,
                     date_trunc('month', invoice_date)::DATE AS invoice_month
              FROM ({CLEAN_INVOICES}))
        JOIN ({CLEAN_LINES}) USING (invoice_id) WHERE total_amount IS NOT NULL GROUP BY ALL),
    spikes AS (
        SELECT canonical_vendor_id, alert_day AS invoice_month FROM ({STANDARD_ALERTS})
        WHERE rule_name = 'large_month_increase_alerts')
    SELECT canonical_vendor_id, invoice_month,
           (row_number() OVER (PARTITION BY canonical_vendor_id, invoice_month
               ORDER BY costs.amount DESC, canonical_line_item_id))::INT AS item_rank,
           canonical_line_item_id, costs.amount AS item_amount,
           coalesce(earlier.amount, 0) AS previous_amount
    FROM spikes JOIN costs USING (canonical_vendor_id, invoice_month)
    LEFT JOIN (SELECT * REPLACE (last_day(invoice_month) + 1 AS invoice_month) FROM costs) earlier
        USING (canonical_vendor_id, invoice_month, canonical_line_item_id)
    QUALIFY item_rank <= 3"""

PREPAID_AMORTIZATION = f"""
    WITH owners AS (
        SELECT invoice_id, invoice_date, canonical_vendor_id FROM ({CLEAN_INVOICES}) QUALIFY
        row_number() OVER (PARTITION BY invoice_id ORDER BY invoice_date, canonical_vendor_id) = 1),
    prepaid AS (
        SELECT row_number() OVER () AS line, canonical_vendor_id, period_start_date,
               period_end_date, (total_amount::DECIMAL(28,2) * 100)::HUGEINT AS cents,
               period_end_date - period_start_date + 1 AS all_days
        FROM ({CLEAN_LINES}) JOIN owners USING (invoice_id)
        WHERE total_amount IS NOT NULL AND all_days > 0 AND period_end_date - invoice_date > 90),
    used AS (
        SELECT *, least(last_day(expense_month), period_end_date) - period_start_date + 1 AS days,
               sign(cents) * ((2 * abs(cents) * days + all_days) // (2 * all_days)) AS used_cents
        FROM (SELECT *, unnest(generate_series(date_trunc('month', period_start_date),
                  period_end_date, INTERVAL 1 MONTH))::DATE AS expense_month FROM prepaid))
    SELECT canonical_vendor_id, expense_month, count(*) AS line_count,
           (sum(used_cents - used_earlier)::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS expense,
           (sum(cents - used_cents)::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS remaining
    FROM (SELECT *, lag(used_cents, 1, 0) OVER (PARTITION BY line ORDER BY expense_month)
                    AS used_earlier FROM used)
    GROUP BY canonical_vendor_id, expense_month"""

DOUBLE_BILLING_SUSPECTS = f"""
    SELECT *, lag(invoice_id) OVER in_order AS earlier_invoice_id,
           (invoice_date - lag(invoice_date) OVER in_order)::INT AS days_apart
    FROM (SELECT canonical_vendor_id, total_amount, invoice_id, min(invoice_date) AS invoice_date
          FROM ({CLEAN_INVOICES}) WHERE total_amount > 0 GROUP BY ALL)
    WINDOW in_order AS (
        PARTITION BY canonical_vendor_id, total_amount ORDER BY invoice_date, invoice_id)
    QUALIFY days_apart <= 6"""

SERVICE_PERIOD_BREAKS = f"""
    WITH spans AS (
        SELECT DISTINCT canonical_vendor_id, {parse_date_sql("period_start_date")} AS period_start_date,
               period_end_date FROM ({CLEAN_INVOICES})),
    covered AS (
        SELECT *, max(period_end_date) OVER (
            PARTITION BY canonical_vendor_id ORDER BY period_start_date, period_end_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
        FROM spans WHERE period_start_date <= period_end_date)
    SELECT *, IF(period_start_date > covered_until, 'gap', 'overlap') AS break_type,
           IF(break_type = 'gap', period_start_date - covered_until - 1,
              least(period_end_date, covered_until) - period_start_date + 1)::INT AS break_days
    FROM covered WHERE period_start_date <> covered_until + 1"""

_FLAGGED_INVOICES = f"""
    WITH alerts AS ({STANDARD_ALERTS}),
    flagged AS (
        SELECT *,
            EXISTS (FROM alerts a WHERE a.rule_name = 'vendor_not_seen_alerts'
                    AND a.canonical_vendor_id = b.canonical_vendor_id
                    AND a.alert_day = b.invoice_date) AS after_silence,
            EXISTS (FROM alerts a WHERE a.rule_name = 'accrual_alerts'
                    AND a.canonical_vendor_id = b.canonical_vendor_id
                    AND a.invoice_id = b.invoice_id
                    AND a.alert_day = b.invoice_date) AS covers_future,
            EXISTS (FROM alerts a WHERE a.rule_name = 'large_month_increase_alerts'
                    AND a.canonical_vendor_id = b.canonical_vendor_id
                    AND last_day(a.alert_day) = last_day(b.invoice_date)) AS in_spike_month
        FROM (SELECT invoice_id, canonical_vendor_id, invoice_date,
                     max(total_amount) AS total_amount
              FROM ({CLEAN_INVOICES}) GROUP BY ALL) b)
    SELECT *, after_silence::INT + covers_future::INT + in_spike_month::INT AS flag_count
    FROM flagged"""

INVOICE_REVIEW_QUEUE = f"SELECT * FROM ({_FLAGGED_INVOICES}) WHERE flag_count >= 2"

RULE_DISPUTE_RATES = f"""
    WITH ids AS (
        SELECT invoice_id, bool_or(after_silence) AS after_silence,
               bool_or(covers_future) AS covers_future, bool_or(in_spike_month) AS in_spike_month
        FROM ({_FLAGGED_INVOICES}) GROUP BY invoice_id),
    verdicts AS (
        SELECT invoice_id, disputed FROM invoice_reviews WHERE disputed IN (0, 1) QUALIFY
        row_number() OVER (PARTITION BY invoice_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
    SELECT after_silence, covers_future, in_spike_month, count(*) AS invoice_count,
           count(disputed) AS reviewed_count, count(*) FILTER (disputed = 1) AS disputed_count,
           disputed_count / nullif(reviewed_count, 0) AS dispute_rate
    FROM ids LEFT JOIN verdicts USING (invoice_id)
    GROUP BY after_silence, covers_future, in_spike_month"""

FIXED_PRICE_CHANGES = f"""
    WITH prices AS (
        SELECT canonical_vendor_id, invoice_date,
               IF(count(DISTINCT total_amount) = 1, min(total_amount), NULL) AS new_price
        FROM ({CLEAN_INVOICES}) WHERE total_amount > 0 GROUP BY ALL),
    compared AS (
        SELECT *, list(new_price) OVER (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS past,
               lead([new_price]) OVER in_order AS following_price
        FROM prices WINDOW in_order AS (PARTITION BY canonical_vendor_id ORDER BY invoice_date)),
    changes AS (
        SELECT *, past[1] AS old_price, (old_price::DECIMAL(28,2) * 100)::HUGEINT AS cents,
               (abs(new_price::DECIMAL(28,2) - old_price) * 1000000)::HUGEINT AS change
        FROM compared WHERE past[1] = past[2] AND past[2] = past[3] AND new_price <> past[1])
    SELECT canonical_vendor_id, invoice_date, old_price, new_price,
           (IF(new_price < old_price, '-', '') || {format_quotient_sql("change", "cents")})::DECIMAL(38,2)
               AS change_percent,
           list_contains(following_price, new_price) AS lasting
    FROM changes"""

OVERDUE_ON_ARRIVAL = f"""
    WITH first_deliveries AS (
        SELECT *, {parse_date_sql("due_date")} AS due, (received_at::DATE - due)::INT AS days
        FROM ({CLEAN_INVOICES}) WHERE due IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY canonical_vendor_id, invoice_id, due
                                   ORDER BY received_at, total_amount) = 1)
    SELECT canonical_vendor_id, count(*) AS invoice_count,
           count(*) FILTER (days > 0) AS overdue_count,
           (sum(total_amount) FILTER (days > 0))::DECIMAL(28,2) AS overdue_amount,
           max(days) AS max_days_overdue
    FROM first_deliveries GROUP BY canonical_vendor_id HAVING max(days) > 0"""
