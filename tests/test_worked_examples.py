"""Test reports on synthetic invoices against hand-computed rows on both sides of each threshold.

Expected rows are written as space-separated values, with a dash for null.
"""

from datetime import datetime

import pytest

from billsentry.plans import alerts, intake, invoices, stored, vendors
from billsentry.sources.schemas import TABLE_SCHEMAS, VENDOR
from tests.made_up import (
    make_correction,
    make_invoice,
    make_invoices_for_dates,
    make_line_item,
    write_tables,
)
from tests.support import collect_sorted_rows

# Gaps of 90 and 91 days, and a month with two invoices on the same date.
GAP_INVOICES = make_invoices_for_dates(
    "V", "2020-01-01 2020-03-31 2020-06-30 2020-07-01 2020-7-30 2020-07-30"
)

# Vendors with four, three and two consecutive billed months before a missed month.
REGULAR_INVOICES = [
    *(
        make_invoice("four", day, "1.00")
        for day in "2019-10-30 2019-11-30 2019-12-30".split()
    ),
    make_invoice("four", "2020-01-30", "1.02"),
    make_invoice("four", "2020-03-05", "7.00"),
    *make_invoices_for_dates("three", "2020-01-29 2020-02-29 2020-03-29"),
    *make_invoices_for_dates("two", "2020-01-29 2020-02-29"),
]

# Invoice "big" follows a 91-day gap, covers 91 days past its date and is a large spend increase.
# Invoice "near" stays just within all three thresholds.
FLAGGED_TABLES = {
    "invoices": [
        make_invoice("A", "2020-07-01", "4999.99"),
        make_invoice("A", "2020-09-30", 15000, invoice_id="big"),
        make_invoice("B", "2020-07-02", 5000),
        make_invoice("B", "2020-09-30", 15000, invoice_id="near"),
    ],
    "invoice_lines": [
        make_line_item("big", "2020-12-30"),
        make_line_item("near", "2020-12-29"),
    ],
    "vendor_directory": [{VENDOR: "B", "category": "tools", "profile_name": "89"}],
}


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables and return its rows as text, optionally selecting columns."""

    def run(query, *columns, **tables):
        data_dir = write_tables(tmp_path, dict.fromkeys(TABLE_SCHEMAS, []) | tables)
        rows = collect_sorted_rows(query(spark, data_dir), *columns)
        return [
            " ".join("-" if value is None else str(value) for value in row)
            for row in rows
        ]

    return run


def profile(days):
    thresholds = {
        "lapse_days": days,
        "accrual_days": days,
        "trailing_days": 365,
        "spike_tiers": [],
    }
    return {
        "profile_name": str(days),
        "months_required": 4,
        "quarters_required": 2,
        **thresholds,
    }


def test_invoice_gaps(report):
    assert report(vendors.invoice_gaps, invoices=GAP_INVOICES) == [
        "V 2020-01-01 1 - - -",
        "V 2020-03-31 1 2020-01-01 90 2",
        "V 2020-06-30 1 2020-03-31 91 3",
        "V 2020-07-01 1 2020-06-30 1 1",
        "V 2020-07-30 2 2020-07-01 29 0",
    ]


def test_billing_day_frequency(report):
    rows = [*GAP_INVOICES, make_invoice("V", "2020-08-31")]
    assert report(vendors.billing_day_frequency, invoices=rows) == [
        "V 1 2 2",
        "V 30 3 1",
        "V 31 2 3",
    ]


def test_vendor_billing_profile(report):
    assert report(vendors.vendor_billing_profile, invoices=GAP_INVOICES) == [
        "V 6 60.00 2020-01-01 2020-07-30 4 3 30 59.5"
    ]


def test_usual_day_history(report):
    assert report(vendors.usual_day_history, invoices=GAP_INVOICES) == [
        "V 2020-01-01 1 1 1 False",
        "V 2020-03-01 1 1 2 False",
        "V 2020-06-01 1 1 3 False",
        "V 2020-07-01 30 3 6 True",
    ]


def test_billing_streaks(report):
    assert report(vendors.billing_streaks, invoices=GAP_INVOICES) == [
        "V 2020-01-01 2020-01-01 1 10.00 1",
        "V 2020-03-01 2020-03-01 1 10.00 2",
        "V 2020-06-01 2020-07-01 2 40.00 -",
    ]


def test_vendor_period_calendar(report):
    rows = make_invoices_for_dates("V", "2019-12-31 2019-12-02 2020-04-01")
    assert report(vendors.vendor_period_calendar, invoices=rows) == [
        "V month 2019-12-01 2 2019-12-02 0",
        "V month 2020-01-01 0 - 1",
        "V month 2020-02-01 0 - 1",
        "V month 2020-03-01 0 - 1",
        "V month 2020-04-01 1 2020-04-01 0",
        "V month 2020-05-01 0 - 1",
        "V quarter 2019-10-01 2 2019-12-02 0",
        "V quarter 2020-01-01 0 - 1",
        "V quarter 2020-04-01 1 2020-04-01 1",
        "V quarter 2020-07-01 0 - 1",
    ]


def test_dormant_vendors(report):
    dormant_rows = make_invoices_for_dates(
        "silent", "2023-10-01 2023-10-02 2024-10-01 2025-01-01"
    )
    rows = [*dormant_rows, make_invoice("recent", "2024-10-02")]
    assert report(vendors.dormant_vendors, invoices=rows) == [
        "silent - 2024-10-01 91 20.00"
    ]


def test_missed_periods(report):
    assert report(vendors.missed_periods, invoices=REGULAR_INVOICES) == [
        "four month 2020-02-01 30 0 True 2020-03-05",
        "four quarter 2020-04-01 30 1 False -",
        "three month 2020-04-01 29 2 False -",
    ]


def test_missing_invoice_accruals(report):
    assert report(vendors.missing_invoice_accruals, invoices=REGULAR_INVOICES) == [
        "four 2020-02-01 1.01 2020-02-29 7.00"
    ]


def test_overdue_invoice_reminders(report):
    late_rows = make_invoices_for_dates(
        "V", "2020-01-29 2020-02-29 2020-03-29 2020-04-29 2020-05-31"
    )
    assert report(
        vendors.overdue_invoice_reminders, invoices=[*late_rows, *REGULAR_INVOICES]
    ) == [
        "V 2020-05-29 29 0 2020-05-31",
        "V 2020-05-30 29 1 2020-05-31",
        "V 2020-06-29 29 0 -",
        "V 2020-06-30 29 1 -",
    ]


def test_vendor_watched_months(report):
    rows = make_invoices_for_dates("V", "2019-09-01 2019-10-01 2020-09-01 2020-10-01")
    assert report(vendors.vendor_watched_months, invoices=rows) == [
        "V 2019-09-01 2020-10-01 2019-10-01 2020-09-01 4 2"
    ]


def test_invoice_coverage(report):
    invoice_rows = [
        make_invoice("V", day, invoice_id="x") for day in ("2020-9-30", "2020-10-01")
    ]
    lines = [
        make_line_item("x", "2020-09-01"),
        make_line_item("x", "2020-10-02"),
        make_line_item("orphan", "2020-01-01"),
    ]
    assert report(
        invoices.invoice_coverage, invoices=invoice_rows, invoice_lines=lines
    ) == [
        "orphan - - 2020-01-01 1 2020-01-01 -",
        "x 2020-09-30 2020-10-01 2020-10-02 2 2020-10-02 2",
    ]


def test_invoice_review_queue(report):
    future_period = {"period_end_date": "2022-01-01"}
    extra_invoices = [
        make_invoice("C", "2020-01-01", **future_period),
        make_invoice("C", "2021-01-01", **future_period),
    ]
    tables = FLAGGED_TABLES | {
        "invoices": [*FLAGGED_TABLES["invoices"], *extra_invoices]
    }
    assert report(invoices.invoice_review_queue, **tables) == [
        "C/2021-01-01 C 2021-01-01 10.00 True True False 2",
        "big A 2020-09-30 15000.00 True True True 3",
    ]


def test_rule_dispute_rates(report):
    outcomes = [("big", 0), ("big", 1), ("big", None), ("near", 0)]
    reviews = [
        {
            "review_id": n,
            "invoice_id": invoice_id,
            "reviewed_at": datetime(2021, 1, 1),
            "disputed": disputed,
        }
        for n, (invoice_id, disputed) in enumerate(outcomes)
    ]
    assert report(
        invoices.rule_dispute_rates, **FLAGGED_TABLES, invoice_reviews=reviews
    ) == [
        "False False False 3 1 0 0.0",
        "True True True 1 1 1 1.0",
    ]


def test_spike_drivers(report):
    costs = [
        ("big", "d", 9),
        ("big", "c", 5),
        ("big", "b", 5),
        ("big", "a", 3),
        ("big", "a", 3),
    ]
    costs += [("A/2020-07-01", "d", 1), ("A/2020-08-31", "a", 2), ("near", "a", 9)]
    lines = [
        make_line_item(
            invoice_id,
            "2020-01-01",
            canonical_line_item_id=product,
            total_amount=str(amount),
        )
        for invoice_id, product, amount in costs
    ]
    invoice_rows = [*FLAGGED_TABLES["invoices"], make_invoice("A", "2020-08-31")]
    assert report(
        invoices.spike_drivers, invoices=invoice_rows, invoice_lines=lines
    ) == [
        "A 2020-09-01 1 d 9.00 0.00",
        "A 2020-09-01 2 a 6.00 2.00",
        "A 2020-09-01 3 b 5.00 0.00",
    ]


def test_column_quality_profile(report):
    rows = [
        make_invoice("V", "2020-01-01", due_date=day)
        for day in ("2020-2-29", "2021-02-29", "")
    ]
    rows.append(make_invoice("", "2020-01-01", due_date=None))
    profile_rows = report(intake.column_quality_profile, invoices=rows)
    assert len(profile_rows) == 14
    assert "invoices due_date 4 1 1 1 1 3 10" in profile_rows
    assert "invoices canonical_vendor_id 4 0 1 0 0 2 1" in profile_rows
    assert "invoice_lines description 0 0 0 0 0 0 -" in profile_rows


def test_repeated_invoice_ids(report):
    rows = [
        make_invoice("V", "2020-1-1", "5.0", invoice_id="x"),
        make_invoice("V", "2020-01-01", "5.00", invoice_id="x"),
        make_invoice(
            "W", "2020-01-01", "5", invoice_id="x", received_at=datetime(2020, 2, 1)
        ),
        make_invoice("V", "2020-01-01", "5", invoice_id="X"),
    ]
    assert report(intake.repeated_invoice_ids, invoices=rows) == [
        "x 3 2 2 15.00 2020-01-01 00:00:00 2020-02-01 00:00:00"
    ]


def test_invoice_line_reconciliation(report):
    invoice_rows = [
        make_invoice("V", "no date", invoice_id=invoice_id) for invoice_id in "abc"
    ]
    amounts = {"a": "9.995", "b": "9.994", "c": "free", "d": "1"}
    lines = [
        make_line_item(invoice_id, "2020-01-01", total_amount=amount)
        for invoice_id, amount in amounts.items()
    ]
    assert report(
        intake.invoice_line_reconciliation, invoices=invoice_rows, invoice_lines=lines
    ) == [
        "a 1 1 10.00 10.00 balanced",
        "b 1 1 10.00 9.99 unbalanced",
        "c 1 0 10.00 - no_lines",
        "d 0 1 - 1.00 orphan_lines",
    ]


def test_null_drop_alert_impact(report):
    dropped_invoice = make_invoice(
        "A", "2020-07-02", 15000, due_date=None, period_end_date="2021-01-01"
    )
    tables = FLAGGED_TABLES | {
        "invoices": [*FLAGGED_TABLES["invoices"], dropped_invoice]
    }
    assert report(intake.null_drop_alert_impact, **tables) == [
        "accrual_alerts 1 2 0 1",
        "large_month_increase_alerts 1 0 1 0",
        "missing_month_alerts 0 0 0 0",
        "missing_quarter_alerts 0 0 0 0",
        "vendor_not_seen_alerts 1 0 1 0",
    ]


def test_late_arrival_report(report):
    arrivals = [
        *[datetime(2020, 1, 9)] * 18,
        datetime(2020, 1, 31, 23, 59),
        datetime(2020, 2, 1),
    ]
    rows = [
        make_invoice("V", "2020-01-10", received_at=arrival) for arrival in arrivals
    ]
    assert report(intake.late_arrival_report, invoices=rows) == [
        "2020-01-01 20 1 10.00 21 22"
    ]


def test_alert_summary_cube(report):
    alert_types = [
        "accrual_alert",
        "large_month_increase_mtd",
        "vendor_not_seen_in_a_while",
    ]
    assert report(alerts.alert_summary_cube, **FLAGGED_TABLES) == [
        f"{alert_type} {category} {year} {3 if alert_type == '(all)' else 1} 1"
        for alert_type in ["(all)", *alert_types]
        for category in ("(all)", "(none)")
        for year in ("(all)", "2020")
    ]


def test_vendor_alert_ranking(report):
    unflagged_invoices = [make_invoice(vendor, "2020-01-01") for vendor in "CD"]
    tables = FLAGGED_TABLES | {
        "invoices": [*FLAGGED_TABLES["invoices"], *unflagged_invoices]
    }
    assert report(alerts.vendor_alert_ranking, **tables) == [
        "A (none) 1 1 1 0 0 3 1",
        "B tools 0 0 0 0 0 0 1",
        "C (none) 0 0 0 0 0 0 2",
        "D (none) 0 0 0 0 0 0 2",
    ]


def test_threshold_sweep_over_two_thousand_profiles(report):
    sweep_rows = report(
        alerts.threshold_sweep,
        **FLAGGED_TABLES,
        rule_settings=list(map(profile, range(2000))),
    )
    assert len(sweep_rows) == 2000 * 5
    for rule in ("accrual_alerts", "vendor_not_seen_alerts"):
        assert {f"89 {rule} 2 2", f"90 {rule} 1 1", f"91 {rule} 0 0"} <= set(sweep_rows)


def test_alerts_by_vendor_settings_among_two_thousand_profiles(report):
    tables = FLAGGED_TABLES | {"rule_settings": list(map(profile, range(2000)))}
    columns = (VENDOR, "alert_type", "profile_name")
    assert report(alerts.alerts_by_vendor_settings, *columns, **tables) == [
        "A accrual_alert -",
        "A large_month_increase_mtd -",
        "A vendor_not_seen_in_a_while -",
        "B accrual_alert 89",
        "B vendor_not_seen_in_a_while 89",
    ]


def test_alert_changes_after_corrections(report):
    corrections = [
        make_correction(
            1,
            "A/2020-07-01",
            datetime(2021, 1, 1),
            make_invoice("A", "2020-07-01", 5000),
        ),
        make_correction(
            2,
            "B/2020-07-02",
            datetime(2021, 1, 1),
            make_invoice("B", "2020-07-01", 5000),
        ),
    ]
    tables = FLAGGED_TABLES | {"invoice_corrections": corrections}
    columns = ("effect", "rule_name", VENDOR)
    assert report(alerts.alert_changes_after_corrections, *columns, **tables) == [
        "added vendor_not_seen_alerts B",
        "removed large_month_increase_alerts A",
    ]


def test_invoice_version_history(report):
    def make_row(received_day, amount):
        return make_invoice(
            "V", "2020-01-01", amount, received_at=datetime(2020, 1, received_day)
        )

    invoice_rows = [
        make_row(1, 5),
        make_row(2, 5),
        make_row(3, 6),
        make_row(3, 4),
        make_row(4, 9),
    ]
    corrections = [
        make_correction(1, "V/2020-01-01", datetime(2020, 1, 4)),
        make_correction(2, "V/2020-01-01", datetime(2020, 1, 5), make_row(5, 6)),
    ]
    columns = (
        "version_number",
        "valid_from",
        "valid_to",
        "total_amount",
        "correction_id",
    )
    tables = {"invoices": invoice_rows, "invoice_corrections": corrections}
    assert report(stored.invoice_version_history, *columns, **tables) == [
        "1 2020-01-01 00:00:00 2020-01-03 00:00:00 5.00 -",
        "2 2020-01-03 00:00:00 2020-01-04 00:00:00 6.00 -",
        "3 2020-01-05 00:00:00 - 6.00 2",
    ]
