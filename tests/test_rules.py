"""Tests for the five alert rules: threshold boundaries and parity with the Python reference."""

from collections import Counter
from dataclasses import astuple
from datetime import date, datetime

import pytest

from billsentry.operators.accrual import compute_accrual_findings
from billsentry.operators.alerts import compute_all_findings, compute_findings_as_of
from billsentry.operators.findings import (
    LARGE_INCREASE,
    MISSING_INVOICE_RULES,
    VENDOR_NOT_SEEN,
    build_alerts,
    build_numbered_alerts,
)
from billsentry.operators.profiles import compute_findings_for_all_profiles
from billsentry.operators.timeline import build_vendor_timeline
from billsentry.operators.vendor_rules import compute_vendor_findings
from billsentry.settings import (
    STANDARD_RULE_SETTINGS,
    WHOLE_CALENDAR_RULE_SETTINGS,
    RuleSettings,
    SpikeTier,
)
from billsentry.sources.schemas import VENDOR
from billsentry.sources.tables import read_invoices, read_lines, read_profiles
from tests import by_hand
from tests.awkward import awkward_tables
from tests.made_up import (
    make_invoice,
    make_invoices_for_dates,
    make_line_item,
    make_monthly_invoices,
    create_clean_invoices_df,
    create_clean_lines_df,
)
from tests.support import assert_same_rows, collect_sorted_rows, session_settings


def compute_vendor_alerts(spark, rows, rules, settings=STANDARD_RULE_SETTINGS):
    findings_df = compute_vendor_findings(
        build_vendor_timeline(create_clean_invoices_df(spark, rows)), settings, rules
    )
    return build_alerts(findings_df, ["*"])


def test_vendor_not_seen_requires_gap_over_90_days(spark):
    rows = [
        *make_invoices_for_dates("A", "2020-01-15 2020-04-14 2020-7-14"),
        *make_invoices_for_dates("B", "2020-01-31 2020-05-01"),
        make_invoice("once", "2020-01-01"),
        make_invoice("D", "2020-01-01"),
        *(
            make_invoice("D", "2020-06-01", invoice_id=invoice_id)
            for invoice_id in ("i9", "i8", "i8")
        ),
    ]
    alerts_df = compute_vendor_alerts(spark, rows, [VENDOR_NOT_SEEN])
    assert collect_sorted_rows(alerts_df, "invoice_id", "alert_date", "alert_text") == [
        ("A/2020-7-14", "2020-07-14", "First new bill in 3 months from vendor A"),
        ("B/2020-05-01", "2020-05-01", "First new bill in 4 months from vendor B"),
        ("i8", "2020-06-01", "First new bill in 5 months from vendor D"),
    ]


def test_accrual_requires_coverage_over_90_days(spark):
    def make_period_invoice(invoice_id, period_end, invoice_date="2020-01-01"):
        return make_invoice(
            "V", invoice_date, invoice_id=invoice_id, period_end_date=period_end
        )

    invoices = [
        make_period_invoice("90 days", "2020-01-31"),
        make_period_invoice("91 days", "2020-01-31"),
        *[make_period_invoice("twice, no lines", "2020-06-30")] * 2,
        make_period_invoice("unpadded", "2020-9-30"),
        make_period_invoice("shared", "2020-01-31"),
        make_period_invoice("shared", "2020-06-30", invoice_date="2020-06-01"),
    ]
    lines = [
        make_line_item("90 days", "2020-03-31"),
        make_line_item("90 days", "2021-01-01", description=""),
        make_line_item("90 DAYS", "2021-01-01"),
        make_line_item("91 days", "2020-02-15"),
        make_line_item("91 days", "2020-04-01"),
        make_line_item("unpadded", "2020-12-31"),
    ]
    alerts_df = build_alerts(
        compute_accrual_findings(
            create_clean_invoices_df(spark, invoices),
            create_clean_lines_df(spark, lines),
        )
    )
    format_alert = "Line items from vendor V in this invoice cover future periods (through {})".format
    assert collect_sorted_rows(alerts_df, "invoice_id", "alert_date", "alert_text") == [
        ("91 days", "2020-01-01", format_alert("2020-04-01")),
        ("shared", "2020-01-01", format_alert("2020-06-30")),
        *[("twice, no lines", "2020-01-01", format_alert("2020-06-30"))] * 2,
        ("unpadded", "2020-01-01", format_alert("2020-12-31")),
    ]


def test_large_increase_must_exceed_both_tier_thresholds(spark):
    histories = {
        "top tier": [100, 100, 20000],
        "middle tier": [100, 100, 100, 5000],
        "low tier": [10] * 6 + [1000],
        "just over half": [5000, 15000, "20000.01"],
        "exactly 10000": [100, 10000],
        "exactly 1000": [1, 1, 1, 1000],
        "exactly 100": [0] * 9 + [100],
        "exactly 200%": [0, 0, 3000],
        "exactly 500%": [0] * 5 + [600],
        "mean zero": [-20000, 20000],
        "mean negative": [-90000, 20000],
        "half a cent": [0, "20000.01"],
    }
    rows = [
        row
        for vendor, spend in histories.items()
        for row in make_monthly_invoices(vendor, spend)
    ]
    alerts_df = compute_vendor_alerts(spark, rows, [LARGE_INCREASE])
    format_alert = "Monthly spend with {} is ${} ({}%) higher than average".format
    assert collect_sorted_rows(alerts_df, "alert_date", "alert_text") == [
        ("2020-2", format_alert("half a cent", "10000.00", "100.00")),
        ("2020-3", format_alert("just over half", "6666.67", "50.00")),
        ("2020-3", format_alert("top tier", "13266.67", "197.03")),
        ("2020-4", format_alert("middle tier", "3675.00", "277.36")),
        ("2020-7", format_alert("low tier", "848.57", "560.38")),
    ]


def test_negative_percent_threshold_also_reports_months_below_mean(spark):
    settings = RuleSettings(spike_tiers=(SpikeTier(min_spend=0, min_percent=-50),))
    alerts_df = compute_vendor_alerts(
        spark, make_monthly_invoices("V", [100, 50, 1]), [LARGE_INCREASE], settings
    )
    assert collect_sorted_rows(alerts_df, "alert_date", "alert_text") == [
        ("2020-1", "Monthly spend with V is $0.00 (0.00%) higher than average"),
        ("2020-2", "Monthly spend with V is $-25.00 (-33.33%) higher than average"),
    ]


VENDORS_WITH_BILLING_GAPS = {
    "regular": "2020-01-10 2020-02-10 2020-03-10 2020-04-10 2020-07-10",
    "month too short": "2020-12-31 2021-01-31 2021-02-28 2021-03-31",
    "autumn": "2020-07-05 2020-08-05 2020-09-05 2020-10-05 2020-12-05",
    "year end": "2020-10-15 2020-11-15 2020-12-15 2021-01-15 2021-03-15",
    "quarterly": "2040-01-20 2040-05-20",
    "tied days": "2020-01-20 2020-02-12 2020-03-20 2020-04-12 2020-06-01",
    "three months": "2020-01-29 2020-02-29 2020-03-29",
}
STANDARD_MISSED_PERIODS = {
    ("regular", "month", "2020-5"): 22,
    ("regular", "quarter", "2020-10"): 22,
    ("year end", "month", "2021-2"): 14,
    ("quarterly", "quarter", "2040-7"): 12,
    ("tied days", "month", "2020-5"): 20,
    ("tied days", "quarter", "2020-7"): 20,
}
BLIND_SPOT_MISSED_PERIODS = {
    ("autumn", "month", "2020-11"): 26,
    ("autumn", "quarter", "2021-1"): 27,
    ("year end", "quarter", "2021-4"): 16,
    ("three months", "month", "2020-4"): 2,
}


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (STANDARD_RULE_SETTINGS, STANDARD_MISSED_PERIODS),
        (
            WHOLE_CALENDAR_RULE_SETTINGS,
            STANDARD_MISSED_PERIODS | BLIND_SPOT_MISSED_PERIODS,
        ),
    ],
)
def test_missing_invoice_alerts_start_on_usual_billing_day(spark, settings, expected):
    rows = [
        row
        for vendor, dates in VENDORS_WITH_BILLING_GAPS.items()
        for row in make_invoices_for_dates(vendor, dates)
    ]
    alerts = compute_vendor_alerts(
        spark, rows, MISSING_INVOICE_RULES, settings
    ).collect()
    assert (
        Counter((a[VENDOR], a.grain, a.alert_date.rsplit("-", 1)[0]) for a in alerts)
        == expected
    )
    assert (
        "quarterly generally charges between on 20 day of each quarter invoices are sent."
        " On 2040-7-31, an invoice from quarterly has not been received"
    ) in {alert.alert_text for alert in alerts}


@pytest.mark.parametrize("seed", range(4))
def test_alerts_match_python_reference_on_edge_case_data(spark, seed):
    invoices, lines = (
        awkward_tables(seed)[name] for name in ("invoices", "invoice_lines")
    )
    findings_df = compute_all_findings(
        create_clean_invoices_df(spark, invoices), create_clean_lines_df(spark, lines)
    )
    assert_same_rows(
        build_alerts(findings_df).collect(), by_hand.alerts(invoices, lines)
    )


def test_alerts_and_ids_are_independent_of_partitioning_and_time_zone(
    spark, awkward_dir
):
    def collect_alerts(num_partitions, time_zone):
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.session.timeZone": time_zone,
        }
        with session_settings(
            spark, settings | {"spark.sql.adaptive.enabled": "false"}
        ):
            invoices_df = read_invoices(spark, awkward_dir).repartition(num_partitions)
            return collect_sorted_rows(
                build_numbered_alerts(
                    compute_all_findings(invoices_df, read_lines(spark, awkward_dir))
                )
            )

    assert collect_alerts(1, "UTC") == collect_alerts(11, "Europe/Berlin")


def test_as_of_date_excludes_later_records_and_alerts(spark):
    rows = [
        *make_invoices_for_dates("V", "2020-01-10 2020-02-10 2020-03-10 2020-04-10"),
        make_invoice("V", "2020-05-09", received_at=datetime(2020, 5, 13)),
        make_invoice("V", "2020-05-13"),
    ]
    late_line = make_line_item(
        "V/2020-01-10", "2021-01-01", received_at=datetime(2020, 5, 13)
    )
    invoices_df = create_clean_invoices_df(spark, rows)
    lines_df = create_clean_lines_df(spark, [late_line])
    alerts_df = build_alerts(
        compute_findings_as_of(invoices_df, lines_df, date(2020, 5, 12))
    )
    assert collect_sorted_rows(alerts_df, "alert_date") == [
        ("2020-5-10",),
        ("2020-5-11",),
        ("2020-5-12",),
    ]


def test_profile_findings_match_standalone_run_with_same_settings(spark, awkward_dir):
    settings = RuleSettings(
        40, 20, 100, (SpikeTier(50, 30),), 2, 1, whole_calendar=True
    )
    invoices_df = read_invoices(spark, awkward_dir)
    lines_df = read_lines(spark, awkward_dir)
    schema = read_profiles(spark, awkward_dir).schema
    profiles_df = spark.createDataFrame([("only", *astuple(settings))], schema)
    actual_df = compute_findings_for_all_profiles(invoices_df, lines_df, profiles_df)
    expected_df = compute_all_findings(invoices_df, lines_df, settings)
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("values", [{"lapse_days": -1}, {"quarters_required": 0}])
def test_rejects_out_of_range_settings(values):
    with pytest.raises(ValueError):
        RuleSettings(**values)
