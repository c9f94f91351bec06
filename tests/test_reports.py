"""Example-based tests for the reports, including the two that have no SQL equivalent."""

from bisect import bisect_right
from datetime import date, datetime
from decimal import Decimal
from random import Random
from statistics import mean
from unittest.mock import Mock

import pytest

from billsentry.operators.findings import ALERT_COLUMNS, RULES, build_alerts
from billsentry.operators.skew import ROWS_PER_TASK_KEY
from billsentry.plans import alerts, vendors
from billsentry.plans.invoices import spike_drivers
from billsentry.plans.invoices_sql import SPIKE_DRIVERS
from billsentry.reports import (
    alert_counts,
    invoice_checks,
    prepayments,
    spellings,
    spend,
    spike_products,
)
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize
from tests import by_hand
from tests.awkward import awkward_tables
from tests.made_up import (
    make_invoice,
    make_line_item,
    make_monthly_invoices,
    create_clean_invoices_df,
    create_clean_lines_df,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
)


def test_trailing_window_includes_same_month_last_year_unless_it_spans_leap_day(spark):
    rows = [
        *make_monthly_invoices("365 days", [90, *[None] * 11, 30], year=2019),
        *make_monthly_invoices(
            "366 days", [None, None, 90, *[None] * 11, 30], year=2019
        ),
        *make_monthly_invoices("credit", [-5]),
        *make_monthly_invoices("zero", [0]),
    ]
    monthly_spend_df = spend.compute_monthly_spend(
        create_clean_invoices_df(spark, rows)
    ).filter("year(invoice_month) = 2020")
    result = collect_sorted_rows(
        monthly_spend_df, VENDOR, "frame_months", "trailing_mean", "increase_rate"
    )
    assert [(*row[:3], repr(row[3])) for row in result] == [
        ("365 days", 2, 60, "-0.5"),
        ("366 days", 1, 30, "0.0"),
        ("credit", 1, -5, "0.0"),
        ("zero", 1, 0, "None"),
    ]


def test_credit_can_reverse_spike(spark):
    amounts = {
        "2020-01-01": 100,
        "2020-02-03": 9000,
        "2020-02-10": 9000,
        "2020-02-20": -17900,
    }
    rows = [make_invoice("V", day, amount) for day, amount in amounts.items()]
    assert collect_sorted_rows(
        spend.find_spike_onset(create_clean_invoices_df(spark, rows))
    ) == [("V", date(2020, 2, 1), date(2020, 2, 10), 18000, 100, False)]


def test_earlier_spike_does_not_mask_later_spikes(spark):
    invoices_df = create_clean_invoices_df(
        spark, make_monthly_invoices("V", [100, 100, 100, 5000, 5000, 5000])
    )
    spikes_df = spend.spike_free_baseline(invoices_df).filter("is_spike")
    assert (
        collect_sorted_rows(spikes_df, "frame_months", "baseline") == [(4, 1325.0)] * 3
    )


def test_spike_free_baseline_matches_sequential_reference(spark, awkward_dir):
    expected = []
    invoices = by_hand.parse_clean_invoices(awkward_tables()["invoices"])
    for vendor, monthly_spend in by_hand.spend_by_month(invoices).items():
        non_spike_spend = {}
        for month, amount in monthly_spend.items():
            frame = [
                amount,
                *(
                    non_spike_spend[prior]
                    for prior in non_spike_spend
                    if (month - prior).days <= 365
                ),
            ]
            is_spike = by_hand.is_spike(amount, mean(frame))
            expected.append(
                (vendor, month, amount, len(frame), float(mean(frame)), is_spike)
            )
            if not is_spike:
                non_spike_spend[month] = amount
    assert_same_rows(
        vendors.spike_free_baseline(spark, awkward_dir).collect(), expected
    )


def test_product_ranking_is_exact_for_widely_shared_invoice_ids(
    spark, tmp_path, monkeypatch
):
    rng, invoices, line_items = Random(0), [], []

    def add_lines(invoice_id, product_count):
        for product in rng.sample(range(30), product_count):
            amount = str(rng.randint(-20, 20))
            product_line = make_line_item(
                invoice_id, "2020-01-01", canonical_line_item_id=str(product)
            )
            line_items.append(product_line | {"total_amount": amount})

    add_lines("wide", 30)
    add_lines("narrow", 8)
    for vendor in range(200):
        for invoice in make_monthly_invoices(f"vendor{vendor}", [10, 20000]):
            shared_ids = rng.sample(
                ["wide", "narrow", "without lines"], rng.randint(0, 3)
            )
            invoices += [
                invoice,
                *(invoice | {"invoice_id": invoice_id} for invoice_id in shared_ids),
            ]
            add_lines(invoice["invoice_id"], rng.choice([0, 1, 5, 25]))
    data_dir = write_tables(
        tmp_path, {"invoices": invoices, "invoice_lines": line_items}, files=3
    )

    shared_ids_spy = Mock(wraps=spike_products._from_shared_ids)
    monkeypatch.setattr(spike_products, "_from_shared_ids", shared_ids_spy)
    with session_settings(spark, {ROWS_PER_TASK_KEY: 20}):
        assert_matches_sql(spike_drivers(spark, data_dir), SPIKE_DRIVERS, data_dir)
    assert shared_ids_spy.called


def test_prepayment_is_fully_amortized_to_the_cent(spark):
    invoices_df = create_clean_invoices_df(
        spark, [make_invoice("V", "2019-10-01", invoice_id="x")]
    )
    prepaid_line = make_line_item(
        "x", "2020-03-01", period_start_date="2020-01-31", total_amount="-1.00"
    )
    lines_df = create_clean_lines_df(
        spark, [prepaid_line, prepaid_line, make_line_item("x", "2019-12-30")]
    )
    assert collect_sorted_rows(
        prepayments.build_amortization_schedule(invoices_df, lines_df)
    ) == [
        ("V", date(2020, 1, 1), 2, Decimal("-0.06"), Decimal("-1.94")),
        ("V", date(2020, 2, 1), 2, Decimal("-1.88"), Decimal("-0.06")),
        ("V", date(2020, 3, 1), 2, Decimal("-0.06"), 0),
    ]


def test_weekly_billing_and_redelivery_are_not_double_billing(spark):
    invoice_days = [("a", 1), ("a", 2), ("b", 8), ("e", 14), ("d", 14)]
    rows = [
        make_invoice("V", f"2020-01-{day}", invoice_id=invoice_id)
        for invoice_id, day in invoice_days
    ]
    suspected_df = invoice_checks.find_suspected_double_billing(
        create_clean_invoices_df(spark, rows)
    )
    assert collect_sorted_rows(
        suspected_df, "invoice_id", "earlier_invoice_id", "days_apart"
    ) == [
        ("d", "b", 6),
        ("e", "d", 0),
    ]


def test_nested_service_period_is_an_overlap_and_causes_no_false_gap(spark):
    rows = [
        make_invoice("V", f"2020-01-{start}", period_end_date=f"2020-01-{end}")
        for start, end in [(1, 10), (1, 10), (3, 4), (11, 20), (25, 26)]
    ]
    breaks_df = invoice_checks.find_service_gaps_and_overlaps(
        create_clean_invoices_df(spark, rows)
    )
    assert collect_sorted_rows(breaks_df, "break_type", "break_days") == [
        ("gap", 4),
        ("overlap", 2),
    ]


def test_price_change_requires_three_preceding_invoices_at_same_price(spark):
    prices = [50, 50, 40, 40, 40, 42, 42, -42, 42, 30, 42, 42, 42, 84]
    changes_df = invoice_checks.detect_price_changes(
        create_clean_invoices_df(spark, make_monthly_invoices("V", prices))
    )
    assert [row[2:] for row in collect_sorted_rows(changes_df)] == [
        (40, 42, Decimal("5.00"), True),
        (42, 30, Decimal("-28.57"), False),
        (42, 84, Decimal("100.00"), None),
    ]


def test_overdue_on_arrival_uses_only_first_delivery(spark):
    arrivals = [("on the day", 10), ("on the day", 20), ("late", 13)]
    rows = [
        make_invoice(
            "V",
            "2020-01-10",
            invoice_id=invoice_id,
            received_at=datetime(2020, 1, day, 23),
        )
        for invoice_id, day in arrivals
    ]
    overdue_df = invoice_checks.summarize_overdue_on_arrival(
        create_clean_invoices_df(spark, rows)
    )
    assert collect_sorted_rows(overdue_df) == [("V", 2, 1, 10, 3)]


def test_vendor_id_variant_causes_false_missing_invoice_alerts(spark):
    rows = [
        *make_monthly_invoices("acme", [1, 1, 1, 1, None, 1]),
        make_invoice("ACME\xa0", "2020-05-01", 1),
    ]
    invoices_df = create_clean_invoices_df(spark, rows)
    assert collect_sorted_rows(spellings.find_id_variants(invoices_df)) == [
        ("ACME\xa0", "acme", 1, 1)
    ]
    impact_df = spellings.compute_id_variant_impact(
        invoices_df, create_clean_lines_df(spark)
    )
    assert ("missing_month_alerts", 31) in collect_sorted_rows(
        impact_df, "rule_name", "only_exact"
    )


@pytest.fixture(scope="module")
def findings(spark, sample_data):
    return materialize(alerts.alert_findings(spark, str(sample_data / "sf0.01")))


class TestAuditSample:
    def test_samples_uniformly_within_each_rule(self, findings):
        sample = alert_counts.sample_alerts_for_audit(findings).collect()
        population = (
            build_alerts(findings, ["rule_name", *ALERT_COLUMNS]).distinct().collect()
        )
        for rule in RULES:
            rule_sample = [row for row in sample if row.rule_name == rule.name]
            rule_population = [row for row in population if row.rule_name == rule.name]
            assert sorted(row.sample_number for row in rule_sample) == list(
                range(1, 101)
            )
            assert {row.population_size for row in rule_sample} == {
                len(rule_population)
            }
            assert (
                len(
                    {row[3:] for row in rule_sample}
                    & {row[1:] for row in rule_population}
                )
                == 100
            )
            for column in ("alert_date", VENDOR):
                assert ks_statistic(rule_sample, rule_population, column) <= 0.25

    def test_depends_on_seed_but_not_row_order(self, findings):
        sample = collect_sorted_rows(alert_counts.sample_alerts_for_audit(findings))
        assert (
            collect_sorted_rows(
                alert_counts.sample_alerts_for_audit(findings.repartition(7))
            )
            == sample
        )
        assert (
            collect_sorted_rows(alert_counts.sample_alerts_for_audit(findings, seed=1))
            != sample
        )

    def test_returns_requested_size_capped_at_population_size(self, findings):
        sample_df = alert_counts.sample_alerts_for_audit(findings, size=2000)
        sizes = collect_sorted_rows(
            sample_df.groupBy("rule_name", "population_size").count()
        )
        assert all(
            sample_size == min(population_size, 2000)
            for _, population_size, sample_size in sizes
        )
        assert max(sample_size for *_, sample_size in sizes) == 2000


def ks_statistic(sample, population, column):
    """Return a column's Kolmogorov-Smirnov statistic: the largest gap between empirical CDFs."""
    sample_values, population_values = (
        sorted(row[column] for row in rows) for rows in (sample, population)
    )
    return max(
        abs(
            bisect_right(sample_values, x) / len(sample_values)
            - bisect_right(population_values, x) / len(population_values)
        )
        for x in population_values
    )
