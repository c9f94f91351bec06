"""Tests that the models beat simple baselines on held-out data without leaking future data."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, trunc, when, xxhash64, year

from billsentry.models import (
    anomalies,
    descriptions,
    disputes,
    forecasts,
    returns,
    segments,
)
from billsentry.plans import models
from billsentry.plans.alerts_sql import SURVIVING_VENDOR_IDS
from billsentry.plans.common_sql import (
    CLEAN_INVOICES,
    CLEAN_LINES,
    INVOICE_SELECT_LIST,
    parse_date_sql,
)
from billsentry.query import discover_queries
from billsentry.reports.spend import compute_monthly_spend
from billsentry.sources.schemas import VENDOR
from billsentry.sources.tables import read_invoices, read_table
from tests import by_hand
from tests.made_up import (
    make_invoice,
    make_monthly_invoices,
    create_raw_df,
    create_clean_invoices_df,
)
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows

NEW_YEAR = date(2024, 1, 1)
MIDYEAR = date(2024, 7, 1)


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def bills(data_dir):
    rows = fetch_sql_rows(
        f"SELECT {INVOICE_SELECT_LIST} FROM ({CLEAN_INVOICES})", data_dir
    )
    return [by_hand.CleanInvoice(*row) for row in rows]


@pytest.fixture(scope="module")
def bills_by_vendor(bills):
    grouped = defaultdict(list)
    for invoice in bills:
        grouped[invoice.vendor].append(invoice)
    return grouped


def area_under_roc(scores_and_labels):
    """Compute ROC AUC, the probability that a positive example scores above a negative one."""
    scores, labels = map(np.array, zip(*scores_and_labels))
    positive_ranks = pd.Series(scores).rank().to_numpy()[labels]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (~labels).sum()


def add_months(month, count):
    years, index = divmod(month.month - 1 + count, 12)
    return date(month.year + years, index + 1, 1)


def test_match_suggestions_predict_later_vendor_merges(spark, data_dir):
    surviving_ids = {
        vendor: final_id
        for vendor, final_id, _ in fetch_sql_rows(SURVIVING_VENDOR_IDS, data_dir)
    }
    rows = models.vendor_match_suggestions(spark, data_dir).collect()
    unmerged_sql = """SELECT canonical_vendor_id FROM vendor_directory WHERE NOT EXISTS (
        FROM vendor_merges
        WHERE merged_at < '2023-01-01' AND canonical_vendor_id IN (old_vendor_id, new_vendor_id))"""
    assert_same_rows((row[:1] for row in rows), fetch_sql_rows(unmerged_sql, data_dir))
    suggested_pairs = [
        (vendor, match) for vendor, match, _ in rows if match is not None
    ]
    true_positives = sum(
        surviving_ids.get(a, a) == surviving_ids.get(b, b) for a, b in suggested_pairs
    )
    assert true_positives >= 0.8 * len(suggested_pairs)
    assert true_positives >= 0.7 * sum(row[VENDOR] in surviving_ids for row in rows)


def test_spend_forecast_beats_monthly_mean_and_zero_baselines(spark, data_dir, bills):
    spend = by_hand.spend_by_month(bills)
    prior_year = [add_months(MIDYEAR, -lag) for lag in range(1, 13)]
    forecast = models.spend_forecast(spark, data_dir).collect()
    assert sorted(row[:3] for row in forecast) == sorted(
        (
            vendor,
            add_months(MIDYEAR, step),
            sum(months.get(month, 0) for month in prior_year),
        )
        for vendor, months in spend.items()
        if months.keys() & prior_year
        for step in range(6)
    )

    def sum_absolute_errors(predict):
        return sum(
            abs(predict(row) - float(spend[row[0]].get(row[1], 0))) for row in forecast
        )

    model_error = sum_absolute_errors(lambda row: row.forecast_spend)
    assert model_error <= 0.9 * sum_absolute_errors(
        lambda row: float(row.prior_year_spend) / 12
    )
    assert model_error < sum_absolute_errors(lambda row: 0)
    assert min(row.forecast_spend for row in forecast) >= 0


def test_next_invoice_forecast_beats_thirty_day_baseline(
    spark, data_dir, bills_by_vendor
):
    all_dates = {
        vendor: {invoice.day for invoice in invoices}
        for vendor, invoices in bills_by_vendor.items()
    }
    past_dates = {
        vendor: [day for day in dates if day < MIDYEAR]
        for vendor, dates in all_dates.items()
    }
    forecast = models.next_invoice_forecast(spark, data_dir).collect()
    expected = [
        (vendor, max(dates)) for vendor, dates in past_dates.items() if len(dates) >= 3
    ]
    assert sorted(row[:2] for row in forecast) == sorted(expected)

    model_error = baseline_error = timedelta()
    for vendor, last_date, predicted in forecast:
        assert predicted >= MIDYEAR
        actual = min(
            (day for day in all_dates[vendor] if day >= MIDYEAR), default=date.max
        )
        if actual.year == 2024:
            model_error += abs(predicted - actual)
            baseline_error += abs(max(MIDYEAR, last_date + timedelta(30)) - actual)
    assert model_error <= 0.9 * baseline_error


def test_dispute_risk_meets_auc_and_calibration_thresholds(spark, data_dir):
    sql = f"""SELECT review_id, disputed FROM invoice_reviews WHERE reviewed_at >= '{NEW_YEAR}'
              AND invoice_id IN (SELECT invoice_id FROM ({CLEAN_INVOICES}))"""
    labels = dict(fetch_sql_rows(sql, data_dir))
    risks = collect_sorted_rows(
        models.dispute_risk_model(spark, data_dir), "review_id", "risk"
    )
    assert [review_id for review_id, _ in risks] == sorted(labels)
    labeled = [
        (risk, labels[review_id] == 1)
        for review_id, risk in risks
        if labels[review_id] is not None
    ]
    mean_risk, dispute_rate = np.mean(labeled, axis=0)
    assert area_under_roc(labeled) >= 0.70
    assert mean_risk == pytest.approx(dispute_rate, abs=0.05)


def test_descriptions_predict_long_periods_on_held_out_lines(spark, data_dir):
    result = models.prepaid_line_classifier(spark, data_dir).collect()
    undated_sql = f"""SELECT description, count(*) FILTER ({parse_date_sql("period_end_date")} IS NULL)
                  FROM invoice_lines WHERE description <> '' GROUP BY 1"""
    assert sorted(row[:2] for row in result) == sorted(
        fetch_sql_rows(undated_sql, data_dir)
    )

    holdout_sql = f"""SELECT description, period_end_date - period_start_date > 180 FROM ({CLEAN_LINES})
                WHERE received_at >= '{NEW_YEAR}' AND period_start_date <= period_end_date"""
    scores = {row.description: row.long_probability for row in result}
    assert (
        area_under_roc(
            (scores[text], label)
            for text, label in fetch_sql_rows(holdout_sql, data_dir)
        )
        >= 0.85
    )


def test_return_model_distinguishes_pauses_from_churn(spark, data_dir, bills):
    return_labels = {
        (vendor, missed_month): any(
            add_months(missed_month, step) in months for step in (1, 2, 3)
        )
        for vendor, months in by_hand.spend_by_month(bills).items()
        for missed_month in (add_months(NEW_YEAR, step) for step in range(9))
        if missed_month not in months
        and all(add_months(missed_month, -lag) in months for lag in (1, 2, 3, 4))
    }
    result = collect_sorted_rows(models.vendor_return_model(spark, data_dir))
    assert [row[:2] for row in result] == sorted(return_labels)
    assert area_under_roc((row[2], return_labels[row[:2]]) for row in result) >= 0.65


def test_segments_have_low_within_cluster_variance(spark, data_dir, bills_by_vendor):
    def compute_features(invoices):
        dates = {invoice.day for invoice in invoices}
        return (
            math.log(len(invoices)),
            math.log1p(
                sum(abs(invoice.amount) for invoice in invoices) / len(invoices)
            ),
            math.log1p((max(dates) - min(dates)).days / len(dates)),
            sum((invoice.end - invoice.day).days > 90 for invoice in invoices)
            / len(invoices),
        )

    result = models.vendor_segments(spark, data_dir).collect()
    expected = [
        (vendor, *compute_features(invoices))
        for vendor, invoices in bills_by_vendor.items()
    ]
    assert_same_rows((row[:5] for row in result), expected)

    points, labels = np.array([row[1:5] for row in result]), np.array(
        [row.segment for row in result]
    )
    points /= points.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_vendors_with_identical_features_form_one_segment(spark):
    invoices = create_clean_invoices_df(
        spark, [make_invoice(vendor, "2020-01-01") for vendor in "ABC"]
    )
    assert (
        collect_sorted_rows(segments.vendor_segments(invoices), "segment") == [(0,)] * 3
    )


def test_anomaly_scores_flag_spikes_but_not_seasonality_or_trend(spark):
    def make_history(vendor, december=1.0, growth=1.0, spike_month=None):
        amounts = [
            1000
            * growth**month
            * (december if month % 12 == 11 else 1)
            * (1 + month % 5 / 100)
            for month in range(36)
        ]
        if spike_month:
            amounts[spike_month] *= 2
        return make_monthly_invoices(vendor, [f"{amount:.2f}" for amount in amounts])

    categories = {
        f"{kind}{n}": kind for kind in ("heating", "cloud", "rent") for n in range(30)
    }
    spend_patterns = {
        "heating": {"december": 2.0},
        "cloud": {"growth": 1.03},
        "rent": {},
    }
    rows = [
        row
        for vendor, kind in categories.items()
        for row in make_history(vendor, **spend_patterns[kind])
    ]
    rows += make_history("spiking", spike_month=23)
    directory_rows = [
        {VENDOR: v, "category": c}
        for v, c in (categories | {"spiking": "rent"}).items()
    ]
    directory = create_raw_df(spark, "vendor_directory", directory_rows)
    scores = anomalies.anomaly_scores(create_clean_invoices_df(spark, rows), directory)
    assert scores.count() == len(rows)
    outliers = scores.where(F.abs("anomaly_score") > 4)
    assert collect_sorted_rows(outliers, VENDOR, "invoice_month") == [
        ("spiking", date(2021, 12, 1))
    ]


def test_anomaly_scores_beat_trailing_mean_on_injected_spikes(spark, data_dir):
    def is_injected(date_col):
        return pmod(xxhash64(VENDOR, trunc(date_col, "month")), 50) == 0

    factor = when(is_injected("invoice_date"), 2).otherwise(1)
    scaled_amount = (col("total_amount") * factor).cast("decimal(18,2)")
    invoices = read_invoices(spark, data_dir).withColumn("total_amount", scaled_amount)
    scores = anomalies.anomaly_scores(
        invoices, read_table(spark, data_dir, "vendor_directory")
    )
    rates = compute_monthly_spend(invoices).fillna(0)
    label = is_injected("invoice_month")
    model_auc = area_under_roc(scores.select("anomaly_score", label).collect())
    assert model_auc >= 0.85
    assert model_auc > area_under_roc(rates.select("increase_rate", label).collect())


class TestNoDataLeakage:
    @pytest.mark.parametrize(
        "model", [forecasts.forecast_spend, forecasts.forecast_next_invoice]
    )
    def test_forecasts_ignore_invoices_after_cutoff(self, spark, awkward_dir, model):
        invoices = read_invoices(spark, awkward_dir)
        history = invoices.where(col("invoice_date") < MIDYEAR).repartition(5)
        assert collect_sorted_rows(model(invoices, MIDYEAR)) == collect_sorted_rows(
            model(history, MIDYEAR)
        )

    def test_return_model_ignores_invoices_after_missed_month(self, spark, sample_data):
        invoices = read_invoices(spark, str(sample_data / "sf0.01"))
        history = invoices.where(col("invoice_date") < add_months(NEW_YEAR, 1))
        original = returns.return_probability(invoices, NEW_YEAR, NEW_YEAR)
        modified = returns.return_probability(history, NEW_YEAR, NEW_YEAR)
        assert not original.isEmpty()
        assert_same_rows(original.collect(), modified.collect(), tolerance=1e-6)

    def test_dispute_risk_ignores_labels_after_cutoff(self, spark, awkward_dir):
        inputs = read_invoices(spark, awkward_dir), read_table(
            spark, awkward_dir, "invoice_lines"
        )
        reviews = read_table(spark, awkward_dir, "invoice_reviews")
        label = when(year("reviewed_at") < 2024, col("disputed")).otherwise(1)
        original = disputes.dispute_risk(*inputs, reviews, NEW_YEAR)
        modified = disputes.dispute_risk(
            *inputs, reviews.withColumn("disputed", label), NEW_YEAR
        )
        assert_same_rows(original.collect(), modified.collect(), tolerance=1e-6)

    def test_classifier_ignores_periods_of_lines_after_cutoff(self, spark, awkward_dir):
        lines = read_table(spark, awkward_dir, "invoice_lines")
        start_date = when(year("received_at") < 2024, col("period_start_date"))
        extended = lines.withColumn(
            "period_start_date", start_date.otherwise("0001-01-01")
        )
        original, modified = (
            descriptions.long_period_probability(df, NEW_YEAR)
            for df in (lines, extended)
        )
        assert_same_rows(original.collect(), modified.collect(), tolerance=1e-6)


@pytest.mark.parametrize("model", discover_queries(models).values())
@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_outputs_are_finite_even_after_an_observation(
    spark, awkward_dir, model
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = model(spark, awkward_dir).collect()
    if model is models.vendor_match_suggestions:
        # A vendor ID without a suggestion has a null match and a null score.
        rows = [row[:1] if row[1:] == (None, None) else row for row in rows]
    values = [value for row in rows for value in row]
    assert values and None not in values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))


@pytest.mark.parametrize("model", discover_queries(models).values())
def test_returns_no_rows_for_empty_tables(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
