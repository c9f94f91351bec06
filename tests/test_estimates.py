"""Tests that each estimate is within its stated error bound of the exact value."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from billsentry.plans import estimates, invoices_sql, vendors_sql
from billsentry.plans.common_sql import CLEAN_INVOICES
from billsentry.reports import estimates as reports
from billsentry.sources.schemas import VENDOR
from tests.support import fetch_sql_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, sample_data, awkward_dir, empty_dir):
    data_dirs = {
        "sample": str(sample_data / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def assert_approx_quantile(values, estimate, quantile, error):
    """Assert the estimate is in the sorted ``values`` and ranks within ``error`` of ``quantile``."""
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + error) * len(values) and upper_rank >= (
        quantile - error
    ) * len(values)


def test_approx_distinct_vendor_and_invoice_counts(spark, data_dir):
    by_month = defaultdict(list)
    sql = f"SELECT invoice_date, {VENDOR}, invoice_id FROM ({CLEAN_INVOICES})"
    for day, vendor, invoice_id in fetch_sql_rows(sql, data_dir):
        by_month[day.replace(day=1)].append((vendor, invoice_id))
    result = estimates.approx_active_vendors(spark, data_dir).collect()
    assert {row[0]: row.row_count for row in result} == {
        m: len(rows) for m, rows in by_month.items()
    }
    for month, _, *approx_counts in result:
        vendors, ids = map(set, zip(*by_month[month]))
        window_months = [m for m in by_month if 0 <= (month - m).days <= 365]
        trailing_vendors = {vendor for m in window_months for vendor, _ in by_month[m]}
        assert approx_counts == pytest.approx(
            [len(vendors), len(ids), len(trailing_vendors)], rel=0.05, abs=2
        )


def test_approx_rule_metric_quantiles(spark, data_dir):
    sql_by_metric = {
        "gap_days": vendors_sql.INVOICE_GAPS,
        "days_ahead": invoices_sql.INVOICE_COVERAGE,
        "spend": vendors_sql.VENDOR_MONTHLY_SPEND,
        "increase_rate": vendors_sql.VENDOR_MONTHLY_SPEND,
    }
    result = estimates.approx_rule_quantiles(spark, data_dir).orderBy("pct").collect()
    for metric, sql in sql_by_metric.items():
        exact = fetch_sql_rows(
            f"SELECT {metric} FROM ({sql}) WHERE {metric} IS NOT NULL", data_dir
        )
        values = sorted(float(f"{value:.9e}") for (value,) in exact)
        rows = [row for row in result if row.measure_name == metric]
        assert [row.pct for row in rows] == ([50, 75, 90, 95, 99] if values else [])
        for row in rows:
            assert row.value_count == len(values)
            assert_approx_quantile(
                values, float(f"{row.estimate:.9e}"), row.pct / 100, error=0.002
            )


def test_approx_vendor_amount_quantiles(spark, data_dir):
    sql = f"SELECT {VENDOR}, list_sort(list(total_amount)) FROM ({CLEAN_INVOICES}) GROUP BY 1"
    amounts = dict(fetch_sql_rows(sql, data_dir))
    result = estimates.approx_vendor_amount_quantiles(spark, data_dir).collect()
    assert {row[0]: row.invoice_count for row in result} == {
        v: len(a) for v, a in amounts.items()
    }
    for vendor, _, median, p95 in result:
        assert_approx_quantile(amounts[vendor], median, 0.5, error=0.01)
        assert_approx_quantile(amounts[vendor], p95, 0.95, error=0.01)


def test_approx_heavy_hitters(spark, data_dir):
    line_key_tables = dict.fromkeys(
        ["invoice_id", "canonical_line_item_id"], "invoice_lines"
    )
    result = estimates.approx_heavy_keys(spark, data_dir).collect()
    for key_name, table in {VENDOR: "invoices", **line_key_tables}.items():
        sql = f"SELECT {key_name}, count(*) FROM {table} WHERE {key_name} <> '' GROUP BY 1"
        counts = Counter(dict(fetch_sql_rows(sql, data_dir)))
        total = counts.total()
        reported = {row.key_value: row for row in result if row.key_name == key_name}
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.total_rows == total and counts[value] >= 0.005 * total
            assert row.row_estimate == pytest.approx(counts[value], abs=0.005 * total)


def test_merges_sketches_across_partition_groups(spark, monkeypatch):
    monkeypatch.setattr(reports, "_PARTITIONS_PER_MERGE", 2)
    row_id = col("id")
    invoices = spark.range(90_000, numPartitions=9).select(
        row_id.cast("string").alias("invoice_id"),
        when(row_id % 3 == 0, "hot").otherwise(row_id.cast("string")).alias(VENDOR),
        lit(date(2020, 1, 1)).alias("invoice_date"),
    )
    ((_, *counts),) = reports.estimate_active_vendors(invoices).collect()
    assert counts == pytest.approx([90_000, 60_001, 90_000, 60_001], rel=0.05)
    ((_, value, total, estimate),) = reports.find_heavy_hitters(
        invoices, [VENDOR]
    ).collect()
    assert (value, total, estimate) == ("hot", 90_000, pytest.approx(30_000, abs=450))
