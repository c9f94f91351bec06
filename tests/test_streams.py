"""Streaming results match batch results regardless of arrival order, batching or interruptions."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from billsentry.jobs.loading import IntakeTable
from billsentry.plans import streams, streams_sql
from billsentry.settings import RuleSettings
from billsentry.sources.schemas import INVOICE, LINE, VENDOR
from billsentry.sources.tables import stream_table
from billsentry.storage.tables import AppendTable
from billsentry.streaming.vendor_alerts import watch_large_increases
from tests.awkward import awkward_tables
from tests.made_up import (
    make_correction,
    make_invoice,
    make_invoices_for_dates,
    make_line_item,
    make_monthly_invoices,
    write_tables,
)
from tests.support import assert_matches_sql, collect_sorted_rows, stopped_before_commit

INVOICES = ["invoices"]
BOTH = ["invoices", "invoice_lines"]


class StreamHarness:
    """Appends files to a source directory and restarts a streaming query after each delivery."""

    def __init__(self, spark, base_dir: Path, query, **initial_tables) -> None:
        self.spark, self.query = spark, query
        self.data = base_dir / "data"
        self.output = base_dir / "output"
        write_tables(self.data, {table: [] for table in BOTH}, files=0)
        write_tables(self.data, initial_tables)

    def deliver(self, **tables):
        write_tables(self.data, tables)
        return self.query(self.spark, str(self.data), str(self.output))

    def deliver_in_thirds(self, table_names, stop_at: str):
        """Deliver the edge-case tables in three batches, failing the second before it commits."""
        first, second, last = (
            {t: awkward_tables()[t][n::3] for t in table_names} for n in range(3)
        )
        self.deliver(**first)
        with stopped_before_commit(stop_at):
            self.deliver(**second)
        return self.deliver(**last)


@pytest.mark.parametrize(
    ("query", "tables", "stop_at"),
    [
        (streams.stream_invoice_dedup, INVOICES, "invoices"),
        (streams.stream_intake_monitor, BOTH, "intake_windows"),
        (streams.stream_vendor_not_seen, INVOICES, "alerts"),
        (streams.stream_vendor_not_seen, INVOICES, "spells"),
        (streams.stream_accrual_alerts, BOTH, "alerts"),
        (streams.stream_accrual_alerts, BOTH, "latest_ends"),
        (streams.stream_large_month_increase, INVOICES, "alerts"),
        (streams.stream_missing_invoices, INVOICES, "alerts"),
        (streams.stream_month_end_notices, INVOICES, "notices"),
    ],
)
def test_out_of_order_rows_match_batch_result_after_restart(
    spark, tmp_path, query, tables, stop_at
):
    harness = StreamHarness(spark, tmp_path, query)
    sql = getattr(streams_sql, query.__name__.upper())
    result_df = harness.deliver_in_thirds(tables, stop_at)
    assert (
        assert_matches_sql(
            result_df, sql, write_tables(harness.data, {"invoice_lines": []})
        )
        > 0
    )


def test_out_of_order_corrections_match_batch_result_after_restart(
    spark, tmp_path, awkward_dir
):
    invoices = awkward_tables()["invoices"]
    harness = StreamHarness(
        spark, tmp_path, streams.stream_corrected_spend, invoices=invoices
    )
    result_df = harness.deliver_in_thirds(["invoice_corrections"], stop_at="invoices")
    assert_matches_sql(result_df, streams_sql.STREAM_CORRECTED_SPEND, awkward_dir)


def test_stored_record_counts_match_audit_after_restart(spark, tmp_path):
    sources = {"invoice_files": INVOICE, "line_files": LINE}
    harness = StreamHarness(spark, tmp_path, streams.stream_file_intake)
    audit_rows = harness.deliver_in_thirds(sources, stop_at="invoices_audit").collect()
    for source, record_type in sources.items():
        file_audits = [row for row in audit_rows if row.source_table == source]
        table = IntakeTable(spark, str(harness.output), record_type)
        assert len(file_audits) == len(awkward_tables()[source])
        assert table.clean().count() == sum(row.clean_count for row in file_audits) > 0
        assert table.read().count() == sum(row.record_count for row in file_audits)


def test_dedup_drops_duplicates_keeps_revisions_and_quarantines_invalid_rows(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, streams.stream_invoice_dedup)
    invoice = make_invoice("V", "2020-01-05", "5.00")
    assert harness.deliver().isEmpty()
    harness.deliver(invoices=[invoice, invoice | {"due_date": ""}])
    duplicate = invoice | {
        "total_amount": "5",
        "invoice_date": "2020-1-5",
        "received_at": datetime.max,
    }
    stored_df = harness.deliver(invoices=[duplicate, invoice | {"total_amount": "6"}])
    assert collect_sorted_rows(stored_df, "total_amount") == [(5,), (6,)]
    quarantine = AppendTable(spark, str(harness.output / "invoices_rejected"))
    assert collect_sorted_rows(quarantine.read(), "reason", "bad_columns") == [
        ("missing", "due_date")
    ]


def test_late_invoice_splits_or_closes_inactivity_gap(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streams.stream_vendor_not_seen)

    def deliver_and_get_alert_dates(invoice_dates):
        alerts_df = harness.deliver(
            invoices=make_invoices_for_dates("V", invoice_dates)
        )
        return [day for (day,) in collect_sorted_rows(alerts_df, "alert_date")]

    assert deliver_and_get_alert_dates("2020-01-01 2020-09-01") == ["2020-09-01"]
    assert deliver_and_get_alert_dates("2020-05-01") == ["2020-05-01", "2020-09-01"]
    assert deliver_and_get_alert_dates("2020-03-01 2020-07-01") == []


def test_line_items_can_arrive_before_or_after_their_invoice(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streams.stream_accrual_alerts)

    def deliver_and_get_end_dates(**tables):
        return [
            text[-11:-1]
            for (text,) in collect_sorted_rows(harness.deliver(**tables), "alert_text")
        ]

    assert (
        deliver_and_get_end_dates(invoice_lines=[make_line_item("x", "2021-01-01")])
        == []
    )
    assert deliver_and_get_end_dates(
        invoices=[make_invoice("V", "2020-01-01", invoice_id="x")]
    ) == ["2021-01-01"]
    assert deliver_and_get_end_dates(
        invoice_lines=[make_line_item("x", "2022-01-01")]
    ) == ["2022-01-01"]


def test_running_job_withdraws_increase_alert_when_prior_month_spend_grows(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", {"invoices": make_monthly_invoices("V", [100, 20000])}, 2
    )
    raw_df = stream_table(spark, data_dir, "invoices", files_per_batch=1)
    job = watch_large_increases(
        raw_df, str(tmp_path / "output"), interval="100 milliseconds"
    )
    try:
        job.queries[0].processAllAvailable()
        assert collect_sorted_rows(job.read(), "alert_date") == [("2020-2",)]
        write_tables(
            tmp_path / "data", {"invoices": make_monthly_invoices("V", [19900])}
        )
        job.queries[0].processAllAvailable()
        assert job.read().isEmpty()
    finally:
        job.stop()


def test_streaming_mean_supports_ten_year_trailing_window(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"invoices": make_monthly_invoices("V", [*[100] * 99, 10100])}
    )
    raw_df = stream_table(spark, data_dir, "invoices")
    settings = RuleSettings(trailing_days=3650)
    (alert,) = (
        watch_large_increases(raw_df, str(tmp_path / "output"), settings)
        .finish()
        .collect()
    )
    assert "$9900.00 (4950.00%)" in alert.alert_text


def test_notice_is_emitted_at_month_end_and_retained_after_late_invoice(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, streams.stream_month_end_notices)

    def deliver_and_get_notices(vendor, invoice_date, received_at):
        return collect_sorted_rows(
            harness.deliver(
                invoices=[make_invoice(vendor, invoice_date, received_at=received_at)]
            )
        )

    may = date(2020, 5, 1)
    write_tables(harness.data, {"invoices": make_monthly_invoices("V", [1, 1, 1, 1])})
    assert (
        deliver_and_get_notices(
            "other", "2042-01-01", datetime(2020, 5, 31, 23, 59, 59)
        )
        == []
    )
    assert deliver_and_get_notices("other", "2020-05-30", datetime(2020, 6, 1)) == [
        ("V", may, None)
    ]
    assert deliver_and_get_notices("V", "2020-05-01", datetime(2020, 6, 9)) == [
        ("V", may, date(2020, 6, 9))
    ]


def test_older_correction_does_not_restore_voided_invoice(spark, tmp_path):
    invoices = [
        make_invoice("A", "2020-01-05", 5, invoice_id=invoice_id)
        for invoice_id in ("voided", "moved")
    ]
    harness = StreamHarness(
        spark, tmp_path, streams.stream_corrected_spend, invoices=invoices
    )
    harness.deliver(
        invoice_corrections=[make_correction(1, "voided", datetime(2020, 3, 2))]
    )
    replacement = make_invoice("B", "2020-02-05", 7)
    older_corrections = [
        make_correction(2, invoice_id, datetime(2020, 3, 1), replacement)
        for invoice_id in ("voided", "moved")
    ]
    spend_df = harness.deliver(invoice_corrections=older_corrections)
    assert collect_sorted_rows(spend_df, VENDOR, "invoice_month", "spend") == [
        ("B", date(2020, 2, 1), Decimal(7))
    ]
