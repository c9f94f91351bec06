"""Jobs that write tables can be interrupted, restarted and rerun without data loss or duplicates."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from billsentry.jobs.alert_history import AlertHistory
from billsentry.jobs.alert_tables import (
    backfill_alerts,
    monthly_alerts_table,
    store_alerts,
)
from billsentry.jobs.invoice_table import InvoiceTable
from billsentry.jobs.spend_table import apply_delivery, vendor_month_table
from billsentry.operators.accrual import compute_accrual_findings
from billsentry.operators.findings import ACCRUAL, FINDING_SCHEMA, MISSING_MONTH
from billsentry.plans import stored, stored_sql
from billsentry.sources.schemas import VENDOR
from billsentry.sources.tables import read_invoices
from billsentry.storage.tables import IdempotencyKey
from tests.awkward import awkward_tables
from tests.made_up import (
    make_correction,
    make_invoice,
    create_raw_df,
    create_clean_invoices_df,
    create_clean_lines_df,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    rows_moved,
    collect_sorted_rows,
    stopped_before_commit,
)


def accruals(spark, *invoices):
    """Return accrual findings for invoices given as (vendor, invoice date, period end) tuples."""
    rows = [
        make_invoice(vendor, day, period_end_date=end) for vendor, day, end in invoices
    ]
    return compute_accrual_findings(
        create_clean_invoices_df(spark, rows), create_clean_lines_df(spark)
    )


def test_publish_is_atomic_and_completes_on_restart(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "published")
    with stopped_before_commit("published"):
        stored.alerts_table_publish(spark, awkward_dir, path)
    with pytest.raises(FileNotFoundError):
        monthly_alerts_table(spark, path).read()

    stored.alerts_table_publish(spark, awkward_dir, path)
    rerun_df = stored.alerts_table_publish(spark, awkward_dir, path)
    assert_matches_sql(rerun_df, stored_sql.ALERTS_TABLE_PUBLISH, awkward_dir)
    assert monthly_alerts_table(spark, path).latest().version == 1
    assert all("/alert_month=" in file for file in rerun_df.inputFiles())


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    def make_findings(vendor, *months):
        return accruals(
            spark, *((vendor, f"2020-{month}-5", "2030-01-01") for month in months)
        )

    table = monthly_alerts_table(spark, str(tmp_path))
    store_alerts(table, make_findings("stale", 1, 2, 3, 4), "first")
    for _ in range(2):
        backfill_alerts(
            table, make_findings("fresh", 1, 3, 4), date(2020, 2, 1), date(2020, 3, 1)
        )
        assert collect_sorted_rows(table.read(), "alert_date", VENDOR) == [
            ("2020-01-05", "stale"),
            ("2020-03-05", "fresh"),
            ("2020-04-05", "stale"),
        ]
    with pytest.raises(ValueError):
        backfill_alerts(
            table, make_findings("fresh"), date(2020, 3, 1), date(2020, 2, 1)
        )


def test_alert_ids_are_stable_across_runs(spark, tmp_path):
    history = AlertHistory(spark, str(tmp_path))

    def merge(run_id, **end_years):
        invoices = [
            (vendor, "2020-01-01", f"{year}-01-01")
            for vendor, year in end_years.items()
        ]
        history.merge(accruals(spark, *invoices, *invoices), run_id)
        rows = collect_sorted_rows(
            history.read(), "alert_id", VENDOR, "status", "alert_text"
        )
        return [(*row[:3], int(row[3][-11:-7])) for row in rows]

    merge("one", b=2021, c=2021, d=2021)
    second_run_rows = merge("two", a=2021, b=2021, c=2022)
    assert second_run_rows == [
        (0, "b", "unchanged", 2021),
        (1, "c", "updated", 2022),
        (2, "d", "withdrawn", 2021),
        (3, "a", "new", 2021),
    ]
    assert merge("two", a=2021, b=2021, c=2022) == second_run_rows
    assert merge("three", b=2021, c=2022)[1:] == [
        (1, "c", "unchanged", 2022),
        (2, "d", "withdrawn", 2021),
        (3, "a", "withdrawn", 2021),
    ]
    assert merge("four", b=2021, d=2023)[2] == (2, "d", "reopened", 2023)
    assert ("b", "one") in collect_sorted_rows(
        history.table.read(), VENDOR, "changed_by"
    )


def test_merge_compares_stored_alerts_in_a_single_scan(spark, tmp_path):
    def make_missing_january_findings(vendors):
        finding = {
            "rule_name": MISSING_MONTH.name,
            "alert_day": date(2020, 1, 1),
            "day_count": 31,
        }
        rows = [
            finding | {VENDOR: f"V{n}", "invoice_id": "", "usual_day": 1}
            for n in vendors
        ]
        return spark.createDataFrame(rows, FINDING_SCHEMA)

    history = AlertHistory(spark, str(tmp_path))
    history.merge(make_missing_january_findings(range(100)), "one")
    with rows_moved(spark) as row_counts:
        history.merge(make_missing_january_findings(range(1, 101)), "two")
    # The 3,100 stored alerts are scanned once for the comparison and once to find the maximum id.
    assert row_counts["read"] < 2.5 * 3100
    assert collect_sorted_rows(
        history.read().groupBy("status").agg(count("*"), F.min("alert_id"))
    ) == [
        ("new", 31, 3100),
        ("unchanged", 3069, 31),
        ("withdrawn", 31, 0),
    ]


def test_merge_handles_empty_input_nulls_and_duplicates(spark, tmp_path):
    history = AlertHistory(spark, str(tmp_path))
    end_date = date(2021, 1, 1)

    def merge(run_id, *coverage):
        finding = {
            "rule_name": ACCRUAL.name,
            "alert_day": date(2020, 1, 1),
            "day_count": 1,
        }
        rows = [
            finding | {VENDOR: "V", "invoice_id": i, "covered_through": e}
            for i, e in coverage
        ]
        history.merge(spark.createDataFrame(rows, FINDING_SCHEMA), run_id)
        return collect_sorted_rows(history.read(), "alert_id", "invoice_id", "status")

    assert merge("one") == merge("two") == []
    # A null invoice id never matches a stored alert, and an alert without an end date has no text.
    edge_cases = [
        (None, end_date),
        ("copied", end_date),
        ("copied", end_date),
        ("no text", None),
    ]
    assert merge("three", *edge_cases) == [
        (0, None, "new"),
        (1, "copied", "new"),
        (2, "no text", "new"),
    ]
    assert merge("four", *edge_cases) == [
        (0, None, "withdrawn"),
        (1, "copied", "unchanged"),
        (2, "no text", "withdrawn"),
        (3, None, "new"),
    ]
    rows_before = collect_sorted_rows(history.read().drop("status"))
    assert [status for *_, status in merge("five")] == ["withdrawn"] * 4
    assert collect_sorted_rows(history.read().drop("status")) == rows_before


def test_corrections_merge_tolerates_any_batching_and_interruption(
    spark, awkward_dir, tmp_path
):
    table = InvoiceTable(spark, str(tmp_path))
    table.start_from(read_invoices(spark, awkward_dir))
    rows = awkward_tables()["invoice_corrections"]
    batches = [
        create_raw_df(spark, "invoice_corrections", batch)
        for batch in (rows[90:], rows[:120])
    ]

    table.merge(batches[0], IdempotencyKey("monday"))
    with stopped_before_commit("invoices"):
        table.merge(batches[1], IdempotencyKey("tuesday"))
    table.start_from(read_invoices(spark, awkward_dir))
    table.merge(batches[1], IdempotencyKey("tuesday"))
    table.merge(batches[0], IdempotencyKey("monday, sent again"))
    assert_matches_sql(table.read(), stored_sql.INVOICE_CORRECTIONS_MERGE, awkward_dir)


def test_invalid_corrections_are_quarantined_once(spark, tmp_path):
    invoice = make_invoice("V", "2020-01-01", invoice_id="x")
    now = datetime(2020, 2, 1)
    corrections = [
        make_correction(1, "", now),
        make_correction(2, "x", now) | {"change_type": "VOID"},
        make_correction(3, "x", now) | {"change_type": None},
        make_correction(4, "x", now, invoice | {"total_amount": None}),
    ]
    table = InvoiceTable(spark, str(tmp_path))
    table.start_from(create_clean_invoices_df(spark, [invoice]))
    for _ in range(2):
        table.merge(
            create_raw_df(spark, "invoice_corrections", corrections),
            IdempotencyKey("feed"),
        )
    assert collect_sorted_rows(table.read(), "invoice_id", "correction_id") == [
        ("x", None)
    ]
    assert collect_sorted_rows(table.rejected.read(), "correction_id", "reason") == [
        (1, "no_invoice_id"),
        (2, "unknown_change_type"),
        (3, "unknown_change_type"),
        (4, "invalid_values"),
    ]


def test_version_history_avoids_rewriting_events(spark, tmp_path):
    invoices = [make_invoice(f"V{n}", "2020-01-01") for n in range(1000)]
    data_dir = write_tables(tmp_path, {"invoices": invoices, "invoice_corrections": []})
    with rows_moved(spark) as row_counts:
        history_df = stored.invoice_version_history(spark, data_dir)
    # The invoices and the events are each read twice; the events and the versions are written.
    assert row_counts == {"read": 4000, "written": 2000}
    assert history_df.count() == 1000


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("copies", [1, 12], ids=["ordinary id", "busy id"])
def test_version_history_handles_duplicates_voids_and_null_ids_or_timestamps(
    spark, tmp_path, copies
):
    day = {number: datetime(2020, 1, number) for number in range(1, 7)}

    def make_row(received_at, amount, invoice_id="x"):
        return make_invoice(
            "V", "2020-01-01", amount, invoice_id=invoice_id, received_at=received_at
        )

    invoices = [
        make_row(day[1], 5),
        make_row(day[2], 5),
        make_row(day[3], 6),
        make_row(None, 7),
        make_row(day[6], 8),
    ]
    corrections = [
        make_correction(1, "x", None, make_row(None, 4)),
        make_correction(2, "x", day[4]),
        make_correction(3, "x", day[5], make_row(None, 6)),
        make_correction(4, None, day[5], make_row(None, 9)),
        make_correction(5, "only voided", day[1]),
    ]
    tables = {
        "invoices": [*invoices, make_row(day[1], 9, None)],
        "invoice_corrections": corrections,
    }
    data_dir = write_tables(
        tmp_path, {name: rows * copies for name, rows in tables.items()}
    )
    history_df = stored.invoice_version_history(spark, data_dir)
    assert collect_sorted_rows(
        history_df, "version_number", "valid_from", "valid_to", "total_amount"
    ) == [
        (1, None, None, 4),
        (2, day[1], day[3], 5),
        (3, day[3], day[4], 6),
        (4, day[5], None, 6),
    ]


def test_restart_resumes_from_first_uncommitted_delivery(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "spend")
    with stopped_before_commit("spend", after=2):
        stored.monthly_spend_incremental(spark, awkward_dir, path)
    committed_folders = vendor_month_table(spark, path).latest().folders
    assert len(committed_folders) == 2

    resumed_df = stored.monthly_spend_incremental(spark, awkward_dir, path)
    assert_matches_sql(resumed_df, stored_sql.MONTHLY_SPEND_INCREMENTAL, awkward_dir)
    assert vendor_month_table(spark, path).latest().folders[:2] == committed_folders


def test_late_delivery_updates_past_month_and_replay_is_idempotent(spark, tmp_path):
    table = vendor_month_table(spark, str(tmp_path))
    on_time_df = create_clean_invoices_df(
        spark, [make_invoice("V", "2020-01-20", 100)] * 2
    )
    late_df = create_clean_invoices_df(spark, [make_invoice("V", "2020-01-05", -30)])
    for name, delivery_df in [
        ("on time", on_time_df),
        ("late", late_df),
        ("on time", on_time_df),
    ]:
        apply_delivery(table, delivery_df, name)
    totals = collect_sorted_rows(table.read().drop("shares"))
    assert totals == [("V", date(2020, 1, 1), Decimal(170), 3, date(2020, 1, 5), 2)]

    for name in ("on time", "late"):
        apply_delivery(
            table,
            create_clean_invoices_df(spark, [make_invoice("W", "2020-02-02", 1)]),
            name,
        )
    totals = collect_sorted_rows(table.read().drop("shares"))
    assert totals == [("W", date(2020, 2, 1), Decimal(2), 2, date(2020, 2, 2), 2)]


@pytest.mark.parametrize(
    ("query", "vendors"),
    [
        (stored.alerts_table_publish, ["kept", "new", "voided"]),
        (stored.alerts_incremental_merge, ["kept", "new", "voided"]),
        (stored.monthly_spend_incremental, ["kept", "new", "voided"]),
        (stored.invoice_version_history, ["kept", "new", "voided"]),
        (stored.invoice_corrections_merge, ["kept", "new"]),
    ],
)
def test_rerun_ingests_new_rows_and_skips_commit_when_unchanged(
    spark, tmp_path, query, vendors
):
    def append_and_run(vendor_ids, corrections):
        invoices = [
            make_invoice(vendor, "2020-01-01", period_end_date="2021-01-01")
            for vendor in vendor_ids
        ]
        tables = {
            "invoices": invoices,
            "invoice_lines": [],
            "invoice_corrections": corrections,
        }
        result_df = query(
            spark, write_tables(tmp_path / "data", tables), str(tmp_path / "table")
        )
        return [vendor for (vendor,) in collect_sorted_rows(result_df, VENDOR)], sorted(
            tmp_path.rglob("*.json")
        )

    append_and_run(["kept", "voided"], [])
    void_correction = make_correction(1, "voided/2020-01-01", datetime(2020, 2, 1))
    stored_vendors, commits = append_and_run(["new"], [void_correction])
    assert stored_vendors == vendors
    assert append_and_run([], []) == (vendors, commits)
