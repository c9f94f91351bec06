"""End-to-end tests for the batch job, from CSV input files to CSV output files."""

import csv
import io
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from billsentry import cli
from billsentry.jobs.alert_files import read_alerts_csv, rejects_table, run_csv_job
from billsentry.operators.findings import ALERT_COLUMNS, ALERT_TYPES
from billsentry.sources.csv_files import read_csv, write_csv
from billsentry.sources.schemas import INVOICE, LINE, VENDOR
from tests import by_hand
from tests.awkward import awkward_tables
from tests.made_up import make_invoices_for_dates, make_line_item
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    stopped_before_commit,
)

HEADER = "invoice_id,invoice_date,period_end_date,total_amount,canonical_vendor_id"
SAMPLE_LINE_ITEMS = [make_line_item("other", "2020-01-01")]


def to_csv(rows: list[dict], line_end: str = "\r\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, rows[0], lineterminator=line_end)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_input(path: Path, content: str | list[dict]) -> str:
    path.write_bytes(
        (content if isinstance(content, str) else to_csv(content)).encode()
    )
    return str(path)


def read_output_alerts(output_dir: Path) -> list[list[str]]:
    """Read the output records in file name order without using Spark."""
    records = []
    for path in sorted(output_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["alert_id", *ALERT_COLUMNS]
        records += rows
    return records


@pytest.fixture
def output(tmp_path):
    return tmp_path / "alerts"


@pytest.fixture
def run(spark, tmp_path, output):
    """Provide a function that runs the CLI on the given inputs and returns the output records."""

    def run_command(invoices, lines=SAMPLE_LINE_ITEMS, *options):
        input_args = [
            *("--invoice_csv", write_input(tmp_path / "invoices.csv", invoices)),
            *("--line_item_csv", write_input(tmp_path / "lines.csv", lines)),
        ]
        cli.main([*input_args, "--output_csv", str(output), *options])
        return read_output_alerts(output)

    return run_command


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_alerts_match_reference_implementation(spark, run, output):
    invoices = awkward_tables()["invoices"]
    lines = awkward_tables()["invoice_lines"]
    alerts = run(invoices, lines, "--max_files", "1")
    assert_same_rows((alert[1:] for alert in alerts), by_hand.alerts(invoices, lines))
    assert [int(alert[0]) for alert in alerts] == list(range(len(alerts)))
    assert alerts == sorted(alerts, key=lambda alert: ALERT_TYPES.index(alert[3]))

    reject_counts = [
        rejects_table(spark, str(output), kind).read().count()
        for kind in (INVOICE, LINE)
    ]
    assert reject_counts == [
        len(invoices) - len(by_hand.parse_clean_invoices(invoices)),
        len(lines) - len(by_hand.parse_clean_line_ends(lines)),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_special_characters_in_ids_round_trip(spark, run, output, line_end):
    # Synthetic IDs that stress CSV quoting and escaping.
    vendors = [
        " a ",
        "\tb",
        "c\nd",
        "e\r\nf",
        "g\r",
        "#",
        '"',
        "\\",
        '\\"',
        ",",
        "\ufeff",
        '""',
    ]
    invoices = [
        row
        for vendor in vendors
        for row in make_invoices_for_dates(vendor, "2020-01-01 2021-01-01")
    ]
    alerts = run(to_csv(invoices, line_end))
    expected = sorted((f"{vendor}/2021-01-01", vendor) for vendor in vendors)
    assert sorted(tuple(alert[-2:]) for alert in alerts) == expected
    assert (
        collect_sorted_rows(read_alerts_csv(spark, str(output)), "invoice_id", VENDOR)
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("vendor", [' "a", b ', "a\nb", "a\rb"])
def test_single_alerts_file_is_split_across_partitions(spark, output, vendor):
    # Synthetic alerts with IDs that require CSV quoting.
    alerts = [
        (n, "2020-1", f"From {vendor}", "type", "vendor", "", vendor)
        for n in range(300)
    ]
    alerts_df = spark.createDataFrame(alerts, ["alert_id", *ALERT_COLUMNS])
    write_csv(alerts_df.coalesce(1), str(output))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        reloaded_df = read_alerts_csv(spark, str(output))
        rows = reloaded_df.withColumn("task", spark_partition_id()).collect()
    assert reloaded_df.dtypes == alerts_df.dtypes
    assert_same_rows((row[:-1] for row in rows), alerts)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_preserves_quoted_carriage_returns_without_quoted_line_feeds(spark, tmp_path):
    path = write_input(tmp_path / "a.csv", 'a,b\n1,"x\ry"\n2,"z\r"\n')
    assert collect_sorted_rows(read_csv(spark, path, [])) == [
        ("1", "x\ry"),
        ("2", "z\r"),
    ]


def test_reads_single_line_and_multiline_csv_files_together(spark, tmp_path):
    write_input(tmp_path / "plain.csv", 'a,b\n1,"x, ""y"""\n')
    write_input(
        tmp_path / "broken.csv", 'a,b\r\n2,5" disk\r\n\r\n3,"\r\n\n""\n,\r"\r\n"4\n"'
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), [])) == [
        ("1", 'x, "y"'),
        ("2", '5" disk'),
        ("3", '\r\n\n"\n,\r'),
        ("4\n", None),
    ]
    write_input(tmp_path / "swapped.csv", 'b,a\n"\n",1')
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), []).collect()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_file_is_split_across_partitions(spark, tmp_path, line_end):
    rng = Random(0)
    fragments = ["\n", "\r\n", '"', ",", "a,b", "x"]
    values = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(600)]
    # These values span several blocks that contain no quotes, or only empty lines.
    values[100], values[301] = "a,b\n" * 200, "\n" * 700
    records = list(zip(values[::2], values[1::2]))
    path = write_input(
        tmp_path / "a.csv", to_csv([{"a": a, "b": b} for a, b in records], line_end)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "250"}):
        rows = (
            read_csv(spark, path, []).withColumn("task", spark_partition_id()).collect()
        )
    assert_same_rows((row[:2] for row in rows), records)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_multiline_csv_allows_empty_lines_before_header(spark, tmp_path):
    path = write_input(tmp_path / "a.csv", "\r\n\n" * 30 + 'a,b\n"1\n",2\na,b')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        assert collect_sorted_rows(read_csv(spark, path, [])) == [
            ("1\n", "2"),
            ("a", "b"),
        ]


def test_extra_columns_do_not_collide_with_internal_columns(spark, run, output):
    extra_columns = dict.fromkeys(
        ["reason", "bad_columns", "verdict", "rejected", "raw"], "x"
    )
    rows = [
        row | extra_columns
        for row in make_invoices_for_dates("V", "2020-01-01 2021-01-01 never")
    ]
    assert [alert[1] for alert in run(rows)] == ["2021-01-01"]
    rejects = rejects_table(spark, str(output), INVOICE).read()
    assert collect_sorted_rows(rejects, "reason", "raw.reason") == [("malformed", "x")]


def test_failed_write_preserves_previous_output(spark, run, output):
    previous_alerts = run(make_invoices_for_dates("V", "2020-01-01 2021-01-01"))
    with pytest.raises(Exception, match="lost"):
        write_csv(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost'))"),
            str(output),
        )
    assert (
        read_output_alerts(output) == previous_alerts and (output / "_SUCCESS").exists()
    )


def test_drops_rows_with_missing_value_in_any_column(run):
    prepaid_fields = "2020-01-01,2021-01-01,5,V"
    suffixes = {
        "kept": ",NA",
        "surplus": ",x,y",
        "empty": ",",
        "quoted": ',""',
        "short": "",
    }
    records = (f"{name},{prepaid_fields}{suffix}" for name, suffix in suffixes.items())
    alerts = run("\n".join([f"{HEADER},approver.`name`", *records]))
    assert [alert[5] for alert in alerts] == ["kept", "surplus"]


@pytest.mark.parametrize(
    "invoices", ["", HEADER, make_invoices_for_dates("V", "2020-01-01")]
)
def test_writes_header_only_when_there_are_no_alerts(run, output, invoices):
    assert run(invoices, "") == []
    assert list(output.glob("*.csv"))


def test_cli_options_are_passed_to_rules(run, output):
    records = (
        f'"\\"{month}",2020-{month}-20,2020-{month}-20,5,"V, \\"W\\""'
        for month in "456"
    )
    options = [
        "--whole_calendar",
        "--as_of",
        "2020-07-21",
        "--escape",
        "\\",
        "--max_files",
        "1",
    ]
    alerts = run("\n".join([HEADER, *records]), SAMPLE_LINE_ITEMS, *options)
    assert [(alert[1], alert[6]) for alert in alerts] == [
        ("2020-7-20", 'V, "W"'),
        ("2020-7-21", 'V, "W"'),
    ]
    assert len(list(output.glob("*.csv"))) == 1


def test_rerun_overwrites_output_only_on_success(spark, run, output):
    previous_alerts = run(make_invoices_for_dates("first", "2020-01-01 2021-01-01"))
    new_invoices = make_invoices_for_dates("second", "2020-01-01 2021-01-01")
    with stopped_before_commit("invoices_rejected"):
        run(new_invoices)
    assert read_output_alerts(output) == previous_alerts
    assert [alert[6] for alert in run(new_invoices)] == ["second"]
    assert collect_sorted_rows(read_alerts_csv(spark, str(output)), VENDOR) == [
        ("second",)
    ]


def test_rejects_output_path_containing_unrelated_files(spark, tmp_path):
    invoices_path = write_input(tmp_path / "invoices.csv", HEADER)
    plain_file = write_input(tmp_path / "notes.txt", "keep me")
    (tmp_path / "table").mkdir()
    write_input(tmp_path / "table" / "part-0.parquet", "keep me too")
    original_paths = sorted(tmp_path.rglob("*"))
    for output_csv in (str(tmp_path), str(tmp_path / "table"), plain_file):
        with pytest.raises(FileExistsError):
            run_csv_job(spark, invoices_path, invoices_path, output_csv)
    with pytest.raises(ValueError, match="is an input"):
        run_csv_job(spark, invoices_path, invoices_path, invoices_path)
    assert sorted(tmp_path.rglob("*")) == original_paths


def test_rejects_files_with_mismatched_headers(spark, tmp_path, output):
    invoices_dir = tmp_path / "invoices"
    invoices_dir.mkdir()
    rows = make_invoices_for_dates("V", "2020-01-01")
    write_input(invoices_dir / "a.csv", rows)
    write_input(invoices_dir / "b.csv", [dict(reversed(row.items())) for row in rows])
    lines_path = write_input(tmp_path / "lines.csv", SAMPLE_LINE_ITEMS)
    with pytest.raises(Exception, match="header does not conform"):
        run_csv_job(spark, str(invoices_dir), lines_path, str(output))
