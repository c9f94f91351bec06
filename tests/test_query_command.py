"""Tests for running queries from the command line."""

from datetime import date

import pytest

from billsentry import query
from billsentry.plans import vendors
from tests.support import collect_sorted_rows


def test_help_lists_each_query_with_its_docstring(capsys):
    with pytest.raises(SystemExit):
        query.main(["--help"])
    help_text = "".join(capsys.readouterr().out.split())
    for name, query_fn in query.QUERIES.items():
        assert name + "".join(query_fn.__doc__.split()) in help_text


def test_save_writes_result_and_refuses_to_overwrite(spark, awkward_dir, tmp_path):
    save_path = str(tmp_path / "result")
    args = [
        "dormant_vendors",
        "--data_dir",
        awkward_dir,
        "--day",
        "2024-03-01",
        "--save",
        save_path,
    ]
    query.main(args)
    with pytest.raises(Exception, match="already exists"):
        query.main(args)
    expected = vendors.dormant_vendors(spark, awkward_dir, date(2024, 3, 1))
    assert (
        collect_sorted_rows(spark.read.parquet(save_path))
        == collect_sorted_rows(expected)
        != []
    )


def test_materialized_table_is_written_to_output_dir_and_printed(
    awkward_dir, tmp_path, capsys
):
    query.main(
        ["invoices_clean", "--data_dir", awkward_dir, "--output_dir", str(tmp_path)]
    )
    assert "canonical_vendor_id" in capsys.readouterr().out
    assert list(tmp_path.rglob("verdict=clean"))
