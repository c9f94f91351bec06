"""Compare queries with their reference SQL on sample, edge-case and empty data."""

import pytest

from billsentry.plans import (
    alerts,
    alerts_sql,
    intake,
    intake_sql,
    invoices,
    invoices_sql,
    stored,
    stored_sql,
    streams,
    streams_sql,
    vendors,
    vendors_sql,
)
from billsentry.query import discover_queries
from tests.support import assert_matches_sql, session_settings

SQL_MODULES = {
    alerts: alerts_sql,
    intake: intake_sql,
    invoices: invoices_sql,
    stored: stored_sql,
    streams: streams_sql,
    vendors: vendors_sql,
}

# The upload and report tests check these queries against a Python reference instead.
QUERIES_WITHOUT_SQL = {
    "alert_audit_sample",
    "alerts_from_uploaded_files",
    "invoice_files_load",
    "line_files_load",
    "spike_free_baseline",
    "stream_file_intake",
}

parametrize_sql_statements = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for query_module, sql_module in SQL_MODULES.items()
        for name, query in discover_queries(query_module).items()
        if name not in QUERIES_WITHOUT_SQL
    ],
)


@parametrize_sql_statements
def test_matches_sql_on_sample_tables(spark, sample_data, query, sql):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@parametrize_sql_statements
@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_sql_on_edge_cases_with_salted_joins_and_non_utc_time_zone(
    spark, awkward_dir, query, sql
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir) > 0


@parametrize_sql_statements
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
