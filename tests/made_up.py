"""Builders for small input tables. All invoices, line items and vendors are synthetic test data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billsentry.sources.cleaning import get_clean_rows
from billsentry.sources.schemas import INVOICE, LINE, TABLE_SCHEMAS

Rows = Sequence[Mapping[str, object]]

_ARRIVAL_TIME = datetime(2020, 1, 1)


def make_invoice(
    vendor: str, day: str, amount: object = "10.00", **columns: object
) -> dict:
    """Build a raw invoice with a single-day billing period; ``columns`` override the defaults."""
    return {
        "invoice_id": f"{vendor}/{day}",
        "invoice_date": day,
        "due_date": day,
        "period_start_date": day,
        "period_end_date": day,
        "total_amount": str(amount),
        "canonical_vendor_id": vendor,
        "received_at": _ARRIVAL_TIME,
    } | columns


def make_invoices_for_dates(vendor: str, dates: str) -> list[dict]:
    """Build one invoice for each date in a space-separated string."""
    return [make_invoice(vendor, day) for day in dates.split()]


def make_monthly_invoices(
    vendor: str, amounts: Sequence[object], year: int = 2020
) -> list[dict]:
    """Build an invoice for the first of each month from January; a None amount skips that month."""
    return [
        make_invoice(vendor, f"{year + month // 12}-{month % 12 + 1:02d}-01", amount)
        for month, amount in enumerate(amounts)
        if amount is not None
    ]


def make_line_item(invoice_id: str, end_date: str, **columns: object) -> dict:
    """Build a raw line item; ``columns`` override the defaults."""
    return {
        "invoice_id": invoice_id,
        "line_number": "1",
        "period_start_date": end_date,
        "period_end_date": end_date,
        "total_amount": "10.00",
        "canonical_line_item_id": "product",
        "description": "service",
        "received_at": _ARRIVAL_TIME,
    } | columns


def make_correction(
    correction_id: int,
    invoice_id: str,
    changed_at: datetime,
    values: Mapping[str, object] | None = None,
) -> dict:
    """Build an upsert correction from raw invoice ``values``, or a void if none are given."""
    return {
        **(values or {}),
        "correction_id": correction_id,
        "invoice_id": invoice_id,
        "change_type": "upsert" if values else "void",
        "changed_at": changed_at,
    }


def make_upload(file_id: int, text: str) -> dict:
    """Build the record for an uploaded CSV file."""
    return {
        "file_id": file_id,
        "file_name": "upload.csv",
        "received_at": _ARRIVAL_TIME,
        "csv_text": text,
    }


def create_raw_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def create_clean_invoices_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a DataFrame of clean invoices from raw rows."""
    return get_clean_rows(create_raw_df(spark, INVOICE.table, rows), INVOICE)


def create_clean_lines_df(spark: SparkSession, rows: Rows = ()) -> DataFrame:
    """Create a DataFrame of clean line items from raw rows."""
    return get_clean_rows(create_raw_df(spark, LINE.table, rows), LINE)


def write_tables(data_dir: Path, tables: Mapping[str, Rows], files: int = 1) -> str:
    """Append rows to the tables in ``data_dir``, writing ``files`` new Parquet files per table."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        existing_count = len(list(table_dir.iterdir()))
        for file_index in range(files):
            # Write then rename so that a running stream never sees a partial file.
            pq.write_table(
                _to_arrow_table(table, rows[file_index::files]), data_dir / "draft"
            )
            (data_dir / "draft").rename(
                table_dir / f"part-{existing_count + file_index}.parquet"
            )
    return str(data_dir)


def _to_arrow_table(table: str, rows: Rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    return pa.Table.from_pylist(list(rows), schema)
