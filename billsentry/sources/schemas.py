"""Schemas of the raw input tables, and validation specs for invoices and line items."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from billsentry.functions.parsing import AMOUNT, DATE, TextFormat

VENDOR = "canonical_vendor_id"
VENDOR_MONTH_KEY = (VENDOR, "invoice_month")

TABLE_SCHEMAS = {
    "invoices": """
        invoice_id STRING, invoice_date STRING, due_date STRING, period_start_date STRING,
        period_end_date STRING, total_amount STRING, canonical_vendor_id STRING,
        received_at TIMESTAMP_NTZ""",
    "invoice_lines": """
        invoice_id STRING, line_number STRING, period_start_date STRING, period_end_date STRING,
        total_amount STRING, canonical_line_item_id STRING, description STRING,
        received_at TIMESTAMP_NTZ""",
    "invoice_files": "file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, csv_text STRING",
    "line_files": "file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, csv_text STRING",
    "invoice_corrections": """
        correction_id BIGINT, invoice_id STRING, change_type STRING, changed_at TIMESTAMP_NTZ,
        invoice_date STRING, period_end_date STRING, total_amount STRING,
        canonical_vendor_id STRING""",
    "vendor_directory": """
        canonical_vendor_id STRING, vendor_name STRING, category STRING, profile_name STRING""",
    "vendor_merges": """
        merge_id BIGINT, old_vendor_id STRING, new_vendor_id STRING, merged_at TIMESTAMP_NTZ""",
    "invoice_reviews": """
        review_id BIGINT, invoice_id STRING, reviewed_at TIMESTAMP_NTZ, disputed INT""",
    "spend_audits": """
        audit_id BIGINT, canonical_vendor_id STRING, invoice_month STRING, audited_at TIMESTAMP_NTZ,
        overcharged INT""",
    "rule_settings": """
        profile_name STRING, lapse_days INT, accrual_days INT, trailing_days INT,
        spike_tiers ARRAY<STRUCT<min_spend: INT, min_percent: INT>>,
        months_required INT, quarters_required INT""",
}


@dataclass(frozen=True, eq=False)
class RecordSpec:
    """Parsing and validation spec for the columns of one record type.

    Attributes:
        table: The name of the raw table.
        ids: String ID columns that the rules use without parsing.
        checked: Typed columns used by the rules; an invalid value rejects the record.
        lenient: Typed columns used only in reports; an invalid value becomes null.
    """

    table: str
    ids: tuple[str, ...]
    checked: Mapping[str, TextFormat]
    lenient: Mapping[str, TextFormat]

    @property
    def needed(self) -> tuple[str, ...]:
        """The columns required by the rules."""
        return (*self.ids, *self.checked)

    @property
    def formats(self) -> Mapping[str, TextFormat]:
        """The format of every typed column."""
        return {**self.checked, **self.lenient}


INVOICE = RecordSpec(
    table="invoices",
    ids=("invoice_id", VENDOR),
    checked={"invoice_date": DATE, "period_end_date": DATE, "total_amount": AMOUNT},
    lenient={"due_date": DATE, "period_start_date": DATE},
)

LINE = RecordSpec(
    table="invoice_lines",
    ids=("invoice_id",),
    checked={"period_end_date": DATE},
    lenient={"period_start_date": DATE, "total_amount": AMOUNT},
)

# Column order of the stored, typed invoice and line item tables.
INVOICE_COLUMNS = (
    "invoice_id",
    "invoice_date",
    "period_end_date",
    "total_amount",
    VENDOR,
)
LINE_COLUMNS = (
    "invoice_id",
    "line_number",
    "period_start_date",
    "period_end_date",
    "total_amount",
    "canonical_line_item_id",
)
