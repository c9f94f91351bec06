"""Pure-Python reference for cleaning, CSV parsing and the five standard rules, using exact fractions.

Deliberately slow and simple: it shares no code with the library, and tests compare their results.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import pairwise, product
from statistics import mean, multimode
from typing import NamedTuple

# Standard spike tiers: the spend and rate-of-increase thresholds that a month must exceed.
_TIERS = [(10000, Fraction(1, 2)), (1000, 2), (100, 5)]

# Message templates for the four alert types.
_VENDOR_NOT_SEEN_TEMPLATE = "First new bill in {months} months from vendor {vendor}"
_ACCRUAL_TEMPLATE = "Line items from vendor {vendor} in this invoice cover future periods (through {end})"
_LARGE_INCREASE_TEMPLATE = (
    "Monthly spend with {vendor} is ${excess} ({percent}%) higher than average"
)
_MISSING_INVOICE_TEMPLATE = (
    "{vendor} generally charges between on {usual_day} day of each {grain} invoices are sent."
    " On {day}, an invoice from {vendor} has not been received"
)


class CleanInvoice(NamedTuple):
    """A parsed and validated invoice."""

    invoice_id: str
    day: date
    end: date
    amount: Decimal
    vendor: str


def to_date(text: str) -> date | None:
    """Parse a date string, returning None if it is invalid."""
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def to_amount(text: str) -> Decimal | None:
    """Parse an amount and round it to cents, returning None if it is invalid."""
    match = re.fullmatch(r" *[+-]?\d{1,15}(\.\d+)? *", text, re.ASCII)
    return match and Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_clean_invoices(rows: Iterable[Mapping]) -> list[CleanInvoice]:
    """Parse raw invoices and return the valid ones."""
    parsed_invoices = (
        CleanInvoice(
            row["invoice_id"],
            to_date(row["invoice_date"]),
            to_date(row["period_end_date"]),
            to_amount(row["total_amount"]),
            row["canonical_vendor_id"],
        )
        for row in rows
        if all(row.values())
    )
    return [invoice for invoice in parsed_invoices if None not in invoice]


def parse_clean_line_ends(rows: Iterable[Mapping]) -> list[tuple[str, date]]:
    """Return the invoice ID and period end date of each valid line item."""
    complete_rows = (row for row in rows if all(row.values()))
    period_ends = (
        (row["invoice_id"], to_date(row["period_end_date"])) for row in complete_rows
    )
    return [(invoice_id, end_date) for invoice_id, end_date in period_ends if end_date]


def parse_upload_records(text: str, required_columns: Sequence[str]) -> list[dict]:
    """Parse an uploaded CSV file, using None for fields missing from a record or the header."""
    header, *records = csv.reader(re.split(r"\r?\n", text))
    defaults = dict.fromkeys([*required_columns, *header])
    return [defaults | dict(zip(header, fields)) for fields in records if fields]


def spend_by_month(invoices: Iterable[CleanInvoice]) -> dict[str, dict[date, Fraction]]:
    """Sum each vendor's spend by month start date, in chronological order."""
    spend = defaultdict(lambda: defaultdict(Fraction))
    for invoice in sorted(invoices, key=lambda invoice: invoice.day):
        spend[invoice.vendor][invoice.day.replace(day=1)] += Fraction(invoice.amount)
    return spend


def is_spike(spend: Fraction, baseline: Fraction) -> bool:
    """Return whether a month's spend exceeds the thresholds of any spike tier."""
    return baseline > 0 and any(
        spend > max(min_spend, baseline * (1 + rate)) for min_spend, rate in _TIERS
    )


def alerts(
    raw_invoices: Iterable[Mapping], raw_lines: Iterable[Mapping]
) -> list[tuple]:
    """Compute all expected alerts as tuples of the six alert columns."""
    invoices = parse_clean_invoices(raw_invoices)
    alert_rows = list(_accrual_alerts(invoices, parse_clean_line_ends(raw_lines)))
    for vendor, spend in spend_by_month(invoices).items():
        vendor_invoices = [invoice for invoice in invoices if invoice.vendor == vendor]
        alert_rows += [
            *_vendor_not_seen_alerts(vendor, vendor_invoices),
            *_large_increase_alerts(vendor, spend),
            *_missing_invoice_alerts(vendor, vendor_invoices),
        ]
    return alert_rows


def _vendor_not_seen_alerts(
    vendor: str, invoices: list[CleanInvoice]
) -> Iterator[tuple]:
    for prev_date, invoice_date in pairwise(
        sorted({invoice.day for invoice in invoices})
    ):
        if invoice_date - prev_date > timedelta(90):
            text = _VENDOR_NOT_SEEN_TEMPLATE.format(
                months=_month_index(invoice_date) - _month_index(prev_date),
                vendor=vendor,
            )
            min_invoice_id = min(
                invoice.invoice_id
                for invoice in invoices
                if invoice.day == invoice_date
            )
            yield str(
                invoice_date
            ), text, "vendor_not_seen_in_a_while", "invoice", min_invoice_id, vendor


def _accrual_alerts(
    invoices: list[CleanInvoice], line_ends: list[tuple[str, date]]
) -> Iterator[tuple]:
    period_ends = [
        *line_ends,
        *((invoice.invoice_id, invoice.end) for invoice in invoices),
    ]
    latest_end_by_id = dict(sorted(period_ends))
    for invoice_id, invoice_date, _, _, vendor in invoices:
        if latest_end_by_id[invoice_id] - invoice_date > timedelta(90):
            text = _ACCRUAL_TEMPLATE.format(
                vendor=vendor, end=latest_end_by_id[invoice_id]
            )
            yield str(
                invoice_date
            ), text, "accrual_alert", "invoice", invoice_id, vendor


def _large_increase_alerts(
    vendor: str, spend: Mapping[date, Fraction]
) -> Iterator[tuple]:
    for month, month_spend in spend.items():
        baseline = mean(
            spend[other_month]
            for other_month in spend
            if 0 <= (month - other_month).days <= 365
        )
        if is_spike(month_spend, baseline):
            excess = _format_two_decimals(month_spend - baseline)
            percent = _format_two_decimals(100 * month_spend / baseline - 100)
            text = _LARGE_INCREASE_TEMPLATE.format(
                vendor=vendor, excess=excess, percent=percent
            )
            yield _format_month(
                _month_index(month)
            ), text, "large_month_increase_mtd", "vendor", "", vendor


def _missing_invoice_alerts(
    vendor: str, invoices: list[CleanInvoice]
) -> Iterator[tuple]:
    usual_day = min(multimode(invoice.day.day for invoice in invoices))
    billed_months = {_month_index(invoice.day) for invoice in invoices}
    monitored_months = range(
        min(billed_months, key=_format_month), max(billed_months, key=_format_month) + 1
    )
    missed_by_grain = {
        "month": [
            month
            for month in _find_gaps_after_streak(billed_months, 4)
            if month - 1 in monitored_months
        ],
        "quarter": [
            3 * q
            for q in _find_gaps_after_streak({month // 3 for month in billed_months}, 2)
            if q % 4 >= 2
        ],
    }
    for grain, start_months in missed_by_grain.items():
        for month, day in product(start_months, range(usual_day, 32)):
            if to_date(f"{month // 12:04d}-{month % 12 + 1}-{day}"):
                alert_date = f"{_format_month(month)}-{day}"
                text = _MISSING_INVOICE_TEMPLATE.format(
                    vendor=vendor, usual_day=usual_day, grain=grain, day=alert_date
                )
                yield alert_date, text, "no_invoice_received", "vendor", "", vendor


def _find_gaps_after_streak(billed_periods: set[int], streak_length: int) -> set[int]:
    """Return unbilled periods that immediately follow ``streak_length`` consecutive billed periods."""
    shifted_periods = (
        {period + offset for period in billed_periods}
        for offset in range(1, streak_length + 1)
    )
    return set.intersection(*shifted_periods) - billed_periods


def _month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _format_month(month: int) -> str:
    return f"{month // 12}-{month % 12 + 1}"


def _format_two_decimals(value: Fraction) -> str:
    whole, hundredths = divmod(round(value * 100), 100)
    return f"{whole}.{hundredths:02d}"
