"""Synthetic edge-case test data for a small company.

IDs differ by case, whitespace or Unicode normalization, and contain quotes and commas. Values are
deliberately corrupted. Dates go back to year 1, sums in cents overflow 64 bits, and timestamps tie
and fall on midnight. Rows are skewed toward one vendor, one invoice ID and one group of duplicates.
"""

from __future__ import annotations

import csv
import io
from calendar import monthrange
from datetime import date, datetime, time, timedelta
from functools import cache
from random import Random

from billsentry.sources.schemas import INVOICE, LINE, VENDOR, RecordSpec
from tests.made_up import (
    make_correction,
    make_invoice,
    make_line_item,
    make_monthly_invoices,
    make_upload,
)

HOT_VENDOR = "hot"
HOT_INVOICE = "metered"

EDGE_CASE_IDS = [
    "v1",
    "V1",
    " v1",
    "v1\xa0",
    "\xe9",
    "e\u0301",
    "\U0001f600",
    "\uffee",
    'a,"b"',
    "c\\",
]
VENDORS = [
    *EDGE_CASE_IDS,
    " ",
    "NA",
    "null",
    "it's",
    *(f"vendor{i}" for i in range(30)),
]

BAD_DATES = [
    "04/07/2023",
    "2023-02-30",
    "2023-04",
    " 2023-04-07",
    "2023-04-07T00",
    "0000-01-01",
]
BAD_AMOUNTS = ["$1,200.00", "NaN", "1e3", ".5", "5.", "1" * 16, "\t5"]

# Cutoff dates that queries use to separate early and late arrivals.
_CUTOFFS = [date(2024, 1, 1), date(2024, 7, 1), date(2024, 10, 21)]
_LARGEST_AMOUNT = "999999999999999.99"
_MAX_INT = 2**31 - 1


@cache
def awkward_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all input tables, in no particular order."""
    rng = Random(seed)
    base_invoices = _generate_invoices(rng)
    invoices = _simulate_delivery(rng, base_invoices)
    lines = _simulate_delivery(
        rng,
        [line for invoice in base_invoices for line in _generate_lines(rng, invoice)],
    )
    return {
        "invoices": invoices,
        "invoice_lines": [*lines, make_line_item("orphan", "2099-12-31")],
        "invoice_files": _generate_uploads(rng, invoices, INVOICE),
        "line_files": _generate_uploads(rng, lines, LINE),
        "invoice_corrections": _generate_corrections(rng, base_invoices),
        "vendor_directory": _generate_vendor_directory(rng),
        "vendor_merges": _generate_merges(rng),
        "invoice_reviews": _generate_reviews(rng, base_invoices),
        "spend_audits": _generate_audits(rng, base_invoices),
        "rule_settings": _generate_profiles(),
    }


def _generate_invoices(rng: Random) -> list[dict]:
    invoices = []
    for vendor, year in [
        *((v, 2023) for v in VENDORS),
        ("first", 1),
        ("old", 999),
        ("far", 2037),
    ]:
        price = rng.choice([40, 300, 2500, 9000])
        for invoice_date in _generate_billing_dates(rng, year):
            price += rng.choice([0] * 8 + [-7, 11])
            amount = price * rng.choice([1] * 14 + [0, -1, -3, 2, 5, 12, 1.00125])
            invoices.append(
                _generate_invoice(rng, vendor, invoice_date, f"{amount:.3f}")
            )
    for i in range(len(invoices) // 2):
        invoice_date = date(2023, 11, 1) + timedelta(
            rng.choice([0, 0, 3, 40, 41, 200, 203, 330])
        )
        shared_id = rng.choice([HOT_INVOICE, rng.choice(EDGE_CASE_IDS), f"hot{i}"])
        invoice = _generate_invoice(
            rng,
            HOT_VENDOR,
            invoice_date,
            rng.choice([99, 99, 10 * invoice_date.month**2]),
        )
        invoices.append(invoice | {"invoice_id": shared_id})
    for invoice in rng.sample(invoices, 15):
        invoice["invoice_id"] = rng.choice(invoices)["invoice_id"]
    large_invoices = make_monthly_invoices(
        "huge", ["0.01", f"-{_LARGEST_AMOUNT}", _LARGEST_AMOUNT], 2024
    )
    return [
        *invoices,
        *large_invoices,
        *large_invoices[-1:] * 120,
        *make_monthly_invoices("nil", [-500, 500, 0], 2024),
    ]


def _generate_billing_dates(rng: Random, year: int) -> list[date]:
    if rng.random() < 0.2:
        return sorted(
            date(year, 1, 1) + timedelta(rng.randrange(700)) for _ in range(12)
        )
    usual_day = rng.choice([1, 15, 20, 28, 29, 30, 31])
    start = rng.randrange(10)
    billing_dates = []
    for month_offset in range(
        start, start + rng.randrange(6, 22), rng.choice([1, 1, 1, 3])
    ):
        month = date(year + month_offset // 12, month_offset % 12 + 1, 1)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            day = usual_day if rng.random() < 0.7 else rng.randint(1, 31)
            billing_dates.append(
                month.replace(day=min(day, monthrange(month.year, month.month)[1]))
            )
    return billing_dates


def _generate_invoice(
    rng: Random, vendor: str, invoice_date: date, amount: object
) -> dict:
    unpadded_date = f"{invoice_date.year:04d}-{invoice_date.month}-{invoice_date.day}"
    return make_invoice(
        vendor,
        rng.choice([invoice_date.isoformat(), unpadded_date]),
        rng.choice([amount, f" {amount} "]),
        invoice_id=f"bill{rng.getrandbits(32)}",
        due_date=_add_days_iso(invoice_date, rng.choice([0, 30])),
        period_start_date=_add_days_iso(invoice_date, rng.choice([0, 0, 1, 100])),
        period_end_date=_add_days_iso(
            invoice_date, rng.choice([0, 29, 30, 30, 30, 90, 91, 365])
        ),
        received_at=_generate_arrival_time(rng, invoice_date),
    )


def _generate_lines(rng: Random, invoice: dict) -> list[dict]:
    invoice_date = date(*map(int, invoice["invoice_date"].split("-")))
    return [
        make_line_item(
            invoice["invoice_id"],
            _add_days_iso(invoice_date, rng.choice([0, 30, 30, 30, 90, 91, 400])),
            period_start_date=_add_days_iso(invoice_date, rng.choice([0, 0, 17])),
            total_amount=rng.choice(
                [invoice["total_amount"], "0.05", "-33.335", "100"]
            ),
            canonical_line_item_id=rng.choice(EDGE_CASE_IDS),
            description=rng.choice(
                ['Annual "gold" plan, prepaid', "Caf\xe9 \\ bar", " ", "?"]
            ),
            received_at=_generate_arrival_time(rng, invoice_date),
        )
        for _ in range(rng.choice([0, 1, 1, 3]))
    ]


def _simulate_delivery(rng: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with some duplicates and missing or invalid values injected."""
    redelivered = [
        row | {"received_at": datetime(2024, 8, 1)} for row in rng.sample(rows, 20)
    ]
    delivered = [
        _corrupt_row(rng, row) for row in (*rows, *rng.sample(rows, 20), *redelivered)
    ]
    return rng.sample(delivered, len(delivered))


def _corrupt_row(rng: Random, row: dict) -> dict:
    while rng.random() < 0.1:
        column = rng.choice(
            [name for name, value in row.items() if isinstance(value, str)]
        )
        invalid_values = (
            BAD_DATES
            if column.endswith("_date")
            else BAD_AMOUNTS if "amount" in column else []
        )
        row = row | {column: rng.choice([None, "", *invalid_values])}
    return row


def _generate_uploads(rng: Random, rows: list[dict], spec: RecordSpec) -> list[dict]:
    contents = ["", "\n", ",".join(spec.needed), "memo\nno needed column\n"]
    for start in range(0, len(rows), 90):
        columns = [name for name in rows[0] if name != "received_at"]
        columns = rng.choice([columns, [*columns, "memo"], list(spec.needed)])
        header = rng.sample(columns, len(columns))
        records = [
            [row.get(name, "note") for name in header]
            for row in rows[start : start + 90]
        ]
        records += [
            header,
            [],
            records[0][:-1],
            [*records[0], "surplus"],
            [*records[0], ""],
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerows([header, *rng.sample(records, len(records))])
        contents.append(
            rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])
        )
    return [
        make_upload(file_id, text)
        for file_id, text in enumerate([*contents, contents[-1]])
    ]


def _generate_corrections(rng: Random, invoices: list[dict]) -> list[dict]:
    invoice_ids = [HOT_INVOICE] * 20 + [
        "new",
        *(invoice["invoice_id"] for invoice in rng.sample(invoices, 60)),
    ]
    corrections = []
    for correction_id in rng.sample(range(1000), 160):
        values = rng.choice([None, rng.choice(invoices), rng.choice(invoices)])
        changed_at = datetime(2024, 5, rng.randint(1, 3))
        correction = make_correction(
            correction_id, rng.choice(invoice_ids), changed_at, values
        )
        correction["change_type"] = rng.choice(
            [correction["change_type"]] * 9 + ["VOID", None]
        )
        corrections.append(_corrupt_row(rng, correction))
    return corrections + rng.sample(corrections, 30)


def _generate_vendor_directory(rng: Random) -> list[dict]:
    profile_names = [
        None,
        "unknown",
        *(profile["profile_name"] for profile in _generate_profiles()),
    ]
    return [
        {
            VENDOR: vendor,
            "vendor_name": rng.choice([None, f"{vendor} Ltd"]),
            "category": rng.choice(
                [None, "", "software", "software", "Software", "rent"]
            ),
            "profile_name": rng.choice(profile_names),
        }
        for vendor in [HOT_VENDOR, "huge", "never bills", *rng.sample(VENDORS, 38)]
    ]


def _generate_merges(rng: Random) -> list[dict]:
    pairs = [(rng.choice(VENDORS), rng.choice([*VENDORS, None, ""])) for _ in range(30)]
    pairs += [
        ("v1", "v1"),
        ("", "v1"),
        *((vendor, HOT_VENDOR) for vendor in VENDORS[-12:]),
    ]
    pairs += [("first", "old"), ("old", "far"), ("far", "old")]
    return [
        {
            "merge_id": merge_id,
            "old_vendor_id": old_id,
            "new_vendor_id": new_id,
            "merged_at": datetime(2024, 5, rng.randint(1, 2)),
        }
        for merge_id, (old_id, new_id) in enumerate(rng.sample(pairs, len(pairs)))
    ]


def _generate_reviews(rng: Random, invoices: list[dict]) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "invoice_id": (
                rng.choice(invoices)["invoice_id"] if review_id else "unknown"
            ),
            "reviewed_at": datetime(rng.choice([2023, 2024]), 1, 1),
            "disputed": rng.choice([0, 0, 1, None]),
        }
        for review_id in range(300)
    ]


def _generate_audits(rng: Random, invoices: list[dict]) -> list[dict]:
    return [
        {
            "audit_id": audit_id,
            VENDOR: invoice[VENDOR] if audit_id % 50 else None,
            "invoice_month": (
                invoice["invoice_date"] if audit_id % 20 else rng.choice(BAD_DATES)
            ),
            "audited_at": datetime(rng.choice([2023, 2024]), 1, 1),
            "overcharged": rng.choice([0, 0, 1, None, 2]),
        }
        for audit_id, invoice in enumerate(rng.choices(invoices, k=900))
    ]


def _generate_profiles() -> list[dict]:
    def make_profile(
        name: str,
        threshold_days: int,
        trailing_days: int,
        periods_required: int,
        tiers: list,
    ) -> dict:
        return {
            "profile_name": name,
            "lapse_days": threshold_days,
            "accrual_days": threshold_days,
            "trailing_days": trailing_days,
            "spike_tiers": tiers,
            "months_required": periods_required,
            "quarters_required": periods_required,
        }

    return [
        make_profile("keen", 30, 92, 2, [(0, 10), (None, 0), (0, None), None]),
        make_profile('it\'s "odd"', -5, -1, 0, [(-100, 0)]),
        make_profile(
            "", 200, _MAX_INT, 3, [(100, 20), (5, 300), (_MAX_INT, _MAX_INT), (1, 900)]
        ),
        make_profile("deaf", _MAX_INT, 365, _MAX_INT, []),
    ]


def _add_days_iso(start_date: date, days: int) -> str:
    return (start_date + timedelta(days)).isoformat()


def _generate_arrival_time(rng: Random, invoice_date: date) -> datetime:
    """Generate an arrival time, usually near the invoice date but sometimes late or at a month boundary."""
    typical_arrival = min(
        max(invoice_date, date(2022, 6, 1)), date(2025, 1, 1)
    ) + timedelta(rng.randint(-2, 9))
    next_month = (typical_arrival + timedelta(31)).replace(day=1)
    arrival = rng.choice(
        [typical_arrival] * 7 + [next_month, typical_arrival + timedelta(400)]
    )
    if rng.random() < 0.05:
        arrival = rng.choice(_CUTOFFS)
    return datetime.combine(arrival, time()) - timedelta(
        microseconds=rng.choice([0, 1])
    )
