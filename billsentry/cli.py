"""Command-line interface for the end-to-end batch job: ``python -m billsentry --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date

from billsentry.jobs.alert_files import run_csv_job
from billsentry.session import build_session
from billsentry.settings import STANDARD_RULE_SETTINGS, WHOLE_CALENDAR_RULE_SETTINGS


def main(argv: Sequence[str] | None = None) -> None:
    """Read an invoice CSV and a line-item CSV, and write the alerts of all rules as CSV."""
    args = _build_parser().parse_args(argv)
    run_csv_job(
        build_session(),
        args.invoice_csv,
        args.line_item_csv,
        args.output_csv,
        settings=(
            WHOLE_CALENDAR_RULE_SETTINGS
            if args.whole_calendar
            else STANDARD_RULE_SETTINGS
        ),
        as_of=args.as_of,
        escape=args.escape,
        max_files=args.max_files,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="billsentry", description=main.__doc__)
    add = parser.add_argument
    add(
        "--invoice_csv",
        required=True,
        help="headered CSV file, or folder of them, with invoices",
    )
    add("--line_item_csv", required=True, help="the same with line items")
    add(
        "--output_csv",
        required=True,
        help="folder for the alerts; replaces an earlier output",
    )
    add(
        "--as_of",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="ignore all after this day",
    )
    add(
        "--whole_calendar",
        action="store_true",
        help="expect an invoice after three billed months or two billed quarters, in any season",
    )
    add(
        "--escape",
        default='"',
        help="what stands before a quote inside quotes (default: a quote)",
    )
    add(
        "--max_files",
        type=int,
        metavar="N",
        help="write at most N files, for small outputs",
    )
    return parser
