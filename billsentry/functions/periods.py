"""Calendar arithmetic on dates and integers, unaffected by time zones or the year 2038 problem."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    date_add,
    greatest,
    last_day,
    least,
    lit,
    quarter,
    trunc,
    year,
)

from billsentry.functions.columns import ColumnOrName


def month_index(day: ColumnOrName) -> Column:
    """Return an index that increases by one for each calendar month."""
    return year(day) * 12 + F.month(day)


def quarter_index(day: ColumnOrName) -> Column:
    """Return an index that increases by one for each calendar quarter."""
    return year(day) * 4 + quarter(day)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def next_month_start(day: ColumnOrName) -> Column:
    """Return the first day of the following month."""
    return add_months(month_start(day), 1)


def next_quarter_start(day: ColumnOrName) -> Column:
    """Return the first day of the following quarter."""
    return add_months(trunc(day, "quarter"), 3)


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, ignoring days: 31 March to 1 April is 1."""
    return month_index(end) - month_index(start)


def quarter_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar quarters, ignoring days: 31 March to 1 April is 1."""
    return quarter_index(end) - quarter_index(start)


def count_months_within_days(month: ColumnOrName, days: int) -> Column:
    """Count the later months that start within ``days`` days of ``month``, a month start date."""
    return month_diff(month, date_add(month, days))


def days_to_month_end(day_of_month: Column, month: ColumnOrName) -> Column:
    """Count days from ``day_of_month`` to month end inclusive, or 0 if the month is too short."""
    return greatest(F.day(last_day(month)) - day_of_month + 1, lit(0))


def day_in_month(day_of_month: Column, month: ColumnOrName) -> Column:
    """Return the date of ``day_of_month`` in the month starting on ``month``, capped at its end."""
    return least(date_add(month, day_of_month - 1), last_day(month))


def iso_day(day: Column) -> Column:
    """Format a date as ISO 8601, e.g. "2023-04-07"."""
    return day.cast("string")


def unpadded_day(day: Column) -> Column:
    """Format a date without zero-padding, e.g. "2023-4-7"."""
    return concat_ws("-", unpadded_month(day), F.day(day).cast("string"))


def unpadded_month(day: Column) -> Column:
    """Format a date's year and month without zero-padding, e.g. "2023-4"."""
    return concat_ws("-", year(day).cast("string"), F.month(day).cast("string"))


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as ``timestamp_ntz``, the type used for all arrival times."""
    return lit(day).cast("timestamp_ntz")
