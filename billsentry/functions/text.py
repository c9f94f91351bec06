"""String helpers for missing-value checks and message templates."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from billsentry.functions.columns import ColumnOrName, as_column


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is not null or empty. Whitespace, "NA" and "null" count as non-empty."""
    column = as_column(text)
    return column.isNotNull() & (column != "")


def format_template(template: str, **values: ColumnOrName) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, defaulting to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return concat(*parts)
