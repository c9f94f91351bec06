"""Strict validation and parsing of date and amount strings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from billsentry.functions.columns import ColumnOrName, as_column
from billsentry.functions.money import AMOUNT_TYPE


@dataclass(frozen=True)
class TextFormat:
    """A strict string format for a SQL type.

    Spark's casts are lenient: they read "2023-04" and "2023-04-07 (est.)" as dates and "1e3" as an
    amount, so values must match ``pattern`` before being cast. ``pattern_suffices`` means that
    every match is castable, which lets validation skip the trial cast.
    """

    pattern: str
    sql_type: str
    pattern_suffices: bool

    def cast(self, text: ColumnOrName) -> Column:
        """Cast an already validated string to ``sql_type``."""
        return as_column(text).try_cast(self.sql_type)

    def accepts(self, text: ColumnOrName) -> Column:
        """Check whether the string is valid. Never true for null."""
        if self.pattern_suffices:
            return self._matches(text)
        return self._matches(text) & self.cast(text).isNotNull()

    def parse(self, text: ColumnOrName) -> Column:
        """Parse the string as ``sql_type``, returning null if it is invalid."""
        return when(self._matches(text), self.cast(text))

    def _matches(self, text: ColumnOrName) -> Column:
        return as_column(text).cast("string").rlike(self.pattern)


# A valid year-month-day date from year 1 onwards; zero-padding the month and day is optional.
DATE = TextFormat(
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "date", pattern_suffices=False
)

# A plain decimal with up to 15 integer digits, rounded to cents with ties away from zero.
AMOUNT = TextFormat(
    r"\A *[+-]?[0-9]{1,15}(?:\.[0-9]+)? *\z", AMOUNT_TYPE, pattern_suffices=True
)
