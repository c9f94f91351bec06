"""Exact arithmetic on amounts. Nothing here depends on the order in which rows are added."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, pmod, signum

from billsentry.functions.columns import ColumnOrName

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
WIDEST_TYPE = "decimal(38,2)"


def sum_amounts(amounts: ColumnOrName) -> Column:
    """The sum of amounts, or of sums of amounts, in the type that totals are reported in."""
    return F.sum(amounts).cast(TOTAL_TYPE)


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """A quotient of decimals (the divisor positive), rounded half to even to two places.

    Plain decimal division keeps as few as six places, which can turn a near half into a half. So
    the quotient is split into whole hundredths and an exact remainder, and the remainder only says
    whether the rest is below, at or above one half.
    """
    hundredths = numerator * 100
    remainder = pmod(hundredths, denominator)
    whole = (hundredths - remainder) / denominator
    side_of_half = signum(2 * remainder - denominator).cast("int")
    rest = side_of_half * Decimal("0.25") + Decimal("0.5")
    return (bround(whole + rest, 0) / 100).cast(WIDEST_TYPE)
