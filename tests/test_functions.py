"""Tests for string validation, exact rounding and calendar arithmetic."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import explode, lit

from billsentry.functions import periods
from billsentry.functions.money import divide_half_even
from billsentry.functions.parsing import AMOUNT, DATE
from tests import by_hand
from tests.support import session_settings

# Synthetic input strings, most of them deliberately malformed.
DATE_CASES = {
    "2023-04-07": date(2023, 4, 7),
    "2023-4-7": date(2023, 4, 7),
    "2024-02-29": date(2024, 2, 29),
    "0001-1-1": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date(9999, 12, 31),
    **dict.fromkeys(
        ["2023-02-29", "2023-13-01", "2023-00-10", "0000-01-01", "2023-04", "2023"]
    ),
    **dict.fromkeys(
        [" 2023-04-07", "2023-04-07\n", "2023-04-07T10", "+2023-04-07", "23-04-07"]
    ),
    **dict.fromkeys(["04/07/2023", "2023-004-07", "2023-04-0\uff17", "", None]),
}
AMOUNT_CASES = {
    "5": Decimal("5.00"),
    "+007.5": Decimal("7.50"),
    " 8.125 ": Decimal("8.13"),
    "-8.125": Decimal("-8.13"),
    "0.004" + "9" * 60: Decimal("0.00"),
    "9" * 15 + ".995": Decimal(10**15),
    **dict.fromkeys(
        ["1" * 16, "$1,200.00", "NaN", "Infinity", "1e3", ".5", "5.", "- 5", "5\n"]
    ),
    **dict.fromkeys(["\t5", "\uff15", " ", "", None]),
}


def parse_texts(spark, text_format, texts):
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return df.select(
        "text", text_format.parse("text"), text_format.accepts("text")
    ).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("text_format", "expected"), [(DATE, DATE_CASES), (AMOUNT, AMOUNT_CASES)]
)
def test_accepts_only_strict_formats(spark, ansi, text_format, expected):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = parse_texts(spark, text_format, expected)
    assert {text: value for text, value, _ in results} == expected
    assert all(bool(is_valid) == (value is not None) for _, value, is_valid in results)


@pytest.mark.parametrize(
    ("text_format", "valid_text", "expected"),
    [(DATE, "2024-2-29", by_hand.to_date), (AMOUNT, "-12.345", by_hand.to_amount)],
)
def test_single_character_edits_match_python_parser(
    spark, text_format, valid_text, expected
):
    texts = {
        valid_text[:index] + inserted + valid_text[index + num_deleted :]
        for index in range(len(valid_text) + 1)
        for inserted in ["", *"0139-+. TeE:"]
        for num_deleted in (0, 1)
    }
    assert all(
        value == expected(text)
        for text, value, _ in parse_texts(spark, text_format, texts)
    )


def test_ratios_are_rounded_half_to_even_exactly(spark):
    rng = Random(0)
    cents = [
        (rng.randint(-999, 999), rng.choice([40, 200, 300, 800])) for _ in range(300)
    ]
    near_ties = [(5 * 10**15 + offset, 10**18) for offset in (-1, 0, 1)]
    pairs = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in cents + near_ties]
    df = spark.createDataFrame(pairs, "a DECIMAL(38,2), b DECIMAL(38,2)")
    for a, b, ratio in df.withColumn("ratio", divide_half_even(df.a, df.b)).collect():
        assert ratio == round(Fraction(a) / Fraction(b), 2)


def test_calendar_arithmetic(spark):
    leap_february = lit(date(2024, 2, 1))
    day = lit(date(2023, 3, 31))
    three_digit_year_date = lit("0987-06-05").cast("date")
    cases = [
        (periods.month_diff(day, lit(date(2023, 7, 1))), 4),
        (periods.quarter_diff(day, leap_february), 4),
        (periods.next_month_start(day), date(2023, 4, 1)),
        (periods.next_quarter_start(lit(date(2023, 11, 5))), date(2024, 1, 1)),
        (periods.count_months_within_days(lit(date(2023, 2, 1)), 365), 12),
        (periods.count_months_within_days(leap_february, 365), 11),
        (periods.days_to_month_end(lit(29), leap_february), 1),
        (periods.days_to_month_end(lit(31), leap_february), 0),
        (periods.day_in_month(lit(31), leap_february), date(2024, 2, 29)),
        (periods.iso_day(three_digit_year_date), "0987-06-05"),
        (periods.unpadded_day(three_digit_year_date), "987-6-5"),
    ]
    columns, expected = zip(*cases)
    assert tuple(spark.range(1).select(*columns).first()) == expected
