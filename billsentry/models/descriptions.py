"""Predict long service periods from descriptions, for line items that have no dates."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    datediff,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from billsentry.functions.columns import explode_variants
from billsentry.functions.parsing import DATE
from billsentry.functions.periods import start_of_day
from billsentry.functions.text import is_non_empty
from billsentry.models.fitting import with_probability
from billsentry.sources.cleaning import CLEAN, validation_status
from billsentry.sources.schemas import LINE
from billsentry.storage.scratch import materialize

LONG_PERIOD_DAYS = 180
HASHED_TERMS = 1 << 16
REG_PARAM = 1e-4

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def long_period_probability(raw_lines: DataFrame, cutoff: date) -> DataFrame:
    """Return each description's probability of a long service period and its undated line count.

    Trains on unigrams and bigrams of the full description, using clean lines received before
    ``cutoff``. Lines are aggregated by description first, so duplicates become weighted examples.
    """
    words = regexp_extract_all(lower("description"), lit(_WORD_PATTERN), 0)
    descriptions = materialize(_lines_per_description(raw_lines, cutoff)).withColumn(
        "words", words
    )
    descriptions = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        descriptions
    )
    descriptions = descriptions.withColumn("terms", concat("words", "pairs"))
    weighted_labels = explode_variants(
        {"label": 1, "weight": col("long_lines")},
        {"label": 0, "weight": col("short_lines")},
    )
    train_df = descriptions.select("terms", weighted_labels).filter(col("weight") > 0)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_TERMS, binary=True
    )
    scored_df = with_probability(
        descriptions, "long_probability", train_df, hashing_tf, REG_PARAM
    )
    return scored_df.select("description", "undated_lines", "long_probability")


def _lines_per_description(raw_lines: DataFrame, cutoff: date) -> DataFrame:
    """Count undated lines and known long-period and short-period lines per description."""
    start = DATE.parse("period_start_date")
    end = DATE.parse("period_end_date")
    is_training = (col("received_at") < start_of_day(cutoff)) & (
        validation_status(raw_lines, LINE) == CLEAN
    )
    return (
        raw_lines.filter(is_non_empty("description"))
        .withColumn("days", when(is_training, datediff(end, start)))
        .groupBy("description")
        .agg(
            count_if(end.isNull()).alias("undated_lines"),
            count_if(col("days") > LONG_PERIOD_DAYS).alias("long_lines"),
            count_if(col("days").between(0, LONG_PERIOD_DAYS)).alias("short_lines"),
        )
    )
