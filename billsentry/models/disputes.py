"""Invoice dispute risk model, trained on accounts-payable review outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
)

from billsentry.functions.parsing import AMOUNT, DATE
from billsentry.functions.periods import start_of_day
from billsentry.functions.text import is_non_empty
from billsentry.models.fitting import as_features, clip, log_magnitude, with_probability
from billsentry.operators.skew import salted_join_summary, salted_join
from billsentry.settings import STANDARD_RULE_SETTINGS
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize

REG_PARAM = 1e-4


def dispute_risk(
    invoices: DataFrame, raw_lines: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Predict dispute ``risk`` for reviews on or after ``cutoff``, training on earlier reviews.

    Features cover the amount relative to the vendor's average, whether line totals reconcile, and
    advance billing. Raw lines are used because a line without a service period still has an amount.
    """
    features = _features()
    vendor_stats = invoices.groupBy(VENDOR).agg(
        avg(log_magnitude("total_amount")).alias("usual_size"),
        count("*").alias("row_count"),
    )
    enriched_df = salted_join_summary(
        _reviewed_invoices(invoices, raw_lines, reviews), vendor_stats, [VENDOR]
    )
    invoice_features = enriched_df.select("invoice_id", *as_features(features))
    examples = materialize(salted_join(reviews, invoice_features, ["invoice_id"]))

    is_training = col("reviewed_at") < start_of_day(cutoff)
    train_df = examples.filter(is_training & col("disputed").isin(0, 1)).select(
        *features, col("disputed").alias("label"), lit(1).alias("weight")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    scored_df = with_probability(
        examples.filter(~is_training), "risk", train_df, assembler, REG_PARAM
    )
    return scored_df.select("review_id", "invoice_id", "risk")


def _features() -> dict[str, Column]:
    amount = col("total_amount")
    line_total = col("line_total")
    log_deviation = log_magnitude(amount) - col("usual_size")
    days_ahead = datediff(greatest("header_end", "line_end"), "invoice_date")
    return {
        "size": log_magnitude(amount),
        "above_usual": clip(log_deviation, 0, 3),
        "below_usual": clip(-log_deviation, 0, 3),
        "credit": amount < 0,
        "no_lines": line_total.isNull(),
        "lines_disagree": (col("unpriced_lines") == 0) & (line_total != amount),
        "billed_ahead": days_ahead > STANDARD_RULE_SETTINGS.accrual_days,
        "billed_far_ahead": days_ahead > 2 * STANDARD_RULE_SETTINGS.accrual_days,
    }


def _reviewed_invoices(
    invoices: DataFrame, raw_lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the earliest received header and line aggregates for each clean, reviewed invoice."""
    header = struct("received_at", "invoice_date", "total_amount", VENDOR)
    line_stats = (
        raw_lines.filter(is_non_empty("invoice_id"))
        .withColumn("amount", AMOUNT.parse("total_amount"))
        .groupBy("invoice_id")
        .agg(
            F.max(DATE.parse("period_end_date")).alias("line_end"),
            F.sum("amount").alias("line_total"),
            count_if(col("amount").isNull()).alias("unpriced_lines"),
        )
    )
    return (
        invoices.groupBy("invoice_id")
        .agg(
            F.min(header).alias("header"), F.max("period_end_date").alias("header_end")
        )
        .select("invoice_id", "header.*", "header_end")
        .join(reviews.select("invoice_id").distinct(), "invoice_id")
        .join(line_stats, "invoice_id", "left")
    )
