"""Reports on source data quality and its impact on alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    last_day,
    length,
    lit,
    posexplode,
    to_date,
    when,
)

from billsentry.functions.columns import as_column, map_lookup
from billsentry.functions.money import sum_amounts
from billsentry.functions.parsing import AMOUNT
from billsentry.functions.periods import month_start
from billsentry.functions.text import is_non_empty
from billsentry.operators.alerts import compute_all_findings
from billsentry.reports.alert_counts import compare_runs
from billsentry.sources.cleaning import get_clean_rows
from billsentry.sources.schemas import (
    INVOICE,
    INVOICE_COLUMNS,
    LINE,
    VENDOR,
    RecordSpec,
)


def profile_columns(raw: DataFrame, spec: RecordSpec) -> DataFrame:
    """Return null, empty, invalid and distinct value counts for each string column.

    ``only_missing_count`` is the number of rows in which this is the only missing string column.
    The table is scanned once, and each distinct value is validated once.
    """
    string_columns = [name for name, dtype in raw.dtypes if dtype == "string"]
    column_index = col("place")
    value = col("value")
    missing_count = sum((~is_non_empty(name)).cast("int") for name in string_columns)
    value_counts = (
        raw.withColumn("_one_missing", missing_count == 1)
        .select("_one_missing", posexplode(array(*map(as_column, string_columns))))
        .groupBy(col("pos").alias("place"), col("col").alias("value"))
        .agg(count("*").alias("copies"), count_if("_one_missing").alias("one_missing"))
    )
    all_column_indexes = raw.sparkSession.range(
        len(string_columns), numPartitions=1
    ).toDF("place")
    formats = {
        i: spec.formats[name]
        for i, name in enumerate(string_columns)
        if name in spec.formats
    }
    is_valid = map_lookup(
        column_index, {i: fmt.accepts(value) for i, fmt in formats.items()}, True
    )

    def count_rows_where(condition: Column, count_column: str = "copies") -> Column:
        return coalesce(F.sum(when(condition, col(count_column))), lit(0))

    metrics = {
        "row_count": count_rows_where(lit(True)),
        "null_count": count_rows_where(value.isNull()),
        "empty_count": count_rows_where(value == ""),
        "invalid_count": count_rows_where(is_non_empty(value) & ~is_valid),
        "only_missing_count": count_rows_where(~is_non_empty(value), "one_missing"),
        "distinct_count": count(value),
        "max_length": F.max(length(value)),
    }
    return (
        value_counts.unionByName(all_column_indexes, allowMissingColumns=True)
        .groupBy(column_index)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumns(
            {
                "source_table": lit(spec.table),
                "column_name": lit(string_columns)[column_index],
            }
        )
        .select("source_table", "column_name", *metrics)
    )


def find_duplicate_invoice_ids(invoices: DataFrame) -> DataFrame:
    """Return invoice ids with multiple rows. A ``version_count`` of 1 means exact redelivery."""
    versions = invoices.groupBy(*INVOICE_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (
        versions.groupBy("invoice_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            count_distinct(VENDOR).alias("vendor_count"),
            sum_amounts(col("total_amount") * col("copies")).alias("summed_amount"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .filter(col("row_count") > 1)
    )


def reconcile_invoice_totals(
    raw_invoices: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Reconcile invoice totals against line item totals for each invoice id.

    Every row with an id and a valid amount is included, regardless of its other columns.
    """

    def select_valid_amounts(raw: DataFrame, alias: str) -> DataFrame:
        valid_rows = raw.filter(
            is_non_empty("invoice_id") & AMOUNT.accepts("total_amount")
        )
        return valid_rows.select("invoice_id", AMOUNT.cast("total_amount").alias(alias))

    status = (
        when(col("invoice_rows") == 0, "orphan_lines")
        .when(col("line_rows") == 0, "no_lines")
        .when(col("invoice_total") == col("line_total"), "balanced")
        .otherwise("unbalanced")
    )
    return (
        select_valid_amounts(raw_invoices, "invoice_amount")
        .unionByName(
            select_valid_amounts(raw_lines, "line_amount"), allowMissingColumns=True
        )
        .groupBy("invoice_id")
        .agg(
            count("invoice_amount").alias("invoice_rows"),
            count("line_amount").alias("line_rows"),
            sum_amounts("invoice_amount").alias("invoice_total"),
            sum_amounts("line_amount").alias("line_total"),
        )
        .withColumn("status", status)
    )


def summarize_late_arrivals(invoices: DataFrame) -> DataFrame:
    """Summarize arrival delays and invoices received after month end, per invoice month.

    The exact 95th percentile is computed from a histogram of delays in whole days, which avoids
    sorting each month's invoices.
    """
    received_date = to_date("received_at")
    is_late = received_date > last_day("invoice_date")
    delay_histogram = invoices.groupBy(
        month_start("invoice_date").alias("invoice_month"),
        datediff(received_date, "invoice_date").alias("delay"),
    ).agg(
        count("*").alias("invoice_count"),
        count_if(is_late).alias("late_count"),
        F.sum(when(is_late, col("total_amount")).otherwise(0)).alias("late_amount"),
    )
    month_window = Window.partitionBy("invoice_month")
    running_count = F.sum("invoice_count").over(month_window.orderBy("delay"))
    return (
        delay_histogram.withColumn(
            "covers_most",
            100 * running_count >= 95 * F.sum("invoice_count").over(month_window),
        )
        .groupBy("invoice_month")
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            F.sum("late_count").alias("late_count"),
            sum_amounts("late_amount").alias("late_amount"),
            F.min(when(col("covers_most"), col("delay"))).alias("p95_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def compute_null_drop_impact(
    raw_invoices: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Count the distinct alerts per rule caused or suppressed by missing values in unused columns.

    The strict run drops rows with a missing value in any column; the lenient run checks only the
    columns that the rules require.
    """
    strict_findings = compute_all_findings(
        get_clean_rows(raw_invoices, INVOICE), get_clean_rows(raw_lines, LINE)
    )
    lenient_findings = compute_all_findings(
        get_clean_rows(raw_invoices.select(*INVOICE.needed), INVOICE),
        get_clean_rows(raw_lines.select(*LINE.needed), LINE),
    )
    return compare_runs(strict_findings, lenient_findings, "strict", "lenient")
