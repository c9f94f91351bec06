"""Readers for the input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from billsentry.sources.cleaning import get_clean_rows
from billsentry.sources.schemas import INVOICE, LINE, TABLE_SCHEMAS

# Micro-batch input limit per core, so a stream can stop between batches while processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table. The explicit schema avoids opening files during query planning."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    # The file source requires a folder or a glob; a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid invoices with typed columns."""
    return get_clean_rows(read_table(spark, data_dir, INVOICE.table), INVOICE)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid line items with typed columns."""
    return get_clean_rows(read_table(spark, data_dir, LINE.table), LINE)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each ``profile_name`` in ``rule_settings``, with the ``RuleSettings`` fields as columns.

    Out-of-range values are clamped to the allowed minimum; a tier containing a null never matches.
    """
    minimums = dict.fromkeys(("lapse_days", "accrual_days", "trailing_days"), 0)
    minimums |= dict.fromkeys(("months_required", "quarters_required"), 1)
    return (
        read_table(spark, data_dir, "rule_settings")
        .withColumns(
            {name: greatest(name, lit(value)) for name, value in minimums.items()}
        )
        .withColumn("whole_calendar", lit(False))
    )
