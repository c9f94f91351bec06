"""Parse uploaded CSV files, stored as text with one file per row, each with its own header.

Spark's CSV reader applies one header to all files, so the text is split into records and fields
with SQL functions instead. Fields may be double-quoted, with inner quotes doubled, but cannot
contain line breaks. All functions also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from billsentry.functions.columns import all_of
from billsentry.operators.skew import repartition_by_keys
from billsentry.sources.cleaning import VALIDATION_STATUSES, validate_rows
from billsentry.sources.schemas import RecordSpec

# Files are split into blocks of this many lines, which are distributed across the cluster.
LINES_PER_BLOCK = 2000

# A field and its trailing comma. Possessive quantifiers prevent stack overflows on long input.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_and_validate_records(
    files: DataFrame, spec: RecordSpec, columns: Sequence[str]
) -> DataFrame:
    """Parse the records of all files and validate them as in ``cleaning.validate_raw_rows``.

    A record is a non-empty line after the header; extra fields are discarded. It is incomplete if
    any header column's value is missing or empty, or if the header lacks a required column.
    Valid records contain ``file_id`` and ``columns``, with nulls for columns not in the header.
    Rejected records retain ``file_id``, the file's ``header`` and the raw ``record``.
    """
    index_columns = {name: f"place_of_{name}" for name in (*spec.needed, *columns)}
    column_count = size("names")
    records = (
        _split_into_blocks(files)
        .withColumn("names", _split_fields(col("header")))
        .withColumns(
            {
                index_col: _header_index(name)
                for name, index_col in index_columns.items()
            }
        )
        .withColumn("record", explode("block"))
        .filter(col("record") != "")
        .withColumn("fields", F.slice(_split_fields(col("record")), 1, column_count))
        .withColumns(
            {
                name: _unquote(get("fields", index_col))
                for name, index_col in index_columns.items()
            }
        )
    )
    is_complete = all_of(
        [
            size("fields") == column_count,
            ~array_contains("fields", ""),
            ~array_contains("fields", '""'),
            *(col(index_columns[name]) >= 0 for name in spec.needed),
        ]
    )
    return validate_rows(
        records,
        spec,
        is_complete,
        ["file_id", *columns],
        ["file_id", "header", "record"],
    )


def build_file_audit(files: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Count the records of each file by validation status, including empty files."""
    file_id = coalesce("file_id", "rejected.file_id").alias("file_id")
    return (
        validated_df.select(file_id, "verdict")
        .unionByName(files.select("file_id"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            count("verdict").alias("record_count"),
            *(
                count_if(col("verdict") == status).alias(f"{status}_count")
                for status in VALIDATION_STATUSES
            ),
        )
    )


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Split each file into rows containing its ``header`` and one ``block`` of data lines.

    Files are read once. Blocks are repartitioned so that large files are parsed in parallel.
    """
    starts = sequence(lit(2), greatest(size("lines"), lit(2)), lit(LINES_PER_BLOCK))
    blocks = transform(starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK))
    blocks_df = (
        files.withColumn("lines", split("csv_text", r"\r?\n"))
        .select("file_id", col("lines")[0].alias("header"), blocks.alias("blocks"))
        .select(
            "file_id", "header", posexplode_outer("blocks").alias("number", "block")
        )
    )
    return repartition_by_keys(blocks_df, "file_id", "number").drop("number")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Most lines have none and use a plain split."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def _header_index(name: str) -> Column:
    """Return the zero-based header index of a column name, quoted or not, or -1 if absent."""
    position = greatest(
        array_position("names", name), array_position("names", f'"{name}"')
    )
    return position.cast("int") - 1


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
