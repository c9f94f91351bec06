"""Read and write CSV files with headers. All values are strings, and whitespace is preserved."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    first,
    from_csv,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    nvl,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from billsentry.functions.columns import all_of, alias_columns
from billsentry.storage.folders import Folder, generate_unique_name
from billsentry.storage.scratch import materialize

SUPERSEDED_DIR = "_superseded"
STAGING_DIR = "_staging"

_FILE_PATH_COLUMN = "_metadata.file_path"


def read_csv(
    spark: SparkSession, path: str, default_columns: Sequence[str], escape: str = '"'
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header. Empty fields are read as null.

    ``escape`` is the character that escapes a quote inside a quoted value: a quote or a backslash.
    Line breaks in quoted values are preserved. All files remain splittable across tasks; only files
    with multiline values are shuffled, to reassemble their records.

    Mismatched headers fail the read instead of silently misaligning columns. Input with no header
    returns an empty DataFrame with ``default_columns``.
    """
    df = spark.read.csv(path, header=True, enforceSchema=False, escape=escape)
    if not df.columns:
        return spark.range(0).select(
            [lit(None).cast("string").alias(name) for name in default_columns]
        )
    # Like the CSV reader, this also treats a lone carriage return as a line separator.
    text_df = spark.read.text(path)
    unclosed_df = text_df.filter(
        col("value").contains('"') & _has_unclosed_quote(col("value"), escape)
    )
    (multiline_files,) = unclosed_df.agg(collect_set(_FILE_PATH_COLUMN)).first()
    if not multiline_files:
        return df
    lines = spark.read.text(path, lineSep="\n")
    records = _assemble_multiline_records(
        lines.filter(col(_FILE_PATH_COLUMN).isin(multiline_files)), escape
    )
    in_other_file = ~df.metadataColumn("_metadata").file_path.isin(multiline_files)
    return df.filter(in_other_file).union(_parse_records(records, df.columns, escape))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a folder of CSV files with headers, replacing any previous output.

    New files are first written to the ``_staging`` subfolder, so a failed write leaves the previous
    output intact. That output is then archived in ``_superseded``; nothing is deleted. Spark's
    readers ignore both folders. The ``_SUCCESS`` marker is absent while the files are swapped.
    """
    spark = df.sparkSession
    check_output_folder(spark, path)
    output = Folder(spark, path)
    staging = Folder(
        spark, Folder(spark, f"{output.path}/{STAGING_DIR}").temporary_child()
    )
    df.write.csv(
        staging.path,
        mode="append",
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    _archive_previous_output(output)
    for name in sorted(staging.names(), key=lambda name: name == "_SUCCESS"):
        output.move(f"{staging.path.removeprefix(output.path)[1:]}/{name}", name)


def check_output_folder(spark: SparkSession, path: str) -> None:
    """Raise if the path is a regular file, or a folder containing anything but previous output."""
    for name in Folder(spark, path).names():
        if not (_is_output_file(name) or name.startswith(("_", "."))):
            raise FileExistsError(
                f"{path} is not a folder of earlier output: found {name}"
            )


def _has_unclosed_quote(text: Column, escape: str) -> Column:
    """Return whether the text ends inside an unclosed quoted field."""
    escape_pattern = '""' if escape == '"' else f"{re.escape(escape)}.?"
    content_pattern = f'(?:[^"{re.escape(escape)}]++|{escape_pattern})*+'
    return text.rlike(
        f'(?s)^(?:(?:"{content_pattern}"|(?!"))[^,]*+,)*+"{content_pattern}\\z'
    )


def _assemble_multiline_records(lines: DataFrame, escape: str) -> DataFrame:
    """Assemble lines into non-empty ``record``s, flagging each file's first with ``is_header``.

    Whether a file block starts inside quotes depends on the preceding blocks. Each block is
    therefore evaluated for both start states, and a per-block summary resolves which one applies.
    """
    text = col("value")
    line_metadata = alias_columns(
        file=col(_FILE_PATH_COLUMN),
        block=col("_metadata.file_block_start"),
        line=monotonically_increasing_id(),
        if_outside=_has_unclosed_quote(text, escape),
        if_inside=_has_unclosed_quote(concat(lit('"'), text), escape),
    )
    block_window = Window.partitionBy("file", "block").orderBy("line")
    lines = _propagate_quote_state(
        materialize(lines.select("value", *line_metadata)), block_window
    )
    ends_record = ~when(col("begins_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    record_offset = count_if(ends_record).over(block_window) - ends_record.cast("int")
    is_header_start = col("line").eqNullSafe(col("header_line"))
    sorted_lines = sort_array(collect_list(struct("block", "line", "value")))
    record = regexp_replace(array_join(sorted_lines.value, "\n"), r"\r\z", "")
    return (
        lines.join(_compute_block_start_states(lines), ["file", "block"])
        .withColumn("number", col("records_before") + record_offset)
        .groupBy("file", "number")
        .agg(*alias_columns(record=record, is_header=bool_or(is_header_start)))
        .filter(col("record") != "")
    )


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``if_outside`` and ``if_inside`` cumulative from the start of the window.

    These flags indicate whether a text segment ends inside quotes, given that it starts outside or
    inside them. A segment either resets the quote state to a fixed value, preserves it or toggles
    it. The cumulative state is that of the last reset, with all subsequent toggles applied.
    """
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    toggle_count = col("flips")
    reset_offset = when(if_outside == if_inside, if_outside.cast("int") - toggle_count)

    def ends_inside_quotes(initial_state: int) -> Column:
        return (coalesce("settled", lit(initial_state)) + toggle_count) % 2 == 1

    return (
        segments.withColumn("flips", count_if(if_outside & ~if_inside).over(window))
        .withColumn("settled", last(reset_offset, ignorenulls=True).over(window))
        .withColumns(
            {"if_outside": ends_inside_quotes(0), "if_inside": ends_inside_quotes(1)}
        )
        .drop("flips", "settled")
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute ``begins_inside``, ``records_before`` and ``header_line`` for each file block."""
    block_aggs = alias_columns(
        if_outside=max_by("if_outside", "line"),
        if_inside=max_by("if_inside", "line"),
        records_if_outside=count_if(~col("if_outside")),
        records_if_inside=count_if(~col("if_inside")),
        first_filled=F.min(when(~col("value").isin("", "\r"), col("line"))),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    record_count = when(col("begins_inside"), col("records_if_inside")).otherwise(
        col("records_if_outside")
    )
    position_columns = alias_columns(
        records_before=F.sum(record_count).over(file_window) - record_count,
        header_line=first("first_filled", ignorenulls=True).over(file_window),
    )
    return (
        _propagate_quote_state(
            lines.groupBy("file", "block").agg(*block_aggs), file_window
        )
        .withColumn("begins_inside", lag("if_outside", default=False).over(file_window))
        .select("file", "block", "begins_inside", *position_columns)
    )


def _parse_records(
    records: DataFrame, columns: Sequence[str], escape: str
) -> DataFrame:
    """Parse data records into fields, failing if any file's header does not match ``columns``."""
    field_names = [f"field{index}" for index in range(len(columns))]
    fields = from_csv(
        "record",
        ", ".join(f"{field} STRING" for field in field_names),
        {"escape": escape},
    )
    # Spark appends the column index to unnamed or duplicate column names.
    header_checks = (
        nvl(fields[field], lit("_c")).isin(name, name.removesuffix(str(index)))
        for index, (name, field) in enumerate(zip(columns, field_names))
    )
    header_error = raise_error(
        concat(lit("CSV header does not conform to the others: "), "file")
    )
    is_data = (
        when(~col("is_header"), True)
        .when(all_of(header_checks), False)
        .otherwise(header_error)
    )
    return records.filter(is_data).select(fields.alias("fields")).select("fields.*")


def _archive_previous_output(folder: Folder) -> None:
    archive = f"{SUPERSEDED_DIR}/{generate_unique_name()}"
    for name in sorted(folder.names()):
        if name == "_SUCCESS" or _is_output_file(name):
            folder.move(name, f"{archive}/{name}")


def _is_output_file(name: str) -> bool:
    return name.startswith("part-") and name.endswith(".csv")
