"""Split raw string rows into clean, typed rows and rejected rows. Bad values never fail a job.

A row has the status *missing* if any column is null or empty, even one that no rule uses. A
complete row is *malformed* if a date or amount used by the rules is invalid. All other rows are
*clean*. All functions also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from billsentry.functions.columns import all_of, as_column, alias_columns
from billsentry.functions.text import is_non_empty
from billsentry.sources.schemas import RecordSpec

CLEAN = "clean"
MISSING = "missing"
MALFORMED = "malformed"
VALIDATION_STATUSES = (MISSING, MALFORMED, CLEAN)


def get_clean_rows(raw: DataFrame, kind: RecordSpec) -> DataFrame:
    """Return the clean rows with all columns, casting dates and amounts to their types.

    The completeness checks are simple ANDed predicates so they can be pushed down to Parquet scans.
    To validate a subset of columns, select those columns first.
    """
    checks = [*_completeness_checks(raw, kind).values(), *_format_checks(kind).values()]
    return raw.filter(all_of(checks)).select(
        [_cast_column(name, kind).alias(name) for name in raw.columns]
    )


def get_rejected_rows(raw: DataFrame, kind: RecordSpec) -> DataFrame:
    """Return the rejected rows with their ``raw`` values, ``bad_columns`` and ``reason``."""
    return filter_rejected(validate_raw_rows(raw, kind, columns=[]))


def validation_status(raw: DataFrame, kind: RecordSpec) -> Column:
    """Return a column that assigns one of ``VALIDATION_STATUSES`` to each raw row."""
    return _status_column(all_of(_completeness_checks(raw, kind).values()), kind)


def validate_raw_rows(
    raw: DataFrame, kind: RecordSpec, columns: Sequence[str]
) -> DataFrame:
    """Return clean and rejected rows in one DataFrame so both can be written in a single pass.

    Split the result with ``filter_accepted`` and ``filter_rejected``. ``columns`` lists the
    columns to keep for clean rows.
    """
    completeness_checks = _completeness_checks(raw, kind)
    is_complete = all_of(completeness_checks.values())
    bad_columns = when(
        is_complete, _failed_column_names(_format_checks(kind))
    ).otherwise(_failed_column_names(completeness_checks))
    # Nest the raw columns in their own struct to avoid name collisions.
    rejection_details = alias_columns(
        raw=struct(*map(as_column, raw.columns)), bad_columns=bad_columns
    )
    return validate_rows(raw, kind, is_complete, columns, rejection_details)


def validate_rows(
    df: DataFrame,
    kind: RecordSpec,
    is_complete: Column,
    columns: Sequence[str],
    rejection_details: Sequence[Column | str],
) -> DataFrame:
    """Validate rows like ``validate_raw_rows``, using a caller-provided completeness check.

    Clean rows contain their typed ``columns``; rejected rows contain ``rejection_details`` in the
    ``rejected`` struct. Every row has its validation status in ``verdict``.
    """
    is_clean = col("_verdict") == CLEAN
    return df.withColumn("_verdict", _status_column(is_complete, kind)).select(
        *(when(is_clean, _cast_column(name, kind)).alias(name) for name in columns),
        when(~is_clean, struct(*rejection_details)).alias("rejected"),
        col("_verdict").alias("verdict"),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the clean rows of a validated DataFrame."""
    return validated.filter(col("verdict") == CLEAN).drop("rejected", "verdict")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows of a validated DataFrame, with their status as ``reason``."""
    status = col("verdict")
    return validated.filter(status != CLEAN).select(
        "rejected.*", status.alias("reason")
    )


def _status_column(is_complete: Column, kind: RecordSpec) -> Column:
    is_valid = all_of(_format_checks(kind).values())
    return when(~is_complete, MISSING).when(is_valid, CLEAN).otherwise(MALFORMED)


@lru_cache
def _cast_column(name: str, kind: RecordSpec) -> Column:
    """Cast a column to its target type, assuming the row has passed validation."""
    if name in kind.checked:
        return kind.checked[name].cast(name)
    if name in kind.lenient:
        return kind.lenient[name].parse(name)
    return as_column(name)


def _completeness_checks(raw: DataFrame, kind: RecordSpec) -> dict[str, Column]:
    missing_columns = [name for name in kind.needed if name not in raw.columns]
    if missing_columns:
        raise ValueError(
            f"{kind.table} lacks the columns {missing_columns}; it has {raw.columns}"
        )
    return {name: _completeness_check(name, dtype) for name, dtype in raw.dtypes}


@lru_cache
def _completeness_check(name: str, dtype: str) -> Column:
    return is_non_empty(name) if dtype == "string" else as_column(name).isNotNull()


@lru_cache
def _format_checks(kind: RecordSpec) -> dict[str, Column]:
    return {
        name: text_format.accepts(name) for name, text_format in kind.checked.items()
    }


def _failed_column_names(checks: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the columns that fail their check."""
    return concat_ws(",", *(when(~checks[name], name) for name in sorted(checks)))
