"""Helpers for building, aliasing and combining column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    lit,
    sequence,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce to a Column. Names are backtick-quoted because file headers may contain dots."""
    if isinstance(column, Column):
        return column
    return col("`" + column.replace("`", "``") + "`")


def alias_columns(**columns: object) -> list[Column]:
    """Alias each column or literal to its keyword, for ``select``, ``agg`` and ``struct``."""
    return [lit(column).alias(name) for name, column in columns.items()]


def typed_literal(value: list | dict, sql_type: str) -> Column:
    """Encode nested lists and dicts as a single typed literal, regardless of their size."""
    return from_json(lit(json.dumps(value)), sql_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def map_lookup(
    key: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Build a CASE WHEN expression that maps ``key`` to a column or literal in ``mapping``."""
    expr = None
    for case, value in mapping.items():
        expr = (
            when(key == case, value) if expr is None else expr.when(key == case, value)
        )
    return lit(default) if expr is None else expr.otherwise(default)


def explode_range(end: Column | int) -> Column:
    """Emit one row per integer from 0 to ``end`` inclusive. ``end`` must be non-negative."""
    return explode(sequence(lit(0), lit(end)))


def explode_variants(*variants: Mapping[str, object]) -> Column:
    """Emit one row per variant, with the variant's values as additional columns."""
    return inline(array(*(struct(*alias_columns(**variant)) for variant in variants)))
