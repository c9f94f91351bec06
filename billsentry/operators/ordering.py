"""Row numbering and lag over a total order, without sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from billsentry.functions.columns import ColumnOrName, typed_literal, alias_columns
from billsentry.operators.skew import (
    ROWS_PER_TASK_KEY,
    find_hot_keys,
    salted_join_summary,
)
from billsentry.session import default_settings
from billsentry.storage.scratch import cached, materialize

ROWS_PER_BLOCK = 10_000

# A row's source partition id, available as a key for ``in_ranges``.
ORIGIN_COLUMN = "_origin"

# monotonically_increasing_id() is the partition id followed by this many bits of row number.
_ROW_BITS = 33


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_column: str, start: int = 0
) -> DataFrame:
    """Prepend a global row number as ``output_column``, counting from ``start`` in sort order.

    Tied rows get consecutive numbers. The source partition id breaks ties, so even a very large
    group of duplicates is spread across many tasks.
    """
    with in_ranges(rows, [*order_by, ORIGIN_COLUMN]) as partitioned:
        return with_row_number_no_shuffle(partitioned, order_by, output_column, start)


def find_large_groups(rows: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Run ``find_hot_keys`` with a threshold of one block, unless the session sets its own."""
    with default_settings(rows.sparkSession, {ROWS_PER_TASK_KEY: str(ROWS_PER_BLOCK)}):
        # Materialize the result so that each use costs only one small scan.
        return materialize(find_hot_keys(rows, group_by))


def with_group_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    start: int = 0,
    *,
    large: str | None = None,
) -> DataFrame:
    """Like ``with_global_row_number``, but each group counts from ``start``.

    Null keys also form a group. Unlike a window's ``row_number``, this distributes a large group
    across tasks. ``large`` optionally names a column that is true for all rows of large groups and
    false for the others, which then need only one shuffle.
    """

    def number_with_window(df: DataFrame) -> DataFrame:
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*group_by).orderBy(*order_by))
            .cast("bigint")
        )
        return df.select((row_number - 1 + start).alias(output_column), *rows.columns)

    def number_distributed(df: DataFrame) -> DataFrame:
        # Wrapping the keys in a struct makes the join null-safe.
        numbered = with_global_row_number(
            df, [*group_by, *order_by], "_overall"
        ).withColumn("_group", struct(*group_by))
        aggregates = alias_columns(row_count=count("*"), _first=F.min("_overall"))
        offsets = numbered.groupBy("_group").agg(*aggregates)
        row_number = zeroifnull(col("_overall") - col("_first")) + start
        with_offsets = salted_join_summary(
            numbered, offsets.filter(col("row_count") > 1), ["_group"], "left"
        )
        return with_offsets.select(row_number.alias(output_column), *rows.columns)

    return _apply_by_group_size(rows, large, number_with_window, number_distributed)


@contextmanager
def in_ranges(rows: DataFrame, keys: Sequence[ColumnOrName]) -> Iterator[DataFrame]:
    """Yield the rows range-partitioned by ``keys``, caching the input for the ``with`` block."""
    # Range partitioning reads its input twice, first to sample the partition bounds.
    with cached(rows.withColumn(ORIGIN_COLUMN, spark_partition_id())) as unsorted:
        yield unsorted.repartitionByRange(*keys).drop(ORIGIN_COLUMN)


def with_row_number_no_shuffle(
    rows: DataFrame, order_by: Sequence[str], output_column: str, start: int = 0
) -> DataFrame:
    """Like ``with_global_row_number``, without a shuffle, for input already range-partitioned.

    The partitions must follow ``order_by``. Rows are sorted and materialized once, so their
    positions stay stable. Each partition's numbers are then offset by the sizes of the preceding
    partitions; only one count per partition is collected.
    """
    sorted_rows = rows.sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_rows.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=start
    )
    row_number = typed_literal(list(offsets), "array<bigint>")[partition_id] + col(
        "_place"
    ) % (1 << _ROW_BITS)
    # limit(0) tells the optimizer that the result is empty, so it plans no scans or shuffles.
    return (indexed if sizes else indexed.limit(0)).select(
        row_number.alias(output_column), *rows.columns
    )


def with_predecessor(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
    *,
    backwards: bool = False,
    large: str | None = None,
) -> DataFrame:
    """Add ``predecessor``: the previous row in the group as a struct, or null for the first row.

    Rows are numbered and split into equal-sized blocks. Each block gets a copy of the previous
    block's last row, so a window partition never holds more than one block, whatever the group size.

    Args:
        backwards: Traverse the order in reverse, without a descending sort.
        large: A column that is true for all rows of the groups from ``find_large_groups`` and false
            otherwise. Small groups need no numbering or blocks, and chained calls reuse one shuffle
            and sort for them.
    """
    offset = -1 if backwards else 1

    def lag_row(window: WindowSpec) -> Column:
        # Building the struct before the window would double the data shuffled and sorted.
        fields = (lag(name, offset).over(window).alias(name) for name in rows.columns)
        return when(lag(lit(True), offset).over(window), struct(*fields))

    def lag_with_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "predecessor", lag_row(Window.partitionBy(*group_by).orderBy(*order_by))
        )

    def lag_distributed(df: DataFrame) -> DataFrame:
        current_block = floor(col("_number") / rows_per_block)
        successor_block = floor((col("_number") + offset) / rows_per_block)
        block_window = Window.partitionBy("_block", *group_by).orderBy("_number")
        return (
            with_global_row_number(df, [*group_by, *order_by], "_number")
            .withColumn("_block", explode(sequence(current_block, successor_block)))
            .withColumn("predecessor", lag_row(block_window))
            .filter(col("_block") == current_block)
            .drop("_number", "_block")
        )

    return _apply_by_group_size(rows, large, lag_with_window, lag_distributed)


def _apply_by_group_size(
    rows: DataFrame,
    large: str | None,
    window_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``window_fn`` to groups known to fit in one task and ``distributed_fn`` to the rest."""
    if large is None:
        return distributed_fn(rows)
    # Making the flag a literal lets a later call's filter prune the other branch of the union.
    small_result = window_fn(rows.filter(~col(large))).withColumn(large, lit(False))
    return small_result.union(
        distributed_fn(rows.filter(col(large))).withColumn(large, lit(True))
    )
