"""Data skew handling: keep tasks balanced even when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from billsentry.functions.columns import explode_range, alias_columns
from billsentry.session import shuffle_partitions
from billsentry.storage.scratch import materialize

# Session config key: the target number of rows per task for a single key.
ROWS_PER_TASK_KEY = "spark.billsentry.skew.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
_SAMPLED_ROWS_PER_TASK = 50

# Upper bound on tasks in any stage. If the hot keys would exceed it, each task takes more rows.
_MAX_TASKS_PER_STAGE = 1 << 20

# Approximate number of rows on each side of a self-join tile.
_TILE_SIDE = 64


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a compute-heavy stage with little data.

    Adaptive query execution coalesces partitions by byte size, which would leave such a stage with
    too little parallelism. Passing the session's shuffle partition count explicitly prevents that.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample ``df`` to find the keys too large for one task and the ``_tasks`` each needs."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / _get_rows_per_task(df))
    row_count = (count("*") / fraction).alias("row_count")
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(row_count)
    # Materialize the counts, because both sides of a join must see the same sample.
    return _filter_hot_keys(
        materialize(counts.filter(col("row_count") > _get_rows_per_task(df))), keys
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Return ``df.join(lookup, keys, how)``, salting hot keys to spread their rows across tasks.

    Only the lookup rows of hot keys are replicated, once per task. The result does not depend on
    which keys are treated as hot. If ``df`` is expensive to sample, pass as ``hot`` the result of
    ``find_hot_keys`` on the upstream table that causes the skew.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    hot = broadcast(find_hot_keys(df, keys) if hot is None else hot)
    num_salts = coalesce("_tasks", lit(1))
    # Unlike a random salt, the input partition id is stable across task retries.
    salted = df.join(hot, list(keys), "left").withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    replicated = lookup.join(hot, list(keys), "left").withColumn(
        "_salt", explode_range(num_salts - 1)
    )
    return (
        salted.drop("_tasks")
        .join(replicated.drop("_tasks"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``salted_join`` of ``df`` with its per-key summary, which must include ``row_count``.

    Hot keys are derived from the summary, which avoids scanning ``df`` for a sample.
    """
    summary = materialize(summary)
    return salted_join(
        df, summary.drop("row_count"), keys, how, _filter_hot_keys(summary, keys)
    )


def pairs_within(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return each unordered pair of rows with the same key, as the structs ``one`` and ``other``.

    ``id_column`` must be unique within a key. Rows are bucketed by its hash, and each pair of
    buckets is joined as a separate tile, so a large group's self-join is spread across many tasks.
    """
    group_sizes = df.groupBy(key).agg(
        *alias_columns(row_count=count("*"), _size=count("*"))
    )
    row_structs = df.select(key, struct(*df.columns).alias("_row"))
    with_sizes = materialize(salted_join_summary(row_structs, group_sizes, [key]))
    row = col("_row")
    num_buckets = ceil(col("_size") / _TILE_SIDE)
    bucket = pmod(xxhash64(row[id_column]), num_buckets)
    high_bucket = explode(sequence(bucket, num_buckets - 1))
    low_bucket = explode_range(bucket)
    left = with_sizes.select(
        key, *alias_columns(one=row, _low=bucket, _high=high_bucket)
    )
    right = with_sizes.select(
        key, *alias_columns(other=row, _low=low_bucket, _high=bucket)
    )
    tile_keys = [key, "_low", "_high"]
    is_ordered = col("one")[id_column] < col("other")[id_column]
    return (
        repartition_by_keys(left, *tile_keys)
        .join(repartition_by_keys(right, *tile_keys), tile_keys)
        .filter((col("_low") < col("_high")) | is_ordered)
        .select("one", "other")
    )


def _filter_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the per-task limit.

    Each fills a task, so there are fewer than ``_MAX_TASKS_PER_STAGE``: few enough to broadcast.
    """
    rows_per_task = _get_rows_per_task(counts)
    row_count = col("row_count")
    hot_counts = counts.filter(row_count > rows_per_task)
    min_rows_per_task = hot_counts.agg(F.sum(row_count) / _MAX_TASKS_PER_STAGE).scalar()
    num_tasks = ceil(row_count / greatest(min_rows_per_task, lit(rows_per_task))).cast(
        "int"
    )
    return (
        hot_counts.withColumn("_tasks", num_tasks)
        .filter(col("_tasks") > 1)
        .groupBy(*keys)
        .agg(F.max("_tasks").alias("_tasks"))
    )


def _get_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))
