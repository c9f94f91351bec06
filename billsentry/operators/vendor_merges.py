"""Resolve merged vendor ids to their surviving ids and remap rows accordingly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, max_by, struct, when

from billsentry.functions.columns import explode_variants
from billsentry.functions.text import is_non_empty
from billsentry.operators.skew import salted_join
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize


def get_latest_merges(merges: DataFrame) -> DataFrame:
    """Return the latest merge target per ``old_vendor_id``, ignoring empty ids and self-merges."""
    old_id = col("old_vendor_id")
    new_id = col("new_vendor_id")
    return (
        merges.filter(is_non_empty(old_id) & is_non_empty(new_id) & (old_id != new_id))
        .groupBy(old_id)
        .agg(max_by(new_id, struct("merged_at", "merge_id")).alias("new_vendor_id"))
    )


def resolve_surviving_ids(merges: DataFrame) -> DataFrame:
    """Return ``surviving_vendor_id`` and ``hops`` for each old or new id in the latest merges.

    A path that enters a cycle resolves to the cycle's minimum id, with null ``hops``.

    Uses pointer jumping: every id starts with a one-step path, and each iteration appends the path
    from its current endpoint. This doubles the path length, so a chain of n merges takes about
    log2(n) iterations. Each iteration is materialized to shared storage, and resolved paths are
    not rewritten.
    """
    is_resolved = col("ended")
    paths = materialize(_init_merge_paths(get_latest_merges(merges)))
    resolved_paths: list[DataFrame] = []
    while not paths.filter(~is_resolved).isEmpty():
        all_paths = reduce(DataFrame.union, resolved_paths, paths)
        resolved_paths.append(paths.filter(is_resolved))
        paths = materialize(_extend_merge_paths(paths.filter(~is_resolved), all_paths))
    return reduce(DataFrame.union, resolved_paths, paths).select(
        col("origin").alias(VENDOR),
        col("reached").alias("surviving_vendor_id"),
        col("hops").cast("int"),
    )


def with_surviving_ids(
    df: DataFrame, surviving_ids: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Replace each vendor id with its ``surviving_vendor_id``, leaving unmapped ids unchanged."""
    surviving_id = col("surviving_vendor_id")
    id_mapping = surviving_ids.filter(col(VENDOR) != surviving_id).select(
        VENDOR, surviving_id
    )
    return (
        salted_join(df, id_mapping, [VENDOR], "left", hot)
        .withColumn(VENDOR, coalesce(surviving_id, VENDOR))
        .select(df.columns)
    )


def _init_merge_paths(latest_merges: DataFrame) -> DataFrame:
    """Create a one-hop path for each merged id and a resolved zero-hop path for each other id."""
    old_id = col("old_vendor_id")
    new_id = col("new_vendor_id")
    endpoints = explode_variants(
        {"origin": old_id, "successor": new_id}, {"origin": new_id, "successor": None}
    )
    is_terminal = col("successor").isNull()
    return (
        latest_merges.select(endpoints)
        .groupBy("origin")
        .agg(F.max("successor").alias("successor"))
        .select(
            "origin",
            coalesce("successor", "origin").alias("reached"),
            when(is_terminal, 0).otherwise(1).cast("bigint").alias("hops"),
            col("origin").alias("lowest"),
            is_terminal.alias("ended"),
        )
    )


def _extend_merge_paths(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its endpoint.

    ``lowest`` is the minimum id visited on a path. If both segments share it, the combined path
    visits that id twice, so it contains a full cycle and that id is the cycle's minimum.
    """
    path_state = struct("reached", "hops", "lowest", "ended")
    next_segments = all_paths.select(
        col("origin").alias("reached"), path_state.alias("ahead")
    )
    has_cycle = col("lowest") == col("ahead.lowest")
    return salted_join(paths, next_segments, ["reached"]).select(
        "origin",
        when(has_cycle, col("lowest")).otherwise(col("ahead.reached")).alias("reached"),
        when(~has_cycle, col("hops") + col("ahead.hops")).alias("hops"),
        least("lowest", "ahead.lowest").alias("lowest"),
        (has_cycle | col("ahead.ended")).alias("ended"),
    )
