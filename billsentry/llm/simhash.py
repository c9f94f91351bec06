"""Near-duplicate document detection with SimHash.

Documents with the same fingerprint are collapsed into one point. A vantage-point tree fitted to a
sample partitions the points into overlapping shards, and each shard is searched with its own tree.
The search is exact: the sample only affects shard balance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh64_digest

from billsentry.functions.columns import alias_columns
from billsentry.llm import vantage_tree
from billsentry.llm.components import spanning_edges, with_component_ids
from billsentry.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    text_bytes,
    row_as_struct,
)
from billsentry.llm.workers import Batches, Columns, columns_of, map_batches, map_groups
from billsentry.operators.skew import salted_join_summary
from billsentry.session import shuffle_partitions
from billsentry.storage.scratch import materialize

HASH_SEED = 42

_HASH_CHUNK_SIZE = 50_000
_MIN_SAMPLED_PER_SHARD = 8


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity and sharding settings for near-duplicate detection."""

    shingle_words: int = 3
    max_distance: int = 2
    # Target maximum number of fingerprints per shard, and in the sample used to fit the tree.
    shard_points: int = 2_000_000
    sample_points: int = 200_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_CHUNK_SIZE]).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. Each connected component is identified by its smallest document id.

    Null and empty texts have fingerprint 0 and are linked as usual. Duplicate rows are preserved.
    Rows with a null id are also linked as usual; a component containing only such rows has a null
    id. Empty input returns no rows.
    """
    grouped_df = _assign_components(docs, settings).withColumnRenamed(
        "node", "fingerprint"
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row with the smallest id per connected component, preserving all columns."""
    canonical_keys_df = (
        _assign_components(docs, settings)
        .filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root", "id_rank")
        .agg(F.min("text_key").alias("text_key"))
        .select(*DOC_KEY_COLUMNS)
    )
    # Rank before the join so duplicate rows are dropped map-side instead of shuffled to one task.
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(*DOC_KEY_COLUMNS)
    )
    return (
        docs.select(row_as_struct(docs), *doc_key_columns())
        .withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .join(materialize(canonical_keys_df.distinct()), DOC_KEY_COLUMNS)
        .select("doc.*")
    )


def link_fingerprints(points_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connectivity as all close fingerprint pairs.

    Each shard emits at most one edge per point, avoiding quadratic output for dense clusters.
    """
    tree = _fit_tree(points_df, settings)
    radius = settings.max_distance
    sharded_df = map_batches(
        points_df.select("node"),
        partial(_assign_shards, tree, radius),
        "shard int, node long",
    )
    return map_groups(
        sharded_df, "shard", partial(_search_shards, radius), "node long, other long"
    )


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each document's keys, fingerprint (as ``node``) and connected component."""
    fingerprints_df = materialize(
        map_batches(
            docs.select("doc_id", *doc_key_columns(), text_bytes()),
            partial(_compute_fingerprints, settings.shingle_words),
            "doc_id long, id_rank long, text_key long, node long",
        )
    )
    points_df = materialize(
        fingerprints_df.groupBy("node").agg(
            *alias_columns(row_count=count("*"), first_id=F.min("doc_id"))
        )
    )
    edges_df = materialize(link_fingerprints(points_df, settings))
    return salted_join_summary(
        fingerprints_df, with_component_ids(points_df, edges_df), ["node"]
    )


def _fit_tree(
    points_df: DataFrame, settings: SimHashSettings
) -> vantage_tree.InnerNode | int:
    n_points = points_df.count()
    n_partitions = shuffle_partitions(points_df.sparkSession)
    n_shards = max(n_points / settings.shard_points, n_partitions / 2)
    sample_size = min(settings.sample_points, round(100 * n_shards))
    sample_df = points_df.select("node").sample(
        min(1.0, sample_size / max(n_points, 1)), seed=0
    )
    sample = sample_df.toArrow()["node"].to_numpy()
    leaf_size = max(len(sample) / n_shards, _MIN_SAMPLED_PER_SHARD)
    return vantage_tree.build_tree(sample, settings.max_distance, leaf_size)


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield columns_of(batch, without="text") | {"node": fingerprints}


def _assign_shards(
    tree: vantage_tree.InnerNode | int, radius: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        shard_ids, shard_points = zip(
            *vantage_tree.route_to_leaves(tree, batch["node"].to_numpy(), radius)
        )
        yield {
            "shard": np.repeat(shard_ids, list(map(len, shard_points))),
            "node": np.concatenate(shard_points),
        }


def _search_shards(
    radius: int, batch: pa.RecordBatch, shards: list[slice]
) -> Iterator[Columns]:
    points = batch["node"].to_numpy()
    pairs = (
        matches
        for shard in shards
        for matches in vantage_tree.find_close_pairs(points[shard], radius)
    )
    src, dst = spanning_edges(pairs)
    yield {"node": src, "other": dst}
