"""Near-duplicate embedding detection: cross-polytope LSH candidates, verified by exact cosine.

Identical vectors are collapsed into one point. Only points in buckets with a collision are sent
for comparison, and large buckets are split into tiles processed by separate tasks. Each tile emits
one neighbour count and one edge per point, never the full list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from billsentry.functions.columns import alias_columns
from billsentry.llm.components import find_roots, with_component_ids
from billsentry.llm.cross_polytope import CrossPolytopeHash, probes_primary_bucket
from billsentry.llm.workers import Batches, Columns, columns_of, map_batches, map_groups
from billsentry.operators.skew import salted_join_summary
from billsentry.storage.scratch import materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class CosineSettings:
    """Cosine similarity threshold and LSH search parameters."""

    min_cosine: float = 0.95
    # Probability of finding a pair at exactly min_cosine. Recall is higher for closer pairs.
    recall: float = 0.999
    # Approximate number of points on each side of a tile, the block a task compares at a time.
    tile_points: int = 256


def group_similar_embeddings(
    embeddings: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Cluster by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found at or above ``min_cosine``, in double precision.
    ``component_id`` is the minimum ID in the connected component, and rows with that ID are kept.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Duplicate rows match each other. A null ID is kept
    only if every ID in its component is null. Empty input produces empty output.
    """
    if not (0 < settings.min_cosine <= 1 and 0 < settings.recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    vector = col("embedding")
    digest = (
        xxhash64(lit(name), vector, _is_valid_vector(vector)).alias(name)
        for name in _DIGEST_COLUMNS
    )
    rows = embeddings.select("vec_id", "embedding", *digest)
    points = materialize(
        rows.groupBy(*_DIGEST_COLUMNS, "embedding")
        .agg(*alias_columns(row_count=count("*"), first_id=F.min("vec_id")))
        .filter(_is_valid_vector(vector))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = materialize(
        _find_similar_pairs(points.select("node", "row_count", "embedding"), settings)
    )
    neighbour_counts = edges.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    with_counts = (
        points.join(neighbour_counts, "node", "left")
        .withColumn("n_links", zeroifnull("neighbours") + col("row_count") - 1)
        .drop("embedding", "neighbours")
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    components = with_component_ids(with_counts, edges)
    return salted_join_summary(
        rows.drop("embedding"), components, _DIGEST_COLUMNS, "left"
    ).select(
        "vec_id",
        *alias_columns(
            n_links=zeroifnull("n_links"),
            component_id=component_id,
            kept=component_id.eqNullSafe(col("vec_id")),
        ),
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check for a finite, nonzero vector. Spark orders NaN above infinity, so ``<`` rejects both."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _find_similar_pairs(points: DataFrame, settings: CosineSettings) -> DataFrame:
    """Return edges from ``node`` to ``other``, each with a partial ``neighbours`` count."""
    num_points, dimensions = points.agg(
        count("*"), mode(size("embedding"), True)
    ).first()
    hashing = CrossPolytopeHash.planned(
        num_points or 1, dimensions or 1, settings.min_cosine, settings.recall
    )
    schema = f"{points.schema.toDDL()}, buckets array<long>"
    hashed = materialize(
        map_batches(points, partial(_hash_embeddings, hashing), schema)
    )
    entries = hashed.select("node", posexplode("buckets").alias("slot", "bucket"))
    is_primary = col("slot") % hashing.probes == 0
    collisions = (
        entries.groupBy("bucket")
        .agg(*alias_columns(row_count=count("*"), hosts=count_if(is_primary)))
        .filter((col("hosts") > 0) & (col("row_count") > 1))
        .withColumn("columns", ceil(col("row_count") / settings.tile_points))
        .withColumn("rows", ceil(col("hosts") / settings.tile_points))
    )
    tiled = _assign_tiles(
        salted_join_summary(entries, collisions, ["bucket"]).join(hashed, "node"),
        is_primary,
    )
    verify = partial(_verify_candidates, hashing, settings.min_cosine)
    return map_groups(tiled, "tile", verify, "node long, other long, neighbours long")


def _assign_tiles(entries: DataFrame, is_primary: Column) -> DataFrame:
    """Replicate each point across its bucket's tile grid.

    A point queries one column of tiles (``visits``). In its primary bucket, it is also indexed in
    one row of tiles (``hosts``).
    """
    tile_row = pmod(xxhash64("node", lit("row")), "rows")
    tile_column = pmod(xxhash64("node", lit("column")), "columns")
    width = col("columns")
    last_cell = col("rows") * col("columns") - 1
    query_cells = sequence(tile_column, last_cell, width)
    index_cells = sequence(tile_row * width, tile_row * width + width - 1)
    cell = explode(
        when(is_primary, array_union(query_cells, index_cells)).otherwise(query_cells)
    )
    assignment = alias_columns(
        tile=xxhash64("bucket", "cell", size("embedding")),
        hosts=is_primary & (floor(col("cell") / width) == tile_row),
        visits=col("cell") % width == tile_column,
    )
    return entries.withColumn("cell", cell).select(
        *assignment, "slot", "node", "row_count", "embedding", "buckets"
    )


def _hash_embeddings(hashing: CrossPolytopeHash, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        values, offsets = _unit_vectors(batch["embedding"])
        buckets = np.empty((batch.num_rows, hashing.tables, hashing.probes), np.int64)
        for length in np.unique(np.diff(offsets)):
            rows = np.flatnonzero(np.diff(offsets) == length)
            buckets[rows] = hashing.buckets(
                values[offsets[rows, None] + np.arange(length)]
            )
        bucket_offsets = np.arange(batch.num_rows + 1) * buckets[0].size
        yield columns_of(batch) | {
            "buckets": pa.ListArray.from_arrays(bucket_offsets, buckets.ravel())
        }


def _verify_candidates(
    hashing: CrossPolytopeHash,
    min_cosine: float,
    batch: pa.RecordBatch,
    tiles: list[slice],
) -> Iterator[Columns]:
    values, offsets = _unit_vectors(batch["embedding"])
    buckets = (
        batch["buckets"]
        .flatten()
        .to_numpy()
        .reshape(-1, hashing.tables, hashing.probes)
    )
    node, row_counts, slot, is_indexed, is_query = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "row_count", "slot", "hosts", "visits")
    )
    neighbour_counts = np.zeros(len(node), np.int64)
    root_index = np.arange(len(node))
    for tile in tiles:
        vectors = values[offsets[tile.start] : offsets[tile.stop]].reshape(
            tile.stop - tile.start, -1
        )
        indexed = np.flatnonzero(is_indexed[tile])
        query = np.flatnonzero(is_query[tile])
        indexed_matches, query_matches = np.nonzero(
            vectors[indexed] @ vectors[query].T >= min_cosine
        )
        pairs = tile.start + np.array([indexed[indexed_matches], query[query_matches]])
        pairs = _deduplicate_pairs(
            pairs, node, buckets, slot[tile.start] // hashing.probes
        )
        if pairs.size:
            np.add.at(neighbour_counts, pairs.ravel(), row_counts[pairs[::-1].ravel()])
            rows, roots = find_roots(*pairs)
            root_index[rows] = roots
    matched = np.flatnonzero(neighbour_counts)
    yield {
        "node": node[matched],
        "other": node[root_index[matched]],
        "neighbours": neighbour_counts[matched],
    }


def _deduplicate_pairs(
    pairs: np.ndarray, node: np.ndarray, buckets: np.ndarray, table: int
) -> np.ndarray:
    """Filter this tile's (indexed, query) pairs so each is counted once across all tiles.

    A pair is assigned to the first table in which it collides. If both points probe each other's
    primary bucket there, it is assigned to the tile in which the smaller node is indexed.
    """
    indexed, query = pairs
    is_mutual = probes_primary_bucket(buckets[indexed, table], buckets[query, table])
    pairs = pairs[:, ~is_mutual | (node[indexed] < node[query])]
    for earlier_table in range(table):
        if not pairs.size:
            break
        left, right = buckets[pairs, earlier_table]
        pairs = pairs[
            :, ~probes_primary_bucket(left, right) & ~probes_primary_bucket(right, left)
        ]
    return pairs


def _unit_vectors(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize vectors without overflow, returning their flattened values and offsets."""
    values = column.flatten().to_numpy().astype(float)
    lengths = column.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths),
        offsets,
    )
