"""Connected components of a graph with 64-bit node IDs.

Each node is hashed to a *home* partition. In each iteration, a partition receives all edges
incident to its nodes, computes local components and rewires the edges: each node points to a local
leader (the first node of its component with the same home), and only leaders point to the root.
This keeps the root's degree low even in a very large component. The number of iterations is
logarithmic in the longest path, and the algorithm converges when no edge changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col, count, explode

from billsentry.functions.columns import alias_columns
from billsentry.llm.workers import Batches, Columns, map_batches, run_starts
from billsentry.operators.skew import salted_join_summary
from billsentry.session import shuffle_partitions
from billsentry.storage.scratch import materialize

EDGES_PER_TASK = 500_000

# An edge list as parallel arrays of source and destination nodes.
Edges = tuple[np.ndarray, np.ndarray]

_REWIRED_SCHEMA = """node long, other long, node_home int, other_home int, root long, seen_at int,
    changed boolean"""
_NO_PARTITION = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, given edges from ``node`` to ``other``."""
    edges = edges.filter(col("node") != col("other")).select("node", "other")
    homes = max(shuffle_partitions(edges.sparkSession), edges.count() // EDGES_PER_TASK)
    # Run the first pass before shuffling to break up high-degree nodes that would cause skew.
    rewired = map_batches(edges, partial(_rewire_batches, homes), _REWIRED_SCHEMA)
    endpoint_partitions = explode(
        array_distinct(array("node_home", "other_home"))
    ).alias("home")
    while True:
        partitioned = rewired.select(
            "node", "other", endpoint_partitions
        ).repartitionById(homes, "home")
        rewired = materialize(
            map_batches(partitioned, partial(_rewire_partition, homes), _REWIRED_SCHEMA)
        )
        if not rewired.filter("changed").count():
            return rewired.filter(col("seen_at") == col("node_home")).select(
                "node", "root"
            )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` in its component."""
    with_roots = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    min_ids = with_roots.groupBy("root").agg(
        *alias_columns(row_count=count("*"), least=F.min("first_id"))
    )
    return (
        salted_join_summary(
            with_roots, min_ids.filter(col("row_count") > 1), ["root"], "left"
        )
        .withColumn("component_id", coalesce("least", "first_id"))
        .drop("least", "first_id")
    )


def spanning_edges(edge_chunks: Iterable[Edges]) -> Edges:
    """Reduce a stream of edges to one node-to-root edge per node, preserving connectivity."""
    buffer = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    pending_count = 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        pending_count += len(chunk[0])
        if pending_count > EDGES_PER_TASK:
            buffer = [find_roots(*map(np.concatenate, zip(*buffer)))]
            pending_count = 0
    return find_roots(*map(np.concatenate, zip(*buffer)))


def find_roots(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Return the distinct nodes in hash order and the root (lowest-hash connected node) of each."""
    endpoints = np.concatenate([src, dst])
    _, first_index, inverse = np.unique(
        _splitmix64(endpoints), return_index=True, return_inverse=True
    )
    left, right = np.split(inverse, 2)
    parent = np.arange(len(first_index))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return endpoints[first_index], endpoints[first_index[parent]]


def _rewire_batches(homes: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        yield _rewire(batch, homes, _NO_PARTITION)


def _rewire_partition(homes: int, batches: Batches) -> Iterator[Columns]:
    if all_batches := list(batches):
        yield _rewire(
            pa.concat_batches(all_batches), homes, all_batches[0]["home"][0].as_py()
        )


def _rewire(edges: pa.RecordBatch, homes: int, partition_id: int) -> Columns:
    old_node = edges["node"].to_numpy()
    old_other = edges["other"].to_numpy()
    node, root = find_roots(old_node, old_other)
    node_partition = _partition_ids(node, homes)
    order = np.lexsort((node_partition, root))
    starts = run_starts(root[order], node_partition[order])
    leader = np.empty_like(node)
    leader[order] = np.repeat(node[order[starts]], np.diff(starts, append=len(node)))
    other = np.where(leader == node, root, leader)
    changed = (
        other[np.searchsorted(_splitmix64(node), _splitmix64(old_node))] != old_other
    ).any()
    columns = {
        "node": node,
        "other": other,
        "node_home": node_partition,
        "other_home": _partition_ids(other, homes),
        "root": root,
        "seen_at": np.full(len(node), partition_id),
        "changed": np.full(len(node), changed),
    }
    return {name: values[node != root] for name, values in columns.items()}


def _partition_ids(nodes: np.ndarray, homes: int) -> np.ndarray:
    return (_splitmix64(nodes) % np.uint64(homes)).astype(np.int32)


def _splitmix64(nodes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer. Hash order makes long monotonic paths unlikely."""
    bits = nodes.view(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> shift)) * np.uint64(multiplier)
    return bits ^ (bits >> 31)
