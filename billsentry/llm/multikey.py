"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorised across all unsorted partitions."""

from __future__ import annotations

import numpy as np

_TOKEN_BYTES = 50


def rank_substrings(
    content: bytes, starts: np.ndarray, length: int, partition_sizes: np.ndarray
) -> np.ndarray:
    """Return the zero-based sort rank of the substring at each start offset.

    ``starts`` is divided into consecutive partitions of the given sizes, which are assumed to be
    ordered relative to each other. Equal substrings within a partition share a rank. Each step does
    a three-way split on one token of the pivot. Only the equal partition advances to the next
    token, so common prefixes are never rescanned.
    """
    width = min(_TOKEN_BYTES, length)
    token_view = np.ndarray(len(content) - width + 1, f"S{width}", content, strides=1)
    rng = np.random.default_rng(0)
    ranks = np.empty(len(starts), np.int64)
    pending = np.arange(len(starts))
    sizes = partition_sizes
    first_rank = np.cumsum(sizes) - sizes
    depth = np.zeros_like(sizes)
    while len(pending):
        is_sorted = (sizes <= 1) | (depth >= length)
        sorted_mask = np.repeat(is_sorted, sizes)
        ranks[pending[sorted_mask]] = np.repeat(first_rank[is_sorted], sizes[is_sorted])
        pending = pending[~sorted_mask]
        sizes = sizes[~is_sorted]
        first_rank = first_rank[~is_sorted]
        depth = depth[~is_sorted]

        # The last token overlaps the previous one, but those bytes are equal within the partition.
        tokens = token_view[
            starts[pending] + np.repeat(np.minimum(depth, length - width), sizes)
        ]
        pivots = np.repeat(tokens[np.cumsum(sizes) - 1 - rng.integers(sizes)], sizes)
        bucket = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (tokens >= pivots)
            + (tokens > pivots)
        )
        pending = pending[np.argsort(bucket, kind="stable")]
        less, equal, greater = (
            np.bincount(bucket, minlength=3 * len(sizes)).reshape(-1, 3).T
        )
        sizes = np.column_stack([less, equal, greater]).ravel()
        pivot_rank = first_rank + less
        first_rank = np.column_stack(
            [first_rank, pivot_rank, pivot_rank + equal]
        ).ravel()
        depth = np.column_stack([depth, depth + width, depth]).ravel()
    return ranks
