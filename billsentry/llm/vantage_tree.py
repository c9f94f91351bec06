"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming radius.

Each node routes points farther than ``cut`` from its vantage point to the outer branch, and points
within ``cut + radius`` to the inner branch. By the triangle inequality, two close points differ by
at most ``radius`` in their distance to the vantage point. Every close pair therefore shares at
least one branch, so no cross-branch comparisons are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from billsentry.llm.components import Edges

_LEAF_POINTS = 256
_VANTAGE_TRIES = 8

# A split must leave at most this fraction of the comparisons to justify the branch overlap.
_MAX_SPLIT_RATIO = 0.95


class InnerNode(NamedTuple):
    """An internal tree node. Each child is either another node or a leaf ID."""

    vantage: int
    cut: int
    inner: InnerNode | int
    outer: InnerNode | int


def hamming_distance(points: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit fingerprints."""
    return np.bitwise_count((points ^ others).view(np.uint64))


def build_tree(
    points: np.ndarray, radius: int, max_leaf_size: float
) -> InnerNode | int:
    """Build a tree, splitting until leaves fit ``max_leaf_size`` or no useful split is found."""
    rng, leaf_ids = np.random.default_rng(0), count()

    def build_subtree(points: np.ndarray) -> InnerNode | int:
        split = (
            _choose_split(points, radius, rng) if len(points) > max_leaf_size else None
        )
        if split is None:
            return next(leaf_ids)
        return InnerNode(
            *split, *map(build_subtree, _split_points(points, *split, radius))
        )

    return build_subtree(points)


def route_to_leaves(
    tree: InnerNode | int, points: np.ndarray, radius: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Route points through the tree and yield ``(leaf_id, points)`` for each non-empty leaf."""
    stack = [(tree, points)]
    while stack:
        node, points = stack.pop()
        if not len(points):
            continue
        if isinstance(node, InnerNode):
            branches = _split_points(points, node.vantage, node.cut, radius)
            stack.extend(zip((node.inner, node.outer), branches))
        else:
            yield node, points


def find_close_pairs(points: np.ndarray, radius: int) -> Iterator[Edges]:
    """Yield all distinct-point pairs within ``radius`` in batches. Leaf overlap may repeat some."""
    for _, leaf in route_to_leaves(
        build_tree(points, radius, _LEAF_POINTS), points, radius
    ):
        for start in range(0, len(leaf), _LEAF_POINTS):
            tail = leaf[start:]
            matches = np.flatnonzero(
                hamming_distance(tail[:_LEAF_POINTS, None], tail) <= radius
            )
            left, right = np.divmod(matches, len(tail))
            if (is_ordered := left < right).any():
                yield tail[left[is_ordered]], tail[right[is_ordered]]


def _split_points(
    points: np.ndarray, vantage: int, cut: int, radius: int
) -> tuple[np.ndarray, ...]:
    distances = hamming_distance(points, vantage)
    return points[distances <= cut + radius], points[distances > cut]


def _choose_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> tuple[int, int] | None:
    """Return a random vantage point and the cut minimizing comparisons, or None if none helps."""
    for _ in range(_VANTAGE_TRIES):
        vantage = int(points[rng.integers(len(points))])
        histogram = np.bincount(
            hamming_distance(points, vantage), minlength=65 + radius
        )
        cdf = histogram.cumsum() / len(points)
        split_ratios = cdf[radius:] ** 2 + (1 - cdf[:65]) ** 2
        if split_ratios.min() <= _MAX_SPLIT_RATIO:
            return vantage, int(split_ratios.argmin())
    return None
