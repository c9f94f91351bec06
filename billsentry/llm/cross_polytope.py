"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is pseudo-randomly rotated and hashed to the nearest vertex +/-e_i. A table's bucket ID
combines several such hashes. Multi-probing the buckets of the next-nearest vertices achieves the
same recall with far fewer tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 32
_BUCKETS_PER_VECTOR = 16
_TRIAL_PAIRS = 4000


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform to columns of power-of-two length."""
    width, num_vectors = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, num_vectors)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH. Each table combines ``polytopes`` hashes and probes ``probes`` buckets."""

    tables: int
    polytopes: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def planned(
        cls, num_vectors: int, dimensions: int, cosine: float, recall: float
    ) -> CrossPolytopeHash:
        """Choose enough polytopes to limit false positives and enough tables to reach ``recall``.

        Collision probability depends only on angle, so it is estimated on random pairs at ``cosine``.
        """
        num_vertices = 2 * _padded_width(dimensions)
        table = cls(
            1,
            max(
                2, math.ceil(math.log(_BUCKETS_PER_VECTOR * num_vectors, num_vertices))
            ),
        )
        rng = np.random.default_rng(table.seed)
        bases = np.linalg.qr(rng.normal(size=(_TRIAL_PAIRS, max(dimensions, 2), 2))).Q
        left = table.buckets(bases[:, :, 0])[:, 0]
        right = table.buckets(bases @ [cosine, math.sqrt(1 - cosine**2)])[:, 0]
        misses = np.count_nonzero(
            ~probes_primary_bucket(left, right) & ~probes_primary_bucket(right, left)
        )
        miss_rate = (misses + 1) / (_TRIAL_PAIRS + 2)
        return replace(table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit bucket IDs by vector, table and probe. Probe 0 is the primary bucket."""
        num_vectors, dimensions = vectors.shape
        padded = np.zeros((_padded_width(dimensions), num_vectors), np.float32)
        padded[:dimensions] = vectors.T
        table_rngs = (
            np.random.default_rng([self.seed, dimensions, t])
            for t in range(self.tables)
        )
        return np.stack([self._probe(padded, rng) for rng in table_rngs], axis=1)

    def _probe(self, columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the primary bucket followed by its lowest-cost single-vertex perturbations."""
        primary, *multipliers = (
            rng.integers(-(1 << 63), 1 << 63, self.polytopes + 1) | 1
        )
        deltas, costs = [], []
        for multiplier in multipliers:
            vertices, projections = _nearest_vertices(
                _random_rotate(columns, rng), self.probes
            )
            primary = primary + multiplier * vertices[:1]
            deltas.append(multiplier * (vertices[1:] - vertices[0]))
            costs.append(projections[0] - projections[1:])
        best_probes = np.argsort(np.vstack(costs), axis=0, kind="stable")[
            : self.probes - 1
        ]
        return np.vstack(
            [primary, primary + np.take_along_axis(np.vstack(deltas), best_probes, 0)]
        ).T


def probes_primary_bucket(
    query_buckets: np.ndarray, indexed_buckets: np.ndarray
) -> np.ndarray:
    """Return whether each query probes the primary bucket of its paired vector, within one table."""
    return (query_buckets == indexed_buckets[:, :1]).any(axis=1)


def _random_rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for _ in range(_ROTATION_ROUNDS):
        columns = hadamard(columns * rng.choice(np.float32([-1, 1]), (len(columns), 1)))
    return columns


def _nearest_vertices(columns: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each column's ``k`` nearest vertices and its projections onto them."""
    magnitudes = np.abs(columns.T, order="C")
    vector_indices = np.arange(columns.shape[1])
    vertices, projections = [], []
    for _ in range(k):
        axis = magnitudes.argmax(axis=1)
        vertices.append(2 * axis + (columns[axis, vector_indices] < 0))
        projections.append(magnitudes[vector_indices, axis])
        magnitudes[vector_indices, axis] = -1
    return np.array(vertices), np.array(projections)


def _padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
