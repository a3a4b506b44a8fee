"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each hash applies a pseudo-random rotation to a vector and returns the nearest signed axis. A
table's key concatenates several hashes. A vector is indexed under its own key and also probes the
next most likely keys.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np

from reelmart.llm.common.arrays import splitmix64

PROBES = 3
ROUNDS_PER_ROTATION = 3

# In fewer dimensions, sign flips and Hadamard transforms give too few distinct rotations.
MIN_WIDTH = 32

# Keys are sized so that each bucket holds about this many unrelated vectors.
BUCKET_ROWS = 128

CALIBRATION_PAIRS = 2000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthogonal Walsh-Hadamard transform to each column in O(n log n) additions."""
    width, num_columns = columns.shape
    columns = np.ascontiguousarray(columns / math.sqrt(width))
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_columns << level)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return columns


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes vectors of `dimensions` components to `tables` independent keys of `key_bits` bits."""

    dimensions: int
    key_bits: int
    tables: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_vectors: int, dimensions: int, threshold: float, recall: float
    ) -> Self:
        """Size the keys for `num_vectors` and use enough tables to reach `recall` at `threshold`.

        The per-table collision probability is estimated from random pairs whose cosine similarity
        is exactly `threshold`. More similar pairs collide more often.
        """
        single_table = cls(
            max(dimensions, 2),
            max(math.ceil(math.log2(num_vectors / BUCKET_ROWS)), 4),
            1,
        )
        pairs = np.random.default_rng(0).normal(
            size=(CALIBRATION_PAIRS, single_table.dimensions, 2)
        )
        anchors, orthogonal = np.linalg.qr(pairs).Q.transpose(2, 0, 1)
        neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        anchor_keys = single_table.keys(anchors)[:, 0]
        neighbor_keys = single_table.keys(neighbors)[:, 0]
        collisions = np.count_nonzero(
            visits(anchor_keys, neighbor_keys) | visits(neighbor_keys, anchor_keys)
        )
        miss_rate = 1 - max(collisions, 1) / (CALIBRATION_PAIRS + 10)
        return replace(
            single_table, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    @property
    def width(self) -> int:
        return max(MIN_WIDTH, 1 << (self.dimensions - 1).bit_length())

    @cached_property
    def _axes(self) -> list[int]:
        """The number of axes used by each hash in a key. The last hash may use only a subset."""
        full_hashes, remaining_bits = divmod(self.key_bits, self.width.bit_length())
        return [self.width] * full_hashes + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). Probe 0 is the vector's own bucket."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._table_keys(columns, table) for table in range(self.tables)], axis=1
        )

    def _table_keys(self, columns: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        num_vectors = columns.shape[1]
        keys = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1))
        for num_axes in self._axes:
            rotated = columns
            for signs in rng.choice(
                np.float32([-1, 1]), (ROUNDS_PER_ROTATION, self.width, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            vertices, vertex_costs = _select_lowest_costs(
                (projections.max(axis=1, keepdims=True) - projections) ** 2
            )
            candidate_keys = (
                keys[:, :, None] * 2 * num_axes + vertices[:, None]
            ).reshape(num_vectors, -1)
            best_indices, costs = _select_lowest_costs(
                (costs[:, :, None] + vertex_costs[:, None]).reshape(num_vectors, -1)
            )
            keys = np.take_along_axis(candidate_keys, best_indices, axis=1)
        return splitmix64(keys, table).view(np.int64)


def visits(probe_keys: np.ndarray, indexed_keys: np.ndarray) -> np.ndarray:
    """Return whether the first vector of each pair probes the second's own bucket in one table."""
    return (probe_keys == indexed_keys[:, :1]).any(axis=1)


def _select_lowest_costs(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(costs, axis=1)[:, :PROBES]
    return indices, np.take_along_axis(costs, indices, axis=1)
