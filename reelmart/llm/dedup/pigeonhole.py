"""An exact Hamming self-join using the generalized pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions and give partition i a radius r_i >= -1, with the radii summing
to d - m + 1. Two fingerprints within distance d then differ by at most r_i bits in some partition
i. Each fingerprint is indexed under all its partitions and chooses its own radii, so it can skip
(radius -1) a partition whose value is frequent and search more widely in a selective one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from reelmart.llm.common.arrays import (
    to_numpy_columns,
    concat_ranges,
    splitmix64,
    slice_by_size,
)
from reelmart.llm.common.tasks import Columns, map_batches
from reelmart.llm.common.tiles import map_tiles
from reelmart.llm.dedup.components import find_local_components
from reelmart.sources.scratch import materialize

FINGERPRINT_BITS = 64
BLOCK_ROWS = 4096
COMPARISONS_PER_BATCH = 1_000_000

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16

# A partition value gets its own count if at least one in this many fingerprints has it, which
# bounds the histogram size. The estimates only choose among radii that all give exact results.
HISTOGRAM_SIZE = 50_000


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions, with counts of its frequent values and the mean count of the rest."""

    bits: list[int]
    common_values: np.ndarray
    common_counts: np.ndarray
    background: float

    def values(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints & bit_mask(self.bits)

    def flips(self, distance: int) -> list[int]:
        """Return the XOR masks that flip exactly `distance` of this partition's bits."""
        return [bit_mask(bits) for bits in combinations(self.bits, distance)]

    def costs(
        self, fingerprints: np.ndarray, max_radius: int, max_cost: np.ndarray
    ) -> np.ndarray:
        """Estimate the probe and verification cost per fingerprint for radii -1 to `max_radius`.

        The cost stays infinite where its lower bound exceeds the fingerprint's `max_cost`.
        """
        costs = np.full((len(fingerprints), max_radius + 2), np.inf)
        costs[:, 0] = 0
        for radius in range(max_radius + 1):
            lower_bound = costs[:, radius] + PROBE_COST * math.comb(
                len(self.bits), radius
            )
            if (within_budget := lower_bound <= max_cost).any():
                values = self.values(fingerprints[within_budget])
                candidate_counts = sum(
                    self._count(values ^ mask) for mask in self.flips(radius)
                )
                costs[within_budget, radius + 1] = (
                    lower_bound[within_budget] + candidate_counts
                )
        return costs

    def _count(self, values: np.ndarray) -> np.ndarray:
        counts = np.full(len(values), self.background)
        is_common = np.isin(values, self.common_values)
        counts[is_common] = self.common_counts[
            np.searchsorted(self.common_values, values[is_common])
        ]
        return counts


def find_hamming_links(
    nodes: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (`left`, `right`) links with the same components as all pairs within `max_distance`.

    `nodes` is a materialized table of distinct fingerprints in the column `node`. Every candidate
    pair is verified, but tasks return a spanning forest of their matches instead of all pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS - 1}")
    nodes = nodes.select("node")
    parts = _build_bit_partitions(
        nodes, group_correlated_bits(_compute_bit_cooccurrence(nodes), max_distance + 1)
    )
    schema = "bucket long, node long, resident boolean, visitor boolean"
    probes = map_batches(nodes, partial(_generate_probes, parts, max_distance), schema)
    entries = materialize(probes, "probes")
    return map_tiles(
        entries, partial(_verify, max_distance), "left long, right long", block_rows
    )


def bit_mask(bits: list[int] | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def group_correlated_bits(cooccurrence: np.ndarray, parts: int) -> list[list[int]]:
    """Partition the bits evenly, given the fraction of rows in which each pair of bits is set.

    Each partition starts from the most predictable unassigned bit and greedily adds the most
    correlated ones. This concentrates the skew in a few partitions, which a fingerprint can skip.
    """
    means = np.diag(cooccurrence)
    std_products = np.sqrt(np.outer(means * (1 - means), means * (1 - means)))
    covariance = np.abs(cooccurrence - np.outer(means, means))
    correlation = np.divide(
        covariance,
        std_products,
        out=np.zeros_like(std_products),
        where=std_products > 0,
    )
    skew = np.abs(2 * means - 1)
    affinity = correlation + np.outer(skew, skew)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining in range(parts, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining):
            group.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_radii(costs: list[np.ndarray], max_distance: int) -> np.ndarray:
    """Find each row's minimum-cost radii with full recall, by dynamic programming over partitions.

    Costs are indexed as `costs[part][row, radius + 1]`. Each partition uses radius + 1 units, and
    the units must sum to `max_distance + 1`.
    """
    units = max_distance + 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, total::-1] + cost[:, : total + 1] for total in range(units + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(len(min_costs), units)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[np.arange(len(remaining)), remaining])
        remaining = remaining - allocated[-1]
    return np.column_stack([remaining, *reversed(allocated)]) - 1


def choose_radii(
    parts: list[BitPartition], fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return each fingerprint's search radius in each of the `max_distance + 1` partitions."""
    # Radius 0 in every partition is always valid, so costlier options need no estimate.
    max_cost = sum(part.costs(fingerprints, 0, np.inf)[:, 1] for part in parts)
    costs = [part.costs(fingerprints, max_distance, max_cost) for part in parts]
    return allocate_radii(costs, max_distance)


def _compute_bit_cooccurrence(nodes: DataFrame) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pair_counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                batch["node"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
            ).astype(float)
            pair_counts += bits.T @ bits
        yield np.flatnonzero(pair_counts), pair_counts[pair_counts > 0]

    cells = map_batches(nodes, count_bit_pairs, "cell int, together double").groupBy(
        "cell"
    )
    totals = cells.agg(F.sum("together").alias("together")).toArrow()
    cooccurrence = np.bincount(
        *to_numpy_columns(totals, "cell", "together"),
        minlength=FINGERPRINT_BITS * FINGERPRINT_BITS,
    )
    return cooccurrence.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(
        nodes.count(), 1
    )


def _build_bit_partitions(
    nodes: DataFrame, bit_groups: list[list[int]]
) -> list[BitPartition]:
    row_count = nodes.count()
    values = array(*(col("node").bitwiseAND(bit_mask(bits)) for bits in bit_groups))
    grouped_values = nodes.select(posexplode(values).alias("part", "value")).groupBy(
        "part", "value"
    )
    histogram = grouped_values.count().where(
        col("count") >= max(PROBE_COST, row_count / HISTOGRAM_SIZE)
    )
    part_ids, common_values, counts = to_numpy_columns(
        histogram.toArrow().sort_by("value"), "part", "value", "count"
    )
    parts = []
    for part_id, bits in enumerate(bit_groups):
        in_part = part_ids == part_id
        background = (row_count - counts[in_part].sum()) / 2.0 ** len(bits)
        parts.append(
            BitPartition(bits, common_values[in_part], counts[in_part], background)
        )
    return parts


def _generate_probes(
    parts: list[BitPartition], max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for part_id, radii in enumerate(choose_radii(parts, nodes, max_distance).T):
            values = parts[part_id].values(nodes)
            yield _hash_to_buckets(values, part_id), nodes, np.ones(
                len(nodes), bool
            ), radii >= 0
            for distance in range(1, radii.max() + 1):
                in_radius = radii >= distance
                is_probe = np.ones(in_radius.sum(), bool)
                for mask in parts[part_id].flips(distance):
                    yield _hash_to_buckets(values[in_radius] ^ mask, part_id), nodes[
                        in_radius
                    ], ~is_probe, is_probe


def _hash_to_buckets(values: np.ndarray, part_id: int) -> np.ndarray:
    return splitmix64(values, part_id).view(np.int64)


def _verify(
    max_distance: int, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Columns]:
    nodes, is_build, is_probe = to_numpy_columns(batch, "node", "resident", "visitor")
    tile_starts = np.repeat(tiles[:-1], np.diff(tiles))
    candidate_counts = (
        np.repeat(np.add.reduceat(is_build, tiles[:-1]), np.diff(tiles)) * is_probe
    )
    for rows in slice_by_size(candidate_counts, COMPARISONS_PER_BATCH):
        left = np.repeat(nodes[rows], candidate_counts[rows])
        right = nodes[concat_ranges(tile_starts[rows], candidate_counts[rows])]
        distances = np.bitwise_count((left ^ right).view(np.uint64))
        is_match = (distances > 0) & (distances <= max_distance)
        yield find_local_components(left[is_match], right[is_match])
