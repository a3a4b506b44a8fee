"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantized to the level 1 + floor(log2 c) and stored in unary: the key is inserted once
for every level up to its own. A lookup probes successive levels until one is absent, so a level is
never underestimated and rarely overestimated. All bits of one insertion lie in the same 64-bit
cell, which makes a probe a single memory access.
"""

import numpy as np

from reelmart.llm.common.arrays import splitmix64

# Together these give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
BITS_PER_PROBE = 5

MAX_LEVEL = 63

# The representative count for each level: the geometric mean of its minimum and maximum counts.
_LEVEL_MIN_COUNTS = 2.0 ** np.arange(MAX_LEVEL)
LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(_LEVEL_MIN_COUNTS * (2 * _LEVEL_MIN_COUNTS - 1))]
)


def quantize(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and return its cells."""
    levels = quantize(counts)
    cells = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_compute_probe_address(keys, level, len(cells)))
    return cells


def read_levels(
    cells: np.ndarray, keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. `offsets` and `sizes` locate each key's filter."""
    levels = np.zeros(len(keys), np.uint8)
    present = np.flatnonzero(sizes)
    for level in range(1, MAX_LEVEL + 1):
        if not len(present):
            break
        cell_idx, masks = _compute_probe_address(keys[present], level, sizes[present])
        present = present[cells[offsets[present] + cell_idx] & masks == masks]
        levels[present] = level
    return levels


def _compute_probe_address(
    keys: np.ndarray, level: int, size: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(keys, level)
    masks = np.zeros_like(hashes)
    for hash_idx in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * hash_idx & 63)
    return (hashes >> 32).view(np.int64) * size >> 32, masks
