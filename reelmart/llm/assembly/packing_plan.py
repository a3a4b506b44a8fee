"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

Plan size and planning time depend on the window, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelmart.llm.assembly.nnls import solve_nnls

# The solver may stop once it matches the histogram within either tolerance: an absolute one, in
# pieces, or one relative to the histogram's mean count.
PIECE_TOLERANCE = 0.25
RELATIVE_TOLERANCE = 1e-4


class Placement(NamedTuple):
    """The positions of `count` pieces of one length, starting at rank `first_rank`.

    Positions are token offsets into the concatenation of all sequences, each padded to the full
    window. The first piece starts at `position`, and subsequent pieces start `stride` tokens apart.
    """

    length: int
    first_rank: int
    count: int
    position: int
    stride: int

    @property
    def end(self) -> int:
        """The exclusive end position of the last piece."""
        return self.position + (self.count - 1) * self.stride + self.length


def plan_packing(
    histogram: np.ndarray, depth: int, max_padding: int
) -> list[Placement]:
    """Plan placements for `histogram[n]` pieces of each length n. The last index is the window.

    Least squares determines how often each exact combination of up to `depth` lengths is used.
    Pieces left over after rounding are packed greedily. Those that would need more than
    `max_padding` padding tokens are concatenated instead, and so may cross a sequence boundary.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    placements, num_sequences, unpacked_counts = [], 0, {}

    def place_pattern(pattern: list[int], repeats: int) -> None:
        nonlocal num_sequences
        position = num_sequences * window
        for length in pattern if repeats else ():
            rank = int(histogram[length] - remaining[length])
            placements.append(Placement(length, rank, repeats, position, window))
            remaining[length] -= repeats
            position += length
        num_sequences += repeats

    place_pattern([window], int(remaining[window]))
    for pattern, repeats in _fit_patterns(remaining, depth):
        place_pattern(pattern, min(repeats, _count_max_repeats(pattern, remaining)))
    while remaining.any():
        pattern = _build_greedy_pattern(remaining)
        if window - sum(pattern) <= max_padding:
            place_pattern(pattern, _count_max_repeats(pattern, remaining))
        else:
            unpacked_counts[pattern[0]] = int(remaining[pattern[0]])
            remaining[pattern[0]] = 0

    position = num_sequences * window
    for length, count in unpacked_counts.items():
        rank = int(histogram[length]) - count
        placements.append(Placement(length, rank, count, position, length))
        position += length * count
    return placements


def generate_exact_combinations(
    total: int, depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of `depth` lengths in [0, `max_length`] summing to `total`."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min(total, max_length), -(-total // depth) - 1, -1):
        for rest in generate_exact_combinations(total - first, depth - 1, first):
            yield first, *rest


def _fit_patterns(histogram: np.ndarray, depth: int) -> list[tuple[list[int], int]]:
    window = len(histogram) - 1
    patterns = np.array(list(generate_exact_combinations(window, depth, window)))
    tolerance = max(PIECE_TOLERANCE, RELATIVE_TOLERANCE * histogram.mean())
    repeats = solve_nnls(patterns, histogram.astype(float), tolerance)
    selected = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]
    return [
        ([n for n in patterns[i].tolist() if n], round(repeats[i])) for i in selected
    ]


def _count_max_repeats(pattern: list[int], remaining: np.ndarray) -> int:
    return min(
        int(remaining[length]) // count for length, count in Counter(pattern).items()
    )


def _build_greedy_pattern(remaining: np.ndarray) -> list[int]:
    """Fill one window by repeatedly taking the longest remaining piece that fits."""
    lengths = np.flatnonzero(remaining).tolist()
    capacity = len(remaining) - 1
    pattern = []
    index = len(lengths)
    while (index := bisect_right(lengths, capacity, hi=index) - 1) >= 0:
        length = lengths[index]
        count = min(int(remaining[length]), capacity // length)
        pattern += [length] * count
        capacity -= length * count
    return pattern
