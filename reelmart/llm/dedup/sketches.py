"""Sign random projection sketches, used to rule out distant pairs without the full vectors.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit
with probability equal to their angle divided by pi (Charikar, 2002).
"""

import math
from functools import cache
from itertools import accumulate

import numpy as np

SKETCH_BITS = 256
SKETCH_WORDS = SKETCH_BITS // 64


def compute_sketches(vectors: np.ndarray) -> np.ndarray:
    return np.packbits(
        vectors @ _generate_hyperplanes(vectors.shape[1]) > 0, axis=1
    ).view(np.uint64)


def max_hamming_distance(cosine: float, miss_rate: float) -> int:
    """Return the sketch distance that pairs at `cosine` exceed with probability <= `miss_rate`."""
    flip_prob = math.acos(cosine) / math.pi
    bits = SKETCH_BITS
    probabilities = (
        math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
        for n in range(bits, 0, -1)
    )
    return sum(tail > miss_rate for tail in accumulate(probabilities))


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each sketch in `left` and each sketch in `right`."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, right.T, strict=True):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


@cache
def _generate_hyperplanes(dimensions: int) -> np.ndarray:
    return np.random.default_rng(0).normal(size=(dimensions, SKETCH_BITS))
