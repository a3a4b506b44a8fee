"""Shared utilities for training classifiers: bounded, class-balanced sampling and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from reelmart.operators.joins import broadcast_if_small
from reelmart.sources.scratch import materialize

_HASH_RANGE = 2**53


def sample_balanced(examples: DataFrame, label_column: str, limit: int) -> DataFrame:
    """Sample at most `limit` labeled rows, with an equal quota for each label.

    Rows are sampled by a hash of `doc_id`, so the result does not depend on the partitioning. They
    are filtered before the limit is applied, which keeps unsampled rows out of the final task.
    """
    label_counts = materialize(
        examples.groupBy(label_column).agg(count("*").alias("_size")), "labels"
    )
    label_quota = limit / max(label_counts.count(), 1)
    hash_fraction = pmod(xxhash64("doc_id"), lit(_HASH_RANGE)) / _HASH_RANGE
    sampled = examples.join(broadcast_if_small(label_counts), label_column).where(
        hash_fraction * col("_size") < label_quota
    )
    return sampled.drop("_size").orderBy(hash_fraction, *examples.columns).limit(limit)


class Adam:
    """In-place Adam optimizer whose learning rate decays linearly to zero over `steps` steps."""

    MOMENTUM, MEMORY = 0.9, 0.99

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - self.MEMORY**self._taken) ** 0.5 / (
            1 - self.MOMENTUM**self._taken
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += (1 - self.MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - self.MEMORY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
