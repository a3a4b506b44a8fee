"""Dense clusters of vectors, whose members can be linked without pairwise comparison.

Vectors within half the threshold angle of one center are all within the threshold of each other.
Regardless of cluster size, they only need to be compared with vectors outside the cluster. The
choice of centers affects performance, never the result.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    inline,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from reelmart.llm.common.arrays import to_padded_matrix, run_starts
from reelmart.llm.common.vectors import normalize_vectors
from reelmart.operators.joins import broadcast_if_small
from reelmart.sources.scratch import materialize

MAX_DENSE_CLUSTERS = 256
VECTORS_PER_CENTER = 32
NO_CLUSTER = -1

# Prevents rounding errors from admitting a vector that lies just outside a cluster.
_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    centers: np.ndarray
    min_cosine: float

    @classmethod
    def find(
        cls, bucketed_df: DataFrame, dimensions: int, threshold: float, min_size: int
    ) -> Self:
        """Estimate a center for each of the largest buckets of `node`, `bucket`, `vector` rows."""
        bucket_sizes = (
            bucketed_df.groupBy("bucket").count().where(col("count") >= min_size)
        )
        largest_buckets = bucket_sizes.orderBy(desc("count"), "bucket").limit(
            MAX_DENSE_CLUSTERS
        )
        is_sampled = pmod(xxhash64("node"), col("count")) < VECTORS_PER_CENTER
        sample = (
            bucketed_df.join(broadcast(largest_buckets), "bucket")
            .where(is_sampled)
            .toArrow()
        )
        sample = sample.sort_by([("count", "descending"), ("bucket", "ascending")])
        vectors = to_padded_matrix(
            sample["vector"].combine_chunks(), dimensions, np.float64
        )
        centers = []
        for group in np.split(
            normalize_vectors(vectors), run_starts(sample["bucket"].to_numpy())
        )[1:]:
            if (median := np.median(group, axis=0)).any():
                centers.append(median / np.linalg.norm(median))
        return cls(
            np.reshape(centers, (-1, dimensions)),
            math.sqrt((1 + threshold) / 2) + _MARGIN,
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first cluster that contains each vector, or `NO_CLUSTER`."""
        in_cluster = normalize_vectors(vectors) @ self.centers.T >= self.min_cosine
        return np.where(in_cluster.any(axis=1), in_cluster.argmax(axis=1), NO_CLUSTER)


def link_within_clusters(members: DataFrame) -> DataFrame:
    """Return each clustered `node`, its cluster's `root` and its count of `partners` there."""
    members = members.where(col("crowd") != NO_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    neighbor_count = (col("all") - col("copies")).alias("partners")
    return members.join(broadcast(clusters), "crowd").select(
        "node", "root", neighbor_count
    )


def split_buckets_by_cluster(entries: DataFrame) -> DataFrame:
    """Split each bucket to skip comparisons between members of its largest cluster.

    Those members probe a secondary bucket instead, which holds only the other build-side
    (`resident`) rows.
    """
    cluster_sizes = (
        entries.where(col("crowd") != NO_CLUSTER).groupBy("bucket", "crowd").count()
    )
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        max_by("crowd", "count").alias("largest")
    )
    joined_df = entries.join(
        broadcast_if_small(materialize(largest_clusters, "crowds")), "bucket", "left"
    )
    in_largest = col("crowd").eqNullSafe(col("largest"))
    is_build = col("resident")
    is_secondary_build = is_build & ~in_largest & col("largest").isNotNull()
    assignments = array(
        struct("bucket", is_build, (~in_largest).alias("visitor")),
        struct(
            xxhash64("bucket").alias("bucket"),
            is_secondary_build.alias("resident"),
            in_largest.alias("visitor"),
        ),
    )
    other_columns = entries.drop("bucket", "resident", "visitor").columns
    return joined_df.select(*other_columns, inline(assignments)).where(
        "resident OR visitor"
    )
