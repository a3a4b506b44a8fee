"""K-means for sparse profiles in long format, with no limit on the number of features.

Each `member` has one row per feature, holding its `name` and `share`. A member's shares sum to 1.
Centroids are stored with one row per feature. Only their sizes and norms are collected.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.parallel import run_concurrently
from reelmart.sources.scratch import materialize

# K-means converges to a local optimum, so run several initializations together and keep the best.
NUM_INITS = 3
MAX_ITERATIONS = 20
MIN_IMPROVEMENT = 0.003

# Sum products as fixed-point integers so identical profiles get equal sums in any row order.
_FIXED_POINT_SCALE = 2**60


def cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Assign each `member` of the materialized `profiles` to a `cluster` from 0 to `k` - 1."""
    assignments = _initialize_clusters(profiles, k)
    scores = [0.0] * NUM_INITS
    for iteration in range(MAX_ITERATIONS):
        centroid_sums = materialize(
            _compute_centroid_sums(profiles, assignments, k), "centers"
        )
        components = centroid_sums.select(
            posexplode("sums").alias("center", "sum")
        ).where(col("sum") > 0)
        stats = (
            components.groupBy("center")
            .agg(F.sum("sum"), F.sum(col("sum") ** 2))
            .collect()
        )
        if not stats:
            break
        # Total squared distance is a constant minus the score (the explained sum of squares).
        previous_scores = scores
        scores = [0.0] * NUM_INITS
        for centroid, size, sum_squares in stats:
            scores[centroid // k] += sum_squares / size
        assignments = _assign_nearest_centroids(
            profiles, centroid_sums, sorted(stats), k
        )
        if iteration > 1 and max(scores) < max(previous_scores) * (1 + MIN_IMPROVEMENT):
            break
    best_run = scores.index(max(scores))
    return assignments.select(
        "member", (col("centers")[best_run] % k).cast("int").alias("cluster")
    )


def _initialize_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Seed each run's clusters with members whose top feature is one of `k` popular features.

    The last run samples `k` random members instead, which also works with few distinct top features.
    """
    top_feature = F.max(struct("share", "name"))["name"].alias("name")
    top_features_df = materialize(
        profiles.groupBy("member").agg(top_feature), "favorites"
    )

    def seed_clusters(run: int) -> Column:
        group_key = "name" if run < NUM_INITS - 1 else "member"
        jitter = 1 + run * pmod(xxhash64(group_key, lit(run)), lit(2**40)) / 2**40
        ranked = (
            top_features_df.groupBy(group_key)
            .count()
            .orderBy(desc(col("count") * jitter), group_key)
        )
        seed_keys = array(*(lit(row[group_key]) for row in ranked.take(k)))
        position = array_position(seed_keys, col(group_key))
        return when(position > 0, run * k + position - 1)

    seeds = run_concurrently(
        profiles.sparkSession,
        *(partial(seed_clusters, run) for run in range(NUM_INITS)),
    )
    return top_features_df.select("member", array(*seeds).alias("centers"))


def _compute_centroid_sums(
    profiles: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Sum each feature's shares per centroid. Centroid indices for run r start at r * `k`."""
    sum_exprs = (
        f"sum(if(centers[{centroid // k}] = {centroid}, share, 0))"
        for centroid in range(NUM_INITS * k)
    )
    by_feature = profiles.join(assignments, "member").groupBy("name")
    return by_feature.agg(expr(f"array({', '.join(sum_exprs)})").alias("sums"))


def _assign_nearest_centroids(
    profiles: DataFrame, centroid_sums: DataFrame, stats: list[tuple], k: int
) -> DataFrame:
    """For each run, assign each profile p to the centroid m that minimizes |m|^2 - 2 dot(p, m)."""
    candidates = [[] for _ in range(NUM_INITS)]
    for centroid, size, sum_squares in stats:
        dot_product = f"sum(bigint(share * sums[{centroid}] * {_FIXED_POINT_SCALE / size!r}D)) / {_FIXED_POINT_SCALE}"
        distance = f"{sum_squares / size**2!r}D - 2 * ({dot_product})"
        candidates[centroid // k].append(
            f"struct({distance} AS distance, {centroid} AS center)"
        )
    nearest = (
        expr(f"array_min(array({', '.join(exprs)})).center") for exprs in candidates
    )
    by_member = lookup_join(profiles, centroid_sums, ["name"]).groupBy("member")
    return by_member.agg(array(*nearest).alias("centers"))
