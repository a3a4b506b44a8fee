"""Lookup joins for query patterns that Spark does not optimize well on its own."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, log2, signum

MAX_BROADCAST_ROWS = 500_000

# IDs are grouped into log-scale buckets (this many per power of two), then merged into ranges.
CELLS_PER_DOUBLING = 512
MAX_RANGES = 24


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup_df` with one row per key.

    Spark splits a skewed join partition only if the join has its own shuffles. When `lookup_df`
    is aggregated by `join_keys`, or such an aggregation follows the join, the two share a shuffle
    and the hot key stays in one task. Null-safe equality hashes differently from a grouping, which
    forces a separate shuffle for the join. Use a plain join if no such aggregation is adjacent.
    """
    aliases = {column: f"_lookup_{column}" for column in join_keys}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefiltered_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join `df`, which is usually small and is read twice, to a large `lookup_df`.

    A left join cannot broadcast its left side, so it would shuffle all of `lookup_df`. Filtering
    it with a semi join first needs only a scan when `df` has few distinct keys.
    """
    filtered_df = lookup_df.join(
        df.select(*join_keys).distinct(), list(join_keys), "left_semi"
    )
    return lookup_join(df, filtered_df, join_keys, "left")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow stored table if its row count is within the threshold."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_nullable_key(
    df: DataFrame,
    foreign_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    spread: Column,
) -> DataFrame:
    """Left-join a nullable `foreign_key` to the differently named `lookup_key` of `lookup_df`.

    Null keys are salted with `spread` so that they are not all shuffled to one task.
    """
    fk_col = col(foreign_key)
    return df.join(
        lookup_df,
        (coalesce(fk_col, spread) == col(lookup_key)) & fk_col.isNotNull(),
        "left",
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter a stored table to the IDs in the single-column `ids_df`, which is read twice.

    A few range predicates covering the IDs are pushed down to the scan. If the files are sorted by
    that column, the cost scales with the requested IDs rather than the size of the table.
    """
    (id_column,) = ids_df.columns
    pruned_df = df.where(covering_range_filter(ids_df))
    return pruned_df.join(ids_df.distinct(), id_column, "left_semi").select(*df.columns)


def covering_range_filter(ids_df: DataFrame) -> Column:
    """Build a range predicate that covers the single-column `ids_df` and skips the largest gaps."""
    id_col = col(ids_df.columns[0])
    bucket = floor(
        signum(id_col) * log2(F.abs(id_col.cast("double")) + 1) * CELLS_PER_DOUBLING
    )
    bounds_df = ids_df.dropna().groupBy(bucket).agg(F.min(id_col), F.max(id_col))
    bounds = sorted((low, high) for _, low, high in bounds_df.collect())
    if not bounds:
        return lit(False)
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    index_ranges = pairwise([0, *sorted(gap_indices[: MAX_RANGES - 1]), len(bounds)])
    return reduce(
        or_,
        (
            id_col.between(bounds[start][0], bounds[end - 1][1])
            for start, end in index_ranges
        ),
    )
