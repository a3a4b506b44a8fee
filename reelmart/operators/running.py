"""Skew-tolerant running aggregates over ordered groups.

A window function sends a whole group to one task, and adaptive query execution cannot split it.
This module samples the keys to detect skewed groups. Other groups use a plain window. Skewed groups
are range-partitioned into blocks; each block is scanned by its own task and then combined with the
partial aggregates of the preceding blocks. Sampling affects only how the work is distributed: every
row is scanned, and the result is exact.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelmart.operators.hot_keys import find_hot_keys
from reelmart.sources.scratch import materialize

# Only the largest groups are split. Any other holds less than 1 / MAX_SPLIT_GROUPS of the rows.
MAX_SPLIT_GROUPS = 20_000

Order = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An aggregate over the preceding rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


class Scan(Protocol):
    """A callable that adds one column per measure, null where no preceding row has a value."""

    def __call__(
        self, rows: DataFrame, order: Order, **measures: RunningAggregate
    ) -> DataFrame: ...


def preceding_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def earlier_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def earlier_max(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows.

    For a struct that starts with the sort key, this gives the previous non-null value.
    """
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame, group: Sequence[str], order: Order, **measures: RunningAggregate
) -> DataFrame:
    """Add `measures` computed over the preceding rows in each group."""
    return scan_groups(rows, group, lambda df, scan: scan(df, order, **measures))


def scan_groups(
    rows: DataFrame,
    group: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply `transform`, which may scan the groups repeatedly, reusing one shuffle if possible."""
    group_hash = xxhash64(*group)
    window_scan = partial(_scan_whole_groups, group)
    hot_keys = find_hot_keys(rows, group_hash, MAX_SPLIT_GROUPS)
    if not hot_keys:
        return transform(rows, window_scan)
    is_hot_key = group_hash.isin(*hot_keys)
    non_skewed_df = transform(rows.where(~is_hot_key), window_scan)
    return non_skewed_df.unionByName(
        transform(rows.where(is_hot_key), partial(_scan_in_blocks, group))
    )


def _preceding_window(group: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _scan_whole_groups(
    group: Sequence[str], rows: DataFrame, order: Order, **measures: RunningAggregate
) -> DataFrame:
    window = _preceding_window(group, order)
    return rows.withColumns(
        {
            name: measure.aggregate(measure.value).over(window)
            for name, measure in measures.items()
        }
    )


def _scan_in_blocks(
    group: Sequence[str], rows: DataFrame, order: Order, **measures: RunningAggregate
) -> DataFrame:
    # The row hash is a tiebreaker that lets rows with equal sort keys span partitions. Range
    # boundaries are sampled, so materialize the block IDs before they are read twice.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = rows.repartitionByRange(
        num_partitions, *group, *order, xxhash64(*rows.columns)
    )
    blocks_df = materialize(
        partitioned_df.withColumn("_block", spark_partition_id()), "blocks"
    )
    block_keys = [*group, "_block"]

    block_aggs_df = blocks_df.groupBy(*block_keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    prefix_measures = {
        f"_carried_{name}": m._replace(value=col(name)) for name, m in measures.items()
    }
    prefix_df = _scan_whole_groups(group, block_aggs_df, ["_block"], **prefix_measures)
    # Range boundaries split groups at most `num_partitions` times, and only blocks after a group's
    # first have a prefix aggregate, so the result is small enough to broadcast.
    prefix_df = prefix_df.dropna(how="all", subset=list(prefix_measures)).select(
        struct(*block_keys).alias("_piece"), *prefix_measures
    )

    running_df = _scan_whole_groups(block_keys, blocks_df, order, **measures)
    combined_cols = {
        name: measure.combine(col(f"_carried_{name}"), col(name))
        for name, measure in measures.items()
    }
    return (
        running_df.join(
            broadcast(prefix_df), struct(*block_keys) == col("_piece"), "left"
        )
        .withColumns(combined_cols)
        .select(*rows.columns, *measures)
    )
