"""DataFrame helpers for unions, deduplication, anti joins and top-k selection."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, monotonically_increasing_id, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size, for a scan) without reading data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def latest(df: DataFrame, key_cols: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` value for each key. Nulls sort lowest."""
    return _pick_per_key(df, key_cols, order_by, max_by)


def first_per_key(df: DataFrame, key_cols: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` value for each key."""
    return _pick_per_key(df, key_cols, order_by, min_by)


def missing_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing_df`.

    If `order_by` is given, deduplicate them by keeping the first row for each key.
    """
    if order_by is not None:
        incoming_df = first_per_key(incoming_df, key_cols, order_by)
    return incoming_df.join(existing_df.select(*key_cols), list(key_cols), "left_anti")


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first `k` rows in sort order with a 1-based `position` column.

    Each task keeps only its local top `k`. The final `k` rows form a single sorted partition, so
    the generated IDs are consecutive from 0.
    """
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    position = (monotonically_increasing_id() + 1).cast("int")
    return top_df.select(position.alias("position"), *df.columns)


def _pick_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Unlike a window, partial aggregation reduces a hot key to one row per task before the shuffle.
    value_struct = struct(*(column for column in df.columns if column not in key_cols))
    selected_row = agg_func(value_struct, struct(*order_by)).alias("_row")
    return df.groupBy(*key_cols).agg(selected_row).select(*key_cols, "_row.*")
