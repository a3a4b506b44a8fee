"""Hot key detection, plus skew-aware joins and counts that avoid straggler tasks."""

import math
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelmart.operators.rowsets import estimated_bytes

# Session config key and default for the row count threshold at which a group is split.
MAX_GROUP_ROWS = "spark.reelmart.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Expected number of sampled rows for a group at the threshold; determines the sample fraction.
SAMPLED_ROWS_PER_GROUP = 100

# Any remaining key holds under 1% of the rows and is left to adaptive query execution (AQE).
MAX_SALTED_KEYS = 100

# Tables smaller than this many bytes times the group row threshold are not worth sampling.
BYTES_PER_ROW = 100

# Target rows per task when counting keys, as a multiple of the group row threshold.
GROUPS_PER_TASK = 5

Join = Callable[[DataFrame, DataFrame, str, DataFrame], DataFrame]


def find_hot_keys(rows: DataFrame, key_expr: Column, max_keys: int) -> dict[int, int]:
    """Map the top `max_keys` keys above the group row threshold to the number of splits for each.

    The result is estimated from a sample, so it must only be used to distribute work.
    """
    threshold = _max_group_rows(rows)
    fraction = min(SAMPLED_ROWS_PER_GROUP / threshold, 1.0)
    counts = (
        rows.select(key_expr.alias("value"))
        .sample(fraction, seed=0)
        .groupBy("value")
        .count()
    )
    hot_keys = (
        counts.dropna()
        .where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
    )
    return {
        key: math.ceil(count / fraction / threshold)
        for key, count in hot_keys.take(max_keys)
    }


def join_salted(
    rows: DataFrame, table: DataFrame, key: str, source: DataFrame
) -> DataFrame:
    """Inner-join `rows` to a `table` that is unique on `key`, salting hot keys to avoid skew.

    AQE measures skew in compressed bytes, and rows with the same key compress well enough to go
    undetected. Hot keys are sampled from `source`, the stored table that `rows` derives from; its
    first column must be its id. Only the hot keys' rows in `table` are replicated.
    """
    is_large = estimated_bytes(source) >= BYTES_PER_ROW * _max_group_rows(rows)
    if not (hot_keys := is_large and find_hot_keys(source, col(key), MAX_SALTED_KEYS)):
        return rows.join(table, key)
    max_salts = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        (lit(value).cast("long"), lit(min(splits, max_salts)))
        for value, splits in hot_keys.items()
    )
    num_salts = when(
        col(key).isin(*hot_keys), create_map(*chain(*entries))[col(key)]
    ).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(source.columns[0]), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def join_plain(
    rows: DataFrame, table: DataFrame, key: str, source: DataFrame
) -> DataFrame:
    """Join without salting. Replaces `join_salted` in views, which must not read until queried."""
    return rows.join(table, key)


def count_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the exact row `count` per `key`, whose cardinality may be as high as the row count.

    Ids take a few bytes in a shuffle but about a hundred in a hash table, so AQE, which coalesces
    partitions by byte size, would assign many millions of them to one task. Large tables are
    therefore repartitioned in proportion to their row count. Hot keys bypass that shuffle and are
    pre-aggregated map-side instead.
    """
    threshold = _max_group_rows(rows)
    if estimated_bytes(rows) < BYTES_PER_ROW * threshold:
        return rows.groupBy(*key).count()
    num_partitions = max(math.ceil(rows.count() / (GROUPS_PER_TASK * threshold)), 1)
    key_hash = xxhash64(*key)
    is_hot = key_hash.isin(*find_hot_keys(rows, key_hash, MAX_SALTED_KEYS))
    non_hot = rows.where(~is_hot).select(*key).repartition(num_partitions, *key)
    return (
        non_hot.groupBy(*key)
        .count()
        .unionByName(rows.where(is_hot).groupBy(*key).count())
    )


def _max_group_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))
