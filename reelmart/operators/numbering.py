"""Sequential keys and global ranks without a single-partition sort.

Each operator splits the table into a bounded number of blocks, numbers the rows within each block,
and offsets the result by the row count of the preceding blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from reelmart.sources.scratch import materialize

KEY_BLOCKS = 4096
BLOCKS_PER_DOUBLING = 256


def assign_surrogate_keys(
    df: DataFrame, natural_key: str, surrogate_key: str, after: int = 0
) -> DataFrame:
    """Add a `surrogate_key` column of consecutive values starting at `after + 1`.

    `natural_key` must be unique. The keys depend only on its values, so they are deterministic
    across task retries and repartitioning.
    """
    blocks_df = df.withColumn("_block", pmod(xxhash64(natural_key), lit(KEY_BLOCKS)))
    return _number_in_blocks(blocks_df, [natural_key], surrogate_key, after)


def extend_surrogate_keys(
    df: DataFrame, natural_key: str, surrogate_key: str, existing_df: DataFrame
) -> DataFrame:
    """Reuse the surrogate keys in `existing_df` and assign new rows keys above its maximum."""
    existing_df = existing_df.select(natural_key, surrogate_key)
    df = materialize(df.join(existing_df, natural_key, "left"), "keys")
    max_key = existing_df.agg(zeroifnull(F.max(surrogate_key))).first()[0]
    is_new = col(surrogate_key).isNull()
    new_df = assign_surrogate_keys(
        df.where(is_new).drop(surrogate_key), natural_key, surrogate_key, after=max_key
    )
    return new_df.unionByName(df.where(~is_new))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number following the total ordering `order_by`."""
    # Range boundaries are sampled, so materialize the block IDs before they are read twice.
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_block", spark_partition_id()
    )
    return _number_in_blocks(
        materialize(partitioned_df, "blocks"), order_by, output_col
    )


def count_smaller(df: DataFrame, value_exprs: dict[str, Column]) -> DataFrame:
    """For each named numeric expression, add the count of rows with a strictly smaller value.

    Null values get a null count. Equal values are aggregated before sorting, so a frequent value
    takes only one row. Blocks are log-scaled, which bounds their number for any decimal or integer.
    `df` is scanned several times and should be cheap to read.
    """
    result_df = df
    for output_col, value in value_exprs.items():
        double_value = col("_value").cast("double")
        block = floor(
            signum(double_value) * log2(F.abs(double_value) + 1) * BLOCKS_PER_DOUBLING
        )
        blocks_df = (
            df.select(value.alias("_value")).dropna().withColumn("_block", block)
        )
        running_count = F.sum("count").over(
            Window.partitionBy("_block").orderBy("_value")
        )
        counts_df = (
            blocks_df.groupBy("_block", "_value")
            .count()
            .join(broadcast(_block_offsets(blocks_df)), "_block")
            .select(
                "_value",
                (col("_offset") + running_count - col("count")).alias(output_col),
            )
        )
        result_df = result_df.join(counts_df, value == col("_value"), "left").drop(
            "_value"
        )
    return result_df


def _number_in_blocks(
    blocks_df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(*order_by))
    return blocks_df.join(broadcast(_block_offsets(blocks_df)), "_block").select(
        (col("_offset") + row_number + after).alias(output_col),
        *blocks_df.drop("_block").columns
    )


def _block_offsets(blocks_df: DataFrame) -> DataFrame:
    """Return the number of rows preceding each `_block`. Collects one row per block."""
    block_counts = sorted(blocks_df.groupBy("_block").count().collect())
    block_ids = [block_id for block_id, _ in block_counts]
    offsets = list(accumulate((count for _, count in block_counts), initial=0))[:-1]
    columns = {
        "_block": pa.array(block_ids, pa.int64()),
        "_offset": pa.array(offsets, pa.int64()),
    }
    return blocks_df.sparkSession.createDataFrame(pa.table(columns))
