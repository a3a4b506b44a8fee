"""Helpers for reading corpus tables and checksumming token ids."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, monotonically_increasing_id, struct

from reelmart.operators.rowsets import estimated_bytes

# Files up to this size usually have a single row group, which Spark cannot split across tasks.
ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it for parallelism if it is a single small file."""
    df = spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    is_single_small_file = size_bytes < ROW_GROUP_BYTES and len(df.inputFiles()) == 1
    return (
        df.repartition(num_partitions)
        if is_single_small_file and num_partitions > 1
        else df
    )


def write_order_key(df: DataFrame) -> Column:
    """Return a sort key for a Parquet table's write order, or the current order for other inputs.

    A scan alone does not preserve write order, because Spark reads the largest files first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    return struct(
        metadata["file_name"].alias("file"), metadata["row_index"].alias("line")
    )


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace the packed `ids` column with its CRC-32 checksum, `ids_crc32`."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
