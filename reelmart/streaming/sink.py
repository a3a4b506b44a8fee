"""An exactly-once sink that publishes one release per micro-batch.

State is kept in the stored tables. Source rows can arrive weeks late and must still be counted, so
no watermark could safely evict state, and a state store would only duplicate the table.

Micro-batches are append-only, so write volume is proportional to batch size. The sink periodically
compacts their output to bound the number of directories per partition.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelmart.sources.releases import Draft
from reelmart.sources.scratch import scratch_scope

MAX_FOLDERS = 12

ApplyBatch = Callable[[Draft, DataFrame], None]


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir`, at most `max_files` per micro-batch."""
    # With the default maxFileAge, Spark would skip a file moved in a week after it was written.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="3650d"
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def build_release_writer(
    stream_df: DataFrame, target_dir: str, name: str, apply_batch: ApplyBatch
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to the tables in `target_dir`.

    The caller sets a trigger and starts the query. The checkpoint is stored with the tables because
    they are only valid together. Spark does not prune columns for `apply_batch`, so `stream_df`
    should contain only the required columns.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _publish_batch(Draft(spark, target_dir), name, batch_id, batch_df, apply_batch)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{target_dir}/_checkpoints/{name}")


def _publish_batch(
    draft: Draft, name: str, batch_id: int, batch_df: DataFrame, apply_batch: ApplyBatch
) -> None:
    """Apply and publish a micro-batch unless it has already been published.

    The batch ID is committed atomically with the tables, so the write is idempotent when Spark
    retries a batch after a crash.
    """
    if batch_id > draft.marks.get(name, -1):
        with scratch_scope(draft.spark):
            apply_batch(draft, batch_df)
        for table_name in draft.names:
            draft.compact(table_name, MAX_FOLDERS)
        draft.marks[name] = batch_id
        draft.publish()
