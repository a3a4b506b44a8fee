"""Run a streaming query over the available files in a landing directory, or replay stored tables.

All progress is stored in the target directory, so an interrupted run resumes when restarted.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, to_date, unix_date, when
from pyspark.sql.streaming import DataStreamWriter

from reelmart.model.tables import Table
from reelmart.operators.parallel import run_concurrently
from reelmart.sources.files import Folder
from reelmart.sources.releases import Release
from reelmart.sources.scratch import scratch_folder
from reelmart.streaming.sink import read_landing_stream

DEFAULT_NUM_DELIVERIES = 3
FILES_PER_BATCH = 1000

_DELIVERY_PLAN_FILE = "deliveries.json"

# Called with one streaming DataFrame per input and the keyword argument `target_dir`.
WriterFactory = Callable[..., DataStreamWriter]


class ReplaySource(NamedTuple):
    """Historical rows to replay and an expression for each row's arrival time."""

    rows: DataFrame
    arrived_at: Column


def process_available_files(
    spark: SparkSession,
    landing_dir: str,
    tables: Sequence[Table],
    writer_factory: WriterFactory,
    target_dir: str,
    max_files: int = FILES_PER_BATCH,
) -> Release:
    """Ingest all unprocessed files under `landing_dir/TABLE` into the target, then stop."""
    streams = [
        read_landing_stream(spark, f"{landing_dir}/{t.name}", t.schema, max_files)
        for t in tables
    ]
    writer = writer_factory(*streams, target_dir=target_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
    return Release(spark, target_dir)


def replay(
    stream_name: str,
    sources: Sequence[ReplaySource],
    writer_factory: WriterFactory,
    target_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> Release:
    """Backfill a stream by replaying each source in `deliveries` chunks of similar size.

    The first run stages the sources in the target directory. The query stops after each delivery
    and resumes from its checkpoint for the next. Later runs process only pending deliveries.
    """
    spark = sources[0].rows.sparkSession
    target_dir = target_dir or scratch_folder(spark, "target")
    work_dir = Folder(spark, f"{target_dir}/replay/{stream_name}")
    if not work_dir.matches(_DELIVERY_PLAN_FILE):
        if stream_name in Release(spark, target_dir).marks:
            raise ValueError(
                f"a replay would count rows twice: {target_dir} is fed from elsewhere"
            )
        staging_tasks = (
            partial(_stage_deliveries, work_dir, source, deliveries)
            for source in sources
        )
        work_dir.publish_text(
            _DELIVERY_PLAN_FILE, json.dumps(run_concurrently(spark, *staging_tasks))
        )
    delivery_plan = json.loads(work_dir.read_text(_DELIVERY_PLAN_FILE))

    streams = []
    for source_index, source in enumerate(sources):
        work_dir.make(landing_dir := f"landing/{source_index}")
        streams.append(
            read_landing_stream(
                spark, work_dir.locate(landing_dir), source.rows.schema, max_files
            )
        )
    writer = writer_factory(*streams, target_dir=target_dir).trigger(availableNow=True)
    for delivery_index, delivery_dirs in enumerate(zip(*delivery_plan, strict=True)):
        for source_index, delivery_dir in enumerate(delivery_dirs):
            if work_dir.matches(delivery_dir):
                work_dir.rename(
                    delivery_dir, f"landing/{source_index}/{delivery_index}"
                )
        writer.start().awaitTermination()
    return Release(spark, target_dir)


def _stage_deliveries(
    work: Folder, history: ReplaySource, deliveries: int
) -> list[str]:
    """Stage `history` split by arrival date and return one directory path per delivery.

    The directory for an empty delivery may not exist.
    """
    staging_dir = work.new_name("staged-")
    delivery_dirs = [f"{staging_dir}/delivery={i}" for i in range(deliveries)]
    arrival_day = unix_date(to_date(history.arrived_at))
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    cutoff_days = history.rows.agg(
        percentile_approx(arrival_day, quantiles, 100)
    ).first()[0]
    if cutoff_days is None:
        # An empty file still triggers a micro-batch, which lets the stream create its tables.
        history.rows.write.parquet(work.locate(delivery_dirs[0]))
    else:
        delivery_index = sum(
            (when(arrival_day > cutoff, 1).otherwise(0) for cutoff in cutoff_days[:-1]),
            lit(0),
        )
        staged_df = history.rows.withColumn("delivery", delivery_index)
        staged_df.write.partitionBy("delivery").parquet(work.locate(staging_dir))
    return delivery_dirs
