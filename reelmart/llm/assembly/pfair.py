"""Proportionate-fair interleaving (Baruah, Cohen, Plaxton and Varvel, 1996).

A source with share w of all slots must schedule its block j (zero-based) between its release time
floor(j / w), inclusive, and its deadline ceil((j + 1) / w), exclusive. Earliest deadline first
(EDF) scheduling always satisfies this. After any t slots, each source then deviates from w * t by
less than one block.

To compute the schedule in parallel, time is partitioned into spans:

1. Each span is scheduled with only the blocks released in it. A block that does not fit even then
   cannot be scheduled before the next span.
2. A block that is due by the end of its earliest span stays there. The others, at most one per
   source and span, are assigned to the spans' remaining capacity, again by EDF.
3. Each span orders the blocks assigned to it.

The result matches a single sequential pass over all slots, regardless of the span length.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import batched, count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

from reelmart.llm.common.tasks import Columns, map_batches
from reelmart.sources.scratch import materialize

MAX_SPAN = 65_536
ROWS_PER_BATCH = 10_000

# Caps the deadline of a block whose weight is so small that it would overflow a 64-bit integer.
_INFINITE_TIME = 2**63 - 1
_BLOCKS_SCHEMA = "deadline long, stream binary, block long, release long"


class Block(NamedTuple):
    """A block to schedule. Blocks sort by deadline, with ties broken by stream."""

    deadline: int
    stream: bytes
    block: int
    release: int

    @classmethod
    def of(cls, stream: bytes, block: int, share: int, period: int) -> "Block":
        deadline = -(-(block + 1) * period // share)
        return cls(
            min(deadline, _INFINITE_TIME), stream, block, block * period // share
        )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integers with exactly the same proportions."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight / total * period) for weight in exact_weights]


def schedule_earliest_deadline_first(
    arrivals: Iterable[tuple[int, Block]], times: Iterable[int]
) -> Iterator[tuple[int, Block]]:
    """Assign each time to the ready block with the earliest deadline. Both inputs must be sorted."""
    arrivals, ready_queue = iter(arrivals), []
    next_arrival = next(arrivals, None)
    for time in times:
        while next_arrival and next_arrival[0] <= time:
            heapq.heappush(ready_queue, next_arrival[1])
            next_arrival = next(arrivals, None)
        if ready_queue:
            yield time, heapq.heappop(ready_queue)
        elif not next_arrival:
            return


def timetable(streams: DataFrame, period: int) -> DataFrame:
    """Compute the `release`, `deadline` and `slot` of the first `quota` blocks of each `stream`.

    Each stream has a binary key and gets `share` of every `period` slots. A share that is too large
    for 64 bits can be passed as a string of digits.
    """
    num_streams, num_slots = streams.agg(F.count("*"), F.sum("quota")).first()
    # This length balances the cost of one span against allocating free slots across all spans.
    span_length = min(math.isqrt(num_streams * (num_slots or 0)) + 1, MAX_SPAN)
    release_span = expr(f"release div {span_length}")
    tentative = _assign_slots_in_spans(
        _generate_blocks(streams, period, span_length).withColumn("span", release_span),
        span_length,
    )
    earliest_span = least(expr(f"slot div {span_length}"), release_span + 1)
    blocks = materialize(
        tentative.select(earliest_span.alias("span"), *Block._fields), "blocks"
    )
    is_due = col("deadline") <= (col("span") + 1) * span_length
    reserved_counts = dict(blocks.where(is_due).groupBy("span").count().collect())
    deferrable = _assign_blocks_to_spans(
        blocks.where(~is_due), reserved_counts, span_length
    )
    return materialize(
        _assign_slots_in_spans(
            blocks.where(is_due).unionByName(deferrable), span_length
        ),
        "timetable",
    )


def _generate_blocks(streams: DataFrame, period: int, chunk_size: int) -> DataFrame:
    def expand_chunks(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for stream, share, quota, first_block in chunks:
            for block in range(first_block, min(first_block + chunk_size, quota)):
                yield Block.of(stream, block, int(share), period)

    first_block = explode(sequence(lit(0), col("quota") - 1, lit(chunk_size))).alias(
        "first"
    )
    chunks = streams.where("quota > 0").select("stream", "share", "quota", first_block)
    return _map_rows(
        _repartition_by_keys(chunks, "stream", "first"), expand_chunks, _BLOCKS_SCHEMA
    )


def _assign_slots_in_spans(blocks: DataFrame, span_length: int) -> DataFrame:
    """Assign each block a `slot` at or after the start of its `span`, overflowing it if needed."""

    def assign_slots(rows: Iterator[tuple]) -> Iterator[tuple]:
        for span, span_rows in groupby(rows, itemgetter(0)):
            arrivals = (
                (block.release, block)
                for block in (Block(*row[1:]) for row in span_rows)
            )
            for slot, block in schedule_earliest_deadline_first(
                arrivals, count(span * span_length)
            ):
                yield slot, *block

    partitioned = _repartition_by_keys(blocks.select("span", *Block._fields), "span")
    return _map_rows(
        partitioned.sortWithinPartitions("span", "release"),
        assign_slots,
        f"slot long, {_BLOCKS_SCHEMA}",
    )


def _assign_blocks_to_spans(
    blocks: DataFrame, reserved_counts: dict[int, int], span_length: int
) -> DataFrame:
    """Move each block from its earliest `span` to the one where EDF finds it a free slot."""

    def assign_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        free_slot_spans = (
            span
            for span in count()
            for _ in range(span_length - reserved_counts.get(span, 0))
        )
        arrivals = ((row[0], Block(*row[1:])) for row in rows)
        return (
            (span, *block)
            for span, block in schedule_earliest_deadline_first(
                arrivals, free_slot_spans
            )
        )

    sorted_blocks = (
        blocks.select("span", *Block._fields)
        .repartition(1)
        .sortWithinPartitions("span")
    )
    return _map_rows(sorted_blocks, assign_spans, f"span long, {_BLOCKS_SCHEMA}")


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with a fixed count to prevent AQE coalescing; rows are small but CPU-heavy."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Run `map_batches` over tuples of Python values, whose integers cannot overflow."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return (
            list(map(list, zip(*chunk)))
            for chunk in batched(func(rows), ROWS_PER_BATCH)
        )

    return map_batches(df, process_partition, schema)
