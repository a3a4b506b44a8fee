"""Group the rows of each bucket into tiles of bounded size to handle skew.

A bucket has indexed rows (flagged `resident`) and probe rows (flagged `visitor`), which are
compared against the indexed rows; a row may be both. An oversized bucket is split into a grid of
tiles, each with one block of indexed rows and one of probe rows. Every indexed-probe pair occurs in
exactly one tile, and the tiles of one bucket are distributed across the cluster.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelmart.llm.common.arrays import to_numpy_columns, run_starts
from reelmart.llm.common.tasks import Columns, map_batches
from reelmart.operators.joins import broadcast_if_small
from reelmart.sources.scratch import materialize

TileComparator = Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]]


def map_tiles(
    entries: DataFrame, compare: TileComparator, schema: str, block_rows: int
) -> DataFrame:
    """Call `compare` with batches of complete tiles and the tile offsets within each batch.

    `entries` has a `bucket`, a `node` that is unique within the bucket, the flags `resident` and
    `visitor`, and any payload columns. It is read twice. A tile lists its indexed rows first, and
    holds up to roughly `block_rows` indexed rows and as many probe rows.
    """
    tiled = _assign_tiles(entries, block_rows).repartition("bucket", "tile")
    ordered = tiled.sortWithinPartitions("bucket", "tile", desc("resident"))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_tile(batches):
            yield from compare(batch, np.append(_find_tile_starts(batch), len(batch)))

    return map_batches(ordered, compare_tiles, schema)


def _assign_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    grid_sizes = entries.groupBy("bucket").agg(
        ceil(count_if("resident") / block_rows).alias("height"),
        ceil(count_if("visitor") / block_rows).alias("width"),
    )
    skewed_buckets = materialize(
        grid_sizes.where(greatest("height", "width") > 1), "grids"
    )
    height, width = (greatest(dim, lit(1)) for dim in ("height", "width"))
    grid_row, grid_column = (pmod(xxhash64("node"), dim) for dim in (height, width))
    row_tiles = sequence(grid_row * width, grid_row * width + width - 1)
    column_tiles = sequence(grid_column, (height - 1) * width + grid_column, width)
    is_indexed = col("resident")
    is_probe = col("visitor")
    tile = col("tile")
    tiles = (
        when(~is_probe, row_tiles)
        .when(~is_indexed, column_tiles)
        .otherwise(array_union(row_tiles, column_tiles))
    )
    role_flags = {
        "resident": is_indexed & (floor(tile / width) == grid_row),
        "visitor": is_probe & (tile % width == grid_column),
    }
    return (
        entries.join(broadcast_if_small(skewed_buckets), "bucket", "left")
        .withColumn("tile", explode(tiles))
        .withColumns(role_flags)
        .drop("height", "width")
    )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.union1d(*map(run_starts, to_numpy_columns(batch, "bucket", "tile")))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        if last_start := int(_find_tile_starts(batch)[-1]):
            yield pa.concat_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield pa.concat_batches(buffered)
