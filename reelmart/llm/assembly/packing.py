"""Pack tokenized documents into fixed-length sequences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from reelmart.llm.assembly.packing_plan import Placement, plan_packing
from reelmart.llm.common.arrays import to_binary_column, concat_ranges, rank_within_runs
from reelmart.llm.common.tasks import (
    Columns,
    select_document_bytes,
    create_local_dataframe,
    map_batches,
    split_batches,
)
from reelmart.llm.tokens.encoder import END_ID, ID, Encoder
from reelmart.operators.joins import broadcast_if_small
from reelmart.operators.numbering import number_rows
from reelmart.sources.scratch import materialize

WINDOW = 1024
DEPTH = 3
MAX_PADDING_SHARE = 0.01


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    window: int = WINDOW,
    depth: int = DEPTH,
    max_padding_share: float = MAX_PADDING_SHARE,
    order: Column | None = None,
) -> DataFrame:
    """Split each document's tokens, including the end id, into pieces and assign them to sequences.

    Returns one row per piece: `doc_id`, `start` in the document, `length`, `ids` (little-endian
    32-bit integers), `doc_tokens`, `sequence_id` and `offset`. Sequence ids and offsets are
    zero-based and contiguous.

    A document fills as many whole sequences as it can, and its tail is packed with other tails.
    Only the last sequence may have more than `max_padding_share` padding. A tail is split in two
    only when needed to meet that limit, so a value of 1 disables splitting. Tails of equal length
    are interchangeable and are assigned in input order.

    Sequences are numbered by the `order` of their first document, which keeps a data mixture evenly
    interleaved; the shorter tails after the first piece may come from any document. Without an
    `order`, sequences with the same combination of lengths are adjacent, saving a sort and a join.

    A null or empty text produces only the end id. Duplicate rows and rows with null ids are all
    packed. Empty input returns no rows.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be positive")
    texts = select_document_bytes(
        docs, (lit(0) if order is None else order).alias("order")
    )
    pieces = materialize(
        _split_into_ranked_pieces(texts, encoder, window), "pieces", "zstd"
    )
    # Pieces are already ranked within each task, so global ranks need only per-task counts. This
    # avoids skew: even a length shared by a third of all pieces costs just one row per task.
    length_window = Window.partitionBy("length").orderBy("task")
    counts = pieces.groupBy("length", "task").count()
    preceding_count = F.sum("count").over(length_window) - col("count")
    counts = materialize(counts.withColumn("before", preceding_count), "lengths")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count

    max_padding = int(max_padding_share * window)
    placements = plan_packing(histogram, depth, max_padding)
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    schema = "planned long, first_rank long, count long, position long, stride long"
    plan = broadcast(create_local_dataframe(docs.sparkSession, columns, schema))
    ranked = pieces.join(broadcast_if_small(counts.drop("count")), ["length", "task"])
    relative_rank = col("before") + col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("planned"))
        & (relative_rank >= 0)
        & (relative_rank < col("count"))
    )
    position = col("position") + relative_rank * col("stride")
    positioned = ranked.join(plan, join_condition).withColumn("position", position)
    packed = _split_at_sequence_boundaries(positioned, window)
    if order is not None and placements:
        packed = _renumber_sequences(
            packed, filled=(placements[-1].end + max_padding) // window
        )
    return packed.drop("order")


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = END_ID
) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, padded `ids` and piece start `offsets`.

    A sequence is padded to the window unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(window - col("length"))
    padding = _slice_token_ids(
        lit(np.full(window, pad_id, ID).tobytes()), lit(0), pad_length
    )
    ids = concat(
        aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)), padding
    )
    offsets = col("parts.offset").alias("offsets")
    return sequences.select("sequence_id", "length", ids.alias("ids"), offsets)


def _split_into_ranked_pieces(
    texts: DataFrame, encoder: Encoder, window: int
) -> DataFrame:
    """Tokenize texts into pieces of up to `window` ids, with a `rank` per `task` and length."""
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        length_counts = np.zeros(window + 1, np.int64)
        for batch in split_batches(batches):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            doc_tokens = np.diff(offsets)
            piece_counts = -(-doc_tokens // window)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(0, piece_counts) * window
            bounds = np.append(offsets[row_indices] + starts, len(ids))
            lengths = np.diff(bounds)
            length_order = np.argsort(lengths, kind="stable")
            ranks = length_counts[lengths]
            ranks[length_order] += rank_within_runs(lengths[length_order])
            length_counts += np.bincount(lengths, minlength=window + 1)
            doc_columns = batch["doc_id"].take(row_indices), batch["order"].take(
                row_indices
            )
            yield *doc_columns, starts, lengths, to_binary_column(
                ids, bounds
            ), doc_tokens[row_indices], ranks

    doc_schema = f"doc_id long, order {texts.schema['order'].dataType.simpleString()}"
    schema = (
        f"{doc_schema}, start long, length long, ids binary, doc_tokens long, rank long"
    )
    return map_batches(texts, tokenize_and_split, schema).withColumn(
        "task", spark_partition_id()
    )


def _split_at_sequence_boundaries(positioned: DataFrame, window: int) -> DataFrame:
    capacity = window - col("position") % window
    split_offsets = when(col("length") > capacity, array(lit(0), capacity)).otherwise(
        array(lit(0))
    )
    split_offset = col("skip")
    offset = (col("position") + split_offset) % window
    length = least(col("length") - split_offset, window - offset)
    return positioned.withColumn("skip", explode(split_offsets)).select(
        "doc_id",
        (col("start") + split_offset).alias("start"),
        length.alias("length"),
        _slice_token_ids(col("ids"), split_offset, length).alias("ids"),
        "doc_tokens",
        expr(f"(position + skip) div {window}").alias("sequence_id"),
        offset.alias("offset"),
        "order",
    )


def _renumber_sequences(packed: DataFrame, filled: int) -> DataFrame:
    """Renumber the `filled` sequences in order of their first piece; a partial one stays last."""
    first_pieces = packed.where(col("offset") == 0).select(
        "order", "start", "sequence_id"
    )
    id_mapping = number_rows(
        first_pieces, [col("sequence_id") >= filled, *first_pieces.columns], "number"
    )
    id_mapping = materialize(id_mapping.select("sequence_id", "number"), "numbers")
    renumbered = packed.join(broadcast_if_small(id_mapping), "sequence_id")
    return renumbered.withColumn("sequence_id", col("number") - 1).select(
        *packed.columns
    )


def _slice_token_ids(ids: Column, start: Column, length: Column) -> Column:
    return substring(
        ids, start.cast("int") * ID.itemsize + 1, length.cast("int") * ID.itemsize
    )
