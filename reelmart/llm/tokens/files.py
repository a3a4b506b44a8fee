"""Write and read a corpus as files of Huffman-coded token ids.

Tasks write files directly, using a unique file name per attempt. Spark then commits the `index`
table, which lists the valid files in order. A failed or retried task therefore leaves at most an
orphaned file.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from reelmart.llm.common.arrays import (
    to_binary_column,
    unpack_binary_column,
    to_list_column,
    lengths_to_offsets,
)
from reelmart.llm.common.tasks import (
    Columns,
    select_document_bytes,
    map_batches,
    split_batches,
)
from reelmart.llm.tokens.encoder import ID, Encoder
from reelmart.llm.tokens.huffman import HuffmanCode
from reelmart.llm.tokens.shard_format import ShardReader, write_shard
from reelmart.sources.files import Folder
from reelmart.sources.scratch import materialize, scratch_scope

MAX_CODE_BITS = 18
BLOCK_TOKENS = 512
FILE_TOKENS = 16_000_000

INDEX, SHARDS = "index", "shards"

_ENCODED_SCHEMA = (
    "shard int, doc_id long, n_tokens long, codes binary, checkpoints array<long>"
)
_FILE_INDEX_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, documents long, tokens long"
)


def write_token_files(
    docs: DataFrame,
    target_dir: str,
    encoder: Encoder,
    max_bits: int = MAX_CODE_BITS,
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write all token ids in ascending `doc_id` order, with about `file_tokens` tokens per file.

    All files share one Huffman code built from corpus-wide token counts. Texts are tokenized once,
    and only their compressed form is shuffled. `target_dir` must not already contain an index, and
    must be on a file system accessible to both Spark and Arrow.

    A null or empty text is stored as just the end id. Duplicate rows are kept and stored
    consecutively. Rows with a null id cannot be ordered and are dropped. Empty input produces no
    shard files.
    """
    spark = docs.sparkSession
    folder = Folder(spark, target_dir)
    if folder.matches(INDEX):
        raise FileExistsError(f"{target_dir} already holds token files")
    folder.make(SHARDS)
    with scratch_scope(spark):
        valid_docs = docs.where(col("doc_id").isNotNull())
        tokens = materialize(tokenize(valid_docs, encoder), "tokens", "zstd")
        counts = _count_token_ids(tokens)
        code = HuffmanCode.from_counts(counts, max_bits)
        bounds = _shard_bounds(tokens, math.ceil(counts.sum() / file_tokens))
        encoded_df = map_batches(
            tokens, partial(_compress, code, block_tokens, bounds), _ENCODED_SCHEMA
        )
        partitioned_df = encoded_df.repartitionById(len(bounds) + 1, "shard")
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", "codes")
        write_partition = partial(_write, folder.uri, code, block_tokens)
        files = (
            map_batches(sorted_df, write_partition, _FILE_INDEX_SCHEMA)
            .toArrow()
            .sort_by("first_doc_id")
        )
    start_offsets = pa.array(lengths_to_offsets(files["tokens"].to_numpy())[:-1])
    index = spark.createDataFrame(files.append_column("start", start_offsets))
    index.coalesce(1).write.parquet(folder.locate(INDEX))


def read_token_files(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each stored document.

    `start` is the document's token offset in the corpus. `ids` holds little-endian 32-bit integers.
    """
    folder = Folder(spark, target_dir)
    index = spark.read.parquet(folder.locate(INDEX)).select("file", "start")
    partitioned_index = index.repartition(max(index.count(), 1))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(partitioned_index, partial(_read_shards, folder.uri), schema)


def tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each row's `doc_id` and token `ids` plus the end id, packed as in `read_token_files`."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            yield batch["doc_id"], to_binary_column(
                *broadcast_encoder.value.encode(batch["text"])
            )

    return map_batches(
        select_document_bytes(docs), encode_batches, "doc_id long, ids binary"
    )


def _count_token_ids(tokens: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            counts = np.bincount(
                unpack_binary_column(batch["ids"], ID)[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_batches(
        tokens.select("ids"), count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(totals["id"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _shard_bounds(tokens: DataFrame, num_shards: int) -> np.ndarray:
    """Return the maximum `doc_id` of every shard except the last.

    Range partitioning the compressed rows directly would run compression twice to sample bounds.
    """
    partitioned_df = tokens.select("doc_id").repartitionByRange(
        max(num_shards, 1), "doc_id"
    )
    upper_bounds = partitioned_df.groupBy(spark_partition_id()).agg(
        F.max("doc_id").alias("last")
    )
    return np.sort(upper_bounds.toArrow()["last"].to_numpy())[:-1]


def _compress(
    code: HuffmanCode, block: int, bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "ids"):
        ids, offsets = unpack_binary_column(batch["ids"], ID)
        codes, code_offsets, checkpoints = code.encode(ids, offsets, block)
        n_tokens = np.diff(offsets)
        yield (
            np.searchsorted(bounds, batch["doc_id"].to_numpy()),
            batch["doc_id"],
            n_tokens,
            to_binary_column(codes, code_offsets),
            to_list_column(checkpoints, -(-n_tokens // block)),
        )


def _resolve_path(folder_uri: str, name: str) -> tuple[FileSystem, str]:
    scheme, _, rest = folder_uri.partition(":")
    fs, path = FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
    return fs, f"{path}/{name}"


def _write(
    folder_uri: str, code: HuffmanCode, block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"{SHARDS}/{TaskContext.get().partitionId():07d}-{uuid4().hex}.huff"
    fs, path = _resolve_path(folder_uri, name)
    with fs.open_output_stream(path) as file:
        doc_ids, n_tokens = write_shard(
            file, chain([first_batch], batches), code, block
        )
    yield [name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [n_tokens.sum()]


def _read_shards(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _resolve_path(folder_uri, entry["file"])
        with fs.open_input_file(path) as file:
            reader = ShardReader(file)
            for doc_slice, ids in reader.documents():
                n_tokens = reader.n_tokens[doc_slice]
                packed_ids = to_binary_column(
                    ids.astype(ID, copy=False), lengths_to_offsets(n_tokens)
                )
                yield reader.doc_ids[doc_slice], entry["start"] + reader.offsets[
                    doc_slice
                ], n_tokens, packed_ids
