"""Count all n-grams of a corpus into a sharded log-frequency Bloom filter.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token,
which also serves as the context of the first word. An n-gram key is a 62-bit hash plus a low bit
that is set for unigrams. Keys are range-partitioned into equal-width shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull
from xxhash import xxh3_64_intdigest

from reelmart.llm.common.arrays import (
    unpack_binary_column,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)
from reelmart.llm.common.planes import (
    pack_small,
    pack_sorted,
    unpack_small,
    unpack_sorted,
)
from reelmart.llm.common.tasks import (
    Columns,
    ddl_to_arrow_schema,
    map_batches,
    split_batches,
    text_to_bytes,
)
from reelmart.llm.quality.bloom import build_filter, read_levels
from reelmart.sources.scratch import materialize

ORDER = 2
MIN_SHARDS = 512

# Allocate one shard per this many bytes of text for each n-gram order, to bound shard size.
TEXT_BYTES_PER_SHARD = 16 << 20

# Approximate number of n-grams that a task buffers before aggregating them.
NGRAMS_PER_BATCH = 4_000_000

# Words never contain whitespace, so none can collide with the end token.
_END_TOKEN = b"\n"
_SHARDS_SCHEMA = "shard long, cells binary, tokens binary, counts binary, total long"


@dataclass(frozen=True)
class NgramModel:
    """A materialized table with one row per shard, holding its Bloom filter and exact unigram counts."""

    table: DataFrame
    order: int
    shards: int
    train_tokens: int
    vocabulary: int
    size_bytes: int


@dataclass(frozen=True)
class LoadedShards:
    """Some or all shards of a model, loaded into memory."""

    cells: np.ndarray
    cell_offsets: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.RecordBatch, shards: int) -> Self:
        """Load shards from `rows` of the model table, which must be sorted by shard id."""
        cells, offsets = unpack_binary_column(rows["cells"], np.uint64)
        sizes = np.zeros(shards, np.int64)
        sizes[rows["shard"].to_numpy()] = np.diff(offsets)
        tokens, counts = (
            unpack_binary_column(rows[name], np.int64)[0]
            for name in ("tokens", "counts")
        )
        return cls(cells, lengths_to_offsets(sizes), tokens, counts)

    @classmethod
    def from_model(cls, model: NgramModel) -> Self:
        """Load all shards into preallocated arrays, fetching one partition at a time."""
        column_names = "cells", "tokens", "counts"
        sizes = np.zeros((model.shards, len(column_names)), np.int64)
        for shard_id, *lengths in model.table.select(
            "shard", *map(F.length, column_names)
        ).collect():
            sizes[shard_id] = lengths
        offsets = [lengths_to_offsets(column // 8) for column in sizes.T]
        cells, tokens, counts = arrays = [
            np.empty(bounds[-1], np.int64) for bounds in offsets
        ]
        for shard_id, *buffers in model.table.select(
            "shard", *column_names
        ).toLocalIterator():
            for array, bounds, buffer in zip(arrays, offsets, buffers, strict=True):
                array[bounds[shard_id] : bounds[shard_id + 1]] = np.frombuffer(
                    buffer, np.int64
                )
        return cls(cells.view(np.uint64), offsets[0], tokens, counts)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's Bloom filter level and, for unigrams, its exact count."""
        keys, inverse = np.unique(keys, return_inverse=True)
        shard_ids = get_shard_ids(keys, len(self.cell_offsets) - 1)
        starts = self.cell_offsets[shard_ids]
        levels = read_levels(
            self.cells, keys, starts, self.cell_offsets[shard_ids + 1] - starts
        )
        counts = np.zeros(len(keys), np.int64)
        if len(self.tokens):
            unigram_indices = np.flatnonzero(keys & 1)
            positions = np.searchsorted(self.tokens, keys[unigram_indices]) % len(
                self.tokens
            )
            counts[unigram_indices] = self.counts[positions] * (
                self.tokens[positions] == keys[unigram_indices]
            )
        return levels[inverse], counts[inverse]


def train_ngram_model(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count every n-gram of up to `order` tokens in every row, without pruning.

    Null texts are treated as empty and contribute only the end token. Rows are not deduplicated.
    """
    if order < 1:
        raise ValueError("order must be positive")
    total_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    shards = max(MIN_SHARDS, math.ceil(total_bytes * order / TEXT_BYTES_PER_SHARD))
    partial_counts_df = map_batches(
        docs.select(text_to_bytes().alias("text")),
        partial(_preaggregate_ngrams, order, shards),
        "shard long, keys binary, counts binary",
    )
    schema = ddl_to_arrow_schema(_SHARDS_SCHEMA)

    def build_shard_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [[value] for value in _build_shard(batches)], schema=schema
        )

    shards_df = materialize(
        partial_counts_df.groupBy("shard").applyInArrow(
            build_shard_row, _SHARDS_SCHEMA
        ),
        "ngrams",
    )
    sum_columns = ["total", F.length("tokens"), F.length("cells")]
    num_tokens, key_bytes, cell_bytes = shards_df.agg(
        *(zeroifnull(F.sum(c)) for c in sum_columns)
    ).first()
    return NgramModel(
        shards_df, order, shards, num_tokens, key_bytes // 8, 2 * key_bytes + cell_bytes
    )


def compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `keys[token, n - 1]` for the n-gram ending at each token, and each text's token count."""
    hashes = [
        np.fromiter(
            map(xxh3_64_intdigest, chain(text.lower().split(), [_END_TOKEN])), np.uint64
        )
        for text in texts.to_pylist()
    ]
    columns = [np.concatenate(hashes)]
    for length in range(1, order):
        # np.roll wraps the last end token around, so the first text is also preceded by one.
        columns.append(splitmix64(np.roll(columns[-1], 1), length) ^ columns[0])
    keys = (np.column_stack(columns) >> 2 << 1).view(np.int64)
    keys[:, 0] |= 1
    return keys, np.array([len(tokens) for tokens in hashes])


def valid_ngram_mask(lengths: np.ndarray, order: int) -> np.ndarray:
    """Return a mask of the `compute_ngram_keys` n-grams that do not extend into the previous text."""
    return concat_ranges(1, lengths)[:, None] >= np.arange(order)


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> 31) * shards >> 32


def _preaggregate_ngrams(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts before the shuffle, emitting one row per shard on each flush."""
    buffered_keys = []

    def flush_counts() -> Columns:
        keys = np.concatenate(buffered_keys)
        buffered_keys.clear()
        keys.sort()
        starts = run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys))
        shard_ids = get_shard_ids(keys, shards)
        offsets = np.append(run_starts(shard_ids), len(keys))
        return (
            shard_ids[offsets[:-1]],
            pack_sorted(keys, offsets),
            pack_small(counts, offsets),
        )

    for batch in split_batches(batches):
        keys, lengths = compute_ngram_keys(batch["text"], order)
        buffered_keys.append(keys[valid_ngram_mask(lengths, order)])
        if sum(map(len, buffered_keys)) >= NGRAMS_PER_BATCH:
            yield flush_counts()
    if buffered_keys:
        yield flush_counts()


def _build_shard(batches: Iterator[pa.RecordBatch]) -> tuple:
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, unpack_sorted(batch["keys"])[0]])
        counts = np.concatenate([counts, unpack_small(batch["counts"])[0]])
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        keys, counts = keys[order[starts]], np.add.reduceat(counts[order], starts)
    is_unigram = keys & 1 == 1
    packed = (
        array.tobytes()
        for array in (build_filter(keys, counts), keys[is_unigram], counts[is_unigram])
    )
    return batch["shard"][0].as_py(), *packed, counts[is_unigram].sum()
