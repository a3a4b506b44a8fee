"""Score texts with a smoothed n-gram model whose counts are read from a Bloom filter."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from reelmart.llm.common.arrays import (
    to_binary_column,
    unpack_binary_column,
    lengths_to_offsets,
    run_starts,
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
    select_document_bytes,
    map_batches,
    split_batches,
)
from reelmart.llm.common.tiles import map_tiles
from reelmart.llm.quality.bloom import LEVEL_COUNTS
from reelmart.llm.quality.ngram_counts import (
    LoadedShards,
    NgramModel,
    compute_ngram_keys,
    get_shard_ids,
    valid_ngram_mask,
)

MAX_BROADCAST_BYTES = 256 << 20

# For models too large to broadcast, texts are grouped into bundles of about BUNDLE_BYTES. A task
# looks up about BUNDLES_PER_TILE bundles' worth of keys at a time.
BUNDLE_BYTES = 4 << 20
BUNDLES_PER_TILE = 2

# Witten-Bell smoothing weights the lower-order estimate by the context's number of distinct
# successors. That number is approximated with Heaps' law: factor * count ** exponent.
HEAPS_FACTOR = 12.0
HEAPS_EXPONENT = 0.7

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class _Smoothing:
    order: int
    train_tokens: int
    vocabulary: int

    def scores(
        self, lengths: np.ndarray, levels: np.ndarray, counts: np.ndarray
    ) -> Columns:
        """Compute per-text score columns from the lookup results for `compute_ngram_keys` keys."""
        levels = levels.reshape(-1, self.order).copy()
        unigram_counts = counts.reshape(-1, self.order)[:, 0]
        is_valid = valid_ngram_mask(lengths, self.order)
        denominator = self.train_tokens + self.vocabulary + 1
        probabilities = np.minimum((LEVEL_COUNTS[levels[:, 0]] + 1) / denominator, 1)
        for length in range(1, self.order):
            suffix_levels = levels[:, length - 1]
            context_levels = np.roll(suffix_levels, 1) * is_valid[:, length]
            # An n-gram is never more frequent than its prefix or suffix, which rules out many false positives.
            levels[:, length] = np.minimum(
                levels[:, length], np.minimum(context_levels, suffix_levels)
            )
            successors = (HEAPS_FACTOR * np.maximum(LEVEL_COUNTS, 1) ** HEAPS_EXPONENT)[
                context_levels
            ]
            ngram_counts = LEVEL_COUNTS[levels[:, length]]
            probabilities = (ngram_counts + successors * probabilities) / (
                LEVEL_COUNTS[context_levels] + successors
            )
        metrics = (
            unigram_counts > 0,
            np.log10((unigram_counts + 1) / denominator),
            np.log10(probabilities),
        )
        return lengths, *(
            np.add.reduceat(metric, lengths_to_offsets(lengths)[:-1])
            for metric in metrics
        )


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the model's log10 probability of the whole text. `base_score` is a baseline from an
    add-one unigram model on exact counts; `n_known` counts tokens seen in training.

    A model of up to `max_broadcast_bytes` is broadcast, which avoids a shuffle. For larger models,
    the lookup keys are shuffled to their shards instead. Both strategies give the same scores.

    A null or empty text consists of just the end token. Duplicate rows and null ids are scored
    normally. A model trained on no data scores every text 0, and an empty input returns no rows.
    """
    smoothing = _Smoothing(model.order, model.train_tokens, model.vocabulary)
    score_fn = (
        _score_by_broadcast
        if model.size_bytes <= max_broadcast_bytes
        else _score_by_shard_lookup
    )
    return score_fn(select_document_bytes(docs), model, smoothing)


def _score_by_broadcast(
    docs: DataFrame, model: NgramModel, smoothing: _Smoothing
) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        LoadedShards.from_model(model)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            keys, lengths = compute_ngram_keys(batch["text"], smoothing.order)
            yield batch["doc_id"], *smoothing.scores(
                lengths, *broadcast_shards.value.look_up(keys.ravel())
            )

    return map_batches(docs, score_batches, _SCORES_SCHEMA)


def _score_by_shard_lookup(
    docs: DataFrame, model: NgramModel, smoothing: _Smoothing
) -> DataFrame:
    """Score texts in hash-partitioned bundles, looking up each distinct n-gram once per bundle.

    Each request lists its keys in sorted order, so the responses can omit them.
    """
    order = model.order
    shards = model.shards
    schema = ddl_to_arrow_schema(_SCORES_SCHEMA)
    total_bytes = docs.agg(zeroifnull(F.sum(F.length("text")))).first()[0]
    bundle_id = pmod(xxhash64("doc_id", "text"), lit(total_bytes // BUNDLE_BYTES + 1))
    bundles = docs.withColumn("bundle", bundle_id).groupBy("bundle")

    def build_requests(texts: pa.Table) -> pa.Table:
        keys = np.sort(compute_ngram_keys(texts["text"], order)[0].ravel())
        keys = keys[run_starts(keys)]
        shard_ids = get_shard_ids(keys, shards)
        starts = run_starts(shard_ids)
        bundle_ids = np.full(len(starts), texts["bundle"][0].as_py())
        packed_keys = pack_sorted(keys, np.append(starts, len(keys))).cast(pa.binary())
        return pa.table(
            {"node": bundle_ids, "shard": shard_ids[starts], "keys": packed_keys}
        )

    def look_up_keys(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in pairwise(tile_offsets):
            requests_start = start + batch["resident"][start].as_py()
            shard_rows = batch[start:requests_start]
            requests = batch[requests_start:end]
            keys, offsets = unpack_sorted(requests["keys"])
            levels, counts = LoadedShards.from_rows(shard_rows, shards).look_up(keys)
            results = to_binary_column(levels, offsets), pack_small(counts, offsets)
            yield requests["node"], requests["shard"], *results

    def score_bundle(texts: pa.Table, responses: pa.Table) -> pa.Table:
        keys, lengths = compute_ngram_keys(texts["text"], order)
        _, inverse = np.unique(keys.ravel(), return_inverse=True)
        responses = responses.sort_by("shard")
        levels = unpack_binary_column(responses["levels"].combine_chunks(), np.uint8)[0]
        counts = unpack_small(responses["counts"].combine_chunks())[0]
        scores = smoothing.scores(lengths, levels[inverse], counts[inverse])
        return pa.table([texts["doc_id"], *scores], schema)

    requests_df = bundles.applyInArrow(
        build_requests, "node long, shard long, keys binary"
    )
    is_request = col("keys").isNotNull()
    entries_df = requests_df.unionByName(model.table, allowMissingColumns=True).fillna(
        {"node": 0}
    )
    tile_columns = {
        "bucket": col("shard"),
        "resident": ~is_request,
        "visitor": is_request,
    }
    response_schema = "asker long, shard long, levels binary, counts binary"
    # Scale the tile size with the shard count, since more shards mean fewer keys per request.
    responses_df = map_tiles(
        entries_df.withColumns(tile_columns),
        look_up_keys,
        response_schema,
        BUNDLES_PER_TILE * shards,
    )
    return bundles.cogroup(responses_df.groupBy("asker")).applyInArrow(
        score_bundle, _SCORES_SCHEMA
    )
