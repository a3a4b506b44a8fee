"""Near-duplicate text detection using the Hamming distance between SimHash fingerprints."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, struct, xxhash64
from xxhash import xxh64_intdigest

from reelmart.llm.common.tasks import Columns, apply_text_udf
from reelmart.llm.dedup.components import with_component_ids
from reelmart.llm.dedup.pigeonhole import FINGERPRINT_BITS, find_hamming_links
from reelmart.operators.joins import broadcast_if_small, lookup_join
from reelmart.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Set bits are counted for this many shingles at a time, so that the counts fit in 16 bits.
SHINGLES_PER_BATCH = 60_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash: a signed integer with the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Every occurrence of a shingle
    counts. A text with too few words forms a single shingle, and one without words returns 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    for batch in batched(hashes, SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the hexadecimal `fingerprint` and `component_id` for each row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component; no link is missed. Null and empty texts have fingerprint
    0 and are linked like any other. Duplicate rows are preserved, a null id is never the
    `component_id` of a group with a non-null id, and empty input gives no rows.
    """
    grouped_df = _assign_duplicate_groups(
        docs, col("doc_id").cast("long"), shingle_words, max_distance
    )
    hex_fingerprint = lower(lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0"))
    return grouped_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns.

    Null ids sort last. Ties between rows with the same id are broken by a hash of the text.
    Texts are shuffled at most once, and not at all if few rows are dropped.
    """
    doc_id = col("doc_id").cast("long")
    row_key = struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("hash")
    )
    grouped_df = _assign_duplicate_groups(docs, row_key, shingle_words, max_distance)
    rows_by_key = grouped_df.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    )
    duplicate_keys = materialize(
        rows_by_key.count().where("count > 1 OR NOT stays"), "surplus"
    )
    keyed_df = docs.select(row_key.alias("doc_id"), struct("*").alias("row"))
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_keys), "doc_id", "left_anti"
    )
    if not (repeated_canonical_keys := duplicate_keys.where("stays")).isEmpty():
        exact_duplicates = keyed_df.join(
            broadcast_if_small(repeated_canonical_keys), "doc_id", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            exact_duplicates.dropDuplicates(["doc_id"])
        )
    return deduplicated_df.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, id_column: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    node = apply_text_udf(docs.sparkSession, compute_fingerprints, "node long")[
        "node"
    ].alias("node")
    fingerprints = materialize(
        docs.select(id_column.alias("doc_id"), node), "fingerprints"
    )
    # Deduplicate fingerprints so that each enters the self-join as a single node.
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")), "nodes"
    )
    components = with_component_ids(nodes, find_hamming_links(nodes, max_distance))
    return lookup_join(fingerprints, components, ["node"])
