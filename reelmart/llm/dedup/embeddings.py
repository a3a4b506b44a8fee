"""Near-duplicate embedding detection using cosine similarity and connected components."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.common.arrays import (
    to_binary_column,
    unpack_binary_column,
    to_matrix_column,
    to_numpy_columns,
    to_padded_matrix,
)
from reelmart.llm.common.tasks import Columns, ship_library
from reelmart.llm.common.tiles import map_tiles
from reelmart.llm.common.vectors import validate_vectors, rescale_vectors
from reelmart.llm.dedup.components import find_local_components, with_component_ids
from reelmart.llm.dedup.cross_polytope import PROBES, CrossPolytopeHash, visits
from reelmart.llm.dedup.crowds import (
    NO_CLUSTER,
    DenseClusters,
    split_buckets_by_cluster,
    link_within_clusters,
)
from reelmart.llm.dedup.sketches import (
    SKETCH_WORDS,
    pairwise_hamming_distances,
    max_hamming_distance,
    compute_sketches,
)
from reelmart.operators.joins import broadcast_if_small, lookup_join
from reelmart.sources.scratch import materialize

BLOCK_ROWS = 512

_CODES_SCHEMA = "keys array<long>, sketch binary"
_LINKS_SCHEMA = "node long, root long, partners long"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.9999,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the smallest reachable id) and `kept` per row.

    LSH generates candidate pairs, which are linked only if their double-precision cosine similarity
    is at least `threshold`. A pair exactly at the threshold becomes a candidate with probability
    `recall`, and closer pairs with higher probability. Identical vectors are hashed once and
    weighted by their count, and dense clusters are linked without pairwise comparison.

    Vectors that are null, zero or have a null or non-finite component are never linked. Shorter
    vectors are zero-padded. Duplicate rows are treated as separate vectors linked to each other. A
    row with a null id counts toward other rows' links but is never kept. Empty input gives no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    vectors = validate_vectors(embeddings)
    digest = struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    valid_df = vectors.where(col("vector").isNotNull()).withColumn("digest", digest)
    distinct_df = valid_df.groupBy("digest").agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    nodes = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    matches = materialize(_find_links(nodes, threshold, recall, block_rows), "links")

    links = matches.select(col("node").alias("left"), col("root").alias("right"))
    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = zeroifnull("partners") + col("copies") - 1
    components = with_component_ids(nodes.drop("vector"), links).join(
        neighbor_counts, "node", "left"
    )
    linked_df = lookup_join(valid_df, components, ["digest"]).select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_df = vectors.where(col("vector").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    is_kept = coalesce(col("vec_id") == col("component_id"), lit(False))
    return linked_df.union(invalid_df).withColumn("kept", is_kept)


def _find_links(
    nodes: DataFrame, threshold: float, recall: float, block_rows: int
) -> DataFrame:
    """Return rows of a linked `node`, a partial `partners` count and a `root` connected to it."""
    row_count, dimensions = nodes.agg(count("*"), F.max(size("vector"))).first()
    miss_rate = (1 - recall) / 2
    hashing = CrossPolytopeHash.tuned(
        row_count or 1, dimensions or 1, threshold, 1 - miss_rate
    )
    ship_library(nodes.sparkSession)
    codes = _apply_vector_udf(
        partial(_hash_vectors, hashing), hashing.dimensions, _CODES_SCHEMA
    ).alias("codes")
    hashed_df = (
        nodes.select("node", "copies", "vector", codes)
        .select("*", "codes.*")
        .drop("codes")
    )
    hashed_df = materialize(hashed_df, "hashed").withColumn("crowd", lit(NO_CLUSTER))

    def explode_probes(df: DataFrame) -> DataFrame:
        probes = df.select("*", posexplode("keys").alias("probe", "bucket"))
        roles = {"resident": col("probe") % PROBES == 0, "visitor": lit(True)}
        probes = probes.withColumns(roles)
        return split_buckets_by_cluster(probes) if len(clusters.centers) else probes

    bucketed_df = hashed_df.select("node", "vector", col("keys")[0].alias("bucket"))
    clusters = DenseClusters.find(
        bucketed_df, hashing.dimensions, threshold, block_rows
    )
    if len(clusters.centers):
        cluster_id = _apply_vector_udf(
            lambda vectors: pa.array(clusters.of(vectors)), hashing.dimensions, "long"
        )
        hashed_df = materialize(hashed_df.withColumn("crowd", cluster_id), "hashed")

    # Each vector probes many buckets, so prefilter on sketches before shuffling full vectors.
    prefilter = partial(
        _filter_by_sketch_distance, max_hamming_distance(threshold, miss_rate)
    )
    sketch_entries = explode_probes(hashed_df).select(
        "bucket", "node", "resident", "visitor", "sketch"
    )
    candidates = materialize(
        map_tiles(sketch_entries, prefilter, "node long", block_rows).distinct(),
        "suspects",
    )
    vector_entries = explode_probes(
        hashed_df.drop("sketch").join(
            broadcast_if_small(candidates), "node", "left_semi"
        )
    )
    verified_links = map_tiles(
        vector_entries, partial(_verify, hashing, threshold), _LINKS_SCHEMA, block_rows
    )
    return verified_links.unionByName(link_within_clusters(hashed_df))


def _apply_vector_udf(
    func: Callable[[np.ndarray], pa.Array], dimensions: int, return_type: str
) -> Column:
    def apply(vectors: pa.Array) -> pa.Array:
        return func(rescale_vectors(to_padded_matrix(vectors, dimensions, np.float64)))

    return arrow_udf(apply, return_type)("vector")


def _hash_vectors(hashing: CrossPolytopeHash, vectors: np.ndarray) -> pa.Array:
    keys = to_matrix_column(hashing.keys(vectors).reshape(len(vectors), -1))
    sketch = to_binary_column(
        compute_sketches(vectors).ravel(), np.arange(len(vectors) + 1) * SKETCH_WORDS
    )
    return pa.StructArray.from_arrays(
        [keys, sketch.cast(pa.binary())], ["keys", "sketch"]
    )


def _split_tiles_by_role(
    batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield each tile's build-side (`resident`) and probe-side (`visitor`) row indices."""
    roles = to_numpy_columns(batch, "resident", "visitor")
    for start, end in pairwise(tiles):
        yield [start + np.flatnonzero(role[start:end]) for role in roles]


def _filter_by_sketch_distance(
    limit: int, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Columns]:
    """Yield the nodes of candidate pairs whose sketches differ in at most `limit` bits."""
    sketches = unpack_binary_column(batch["sketch"], np.uint64)[0].reshape(
        -1, SKETCH_WORDS
    )
    is_candidate = np.zeros(len(batch), bool)
    for build_rows, probe_rows in _split_tiles_by_role(batch, tiles):
        is_near = (
            pairwise_hamming_distances(sketches[build_rows], sketches[probe_rows])
            <= limit
        ) & (build_rows[:, None] != probe_rows)
        is_candidate[build_rows[is_near.any(axis=1)]] = is_candidate[
            probe_rows[is_near.any(axis=0)]
        ] = True
    yield [batch["node"].filter(is_candidate)]


def _verify(
    hashing: CrossPolytopeHash,
    threshold: float,
    batch: pa.RecordBatch,
    tiles: np.ndarray,
) -> Iterator[Columns]:
    nodes, copies, cluster_ids, probe_numbers = to_numpy_columns(
        batch, "node", "copies", "crowd", "probe"
    )
    keys = (
        batch["keys"].flatten().to_numpy().reshape(len(batch), hashing.tables, PROBES)
    )
    vectors = rescale_vectors(
        to_padded_matrix(batch["vector"], hashing.dimensions, np.float64)
    )
    norms = np.linalg.norm(vectors, axis=1)
    # Links within a cluster are counted separately. Treat unclustered vectors as singletons.
    labels = np.where(
        cluster_ids == NO_CLUSTER, -1 - np.arange(len(batch)), cluster_ids
    )
    results = []
    for build_rows, probe_rows in _split_tiles_by_role(batch, tiles):
        cosines = (
            vectors[build_rows]
            @ vectors[probe_rows].T
            / np.outer(norms[build_rows], norms[probe_rows])
        )
        build_idx, probe_idx = np.nonzero(
            (cosines >= threshold) & (labels[build_rows, None] != labels[probe_rows])
        )
        if not len(build_idx):
            continue
        start = build_rows[0]
        table = probe_numbers[start] // PROBES
        build_idx, probe_idx = _deduplicate_candidate_pairs(
            build_rows[build_idx], probe_rows[probe_idx], nodes, keys[:, : table + 1]
        )
        members, roots = find_local_components(build_idx, probe_idx)
        src = np.concatenate([build_idx, probe_idx])
        dst = np.concatenate([probe_idx, build_idx])
        neighbor_counts = np.bincount(src - start, copies[dst])[members - start]
        results.append((nodes[members], nodes[roots], neighbor_counts.astype(np.int64)))
    if results:
        yield [np.concatenate(column) for column in zip(*results, strict=True)]


def _deduplicate_candidate_pairs(
    build_idx: np.ndarray, probe_idx: np.ndarray, nodes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that first collide in the last hash table of `keys`, in one direction only.

    This counts every link once without shuffling the pairs.
    """
    for table in range(keys.shape[1] - 1):
        build_keys = keys[build_idx, table]
        probe_keys = keys[probe_idx, table]
        is_new = ~(visits(probe_keys, build_keys) | visits(build_keys, probe_keys))
        build_idx = build_idx[is_new]
        probe_idx = probe_idx[is_new]
    is_canonical = (nodes[build_idx] < nodes[probe_idx]) | ~visits(
        keys[build_idx, -1], keys[probe_idx, -1]
    )
    return build_idx[is_canonical], probe_idx[is_canonical]
