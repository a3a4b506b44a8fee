"""Approximate nearest neighbor search by inner product, using a sharded graph index."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from reelmart.llm.common.arrays import (
    to_list_column,
    to_matrix_column,
    to_padded_matrix,
    concat_ranges,
    rank_within_runs,
)
from reelmart.llm.common.tasks import Columns, ddl_to_arrow_schema, ship_library
from reelmart.llm.common.vectors import validate_vectors, rescale_vectors
from reelmart.llm.search.graph import SEARCHES_PER_BATCH, Graph, GraphConfig
from reelmart.sources.scratch import materialize

# Small shards build in parallel, but every query must search every shard. Shard size and count
# therefore both grow with the square root of the row count, up to the per-shard memory limit.
MIN_SHARD_ROWS = 8192
SHARD_GROWTH = 1024
MAX_SHARD_COMPONENTS = 8_000_000

MIN_BEAM = 96
RECALL = 0.96
CALIBRATION_QUERIES = 48

_NODES_SCHEMA = "shard long, node int, ids array<long>, vector array<double>, edges array<int>, entry boolean"
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. `nodes` has one row per shard and distinct vector, with its `ids`."""

    nodes: DataFrame
    shards: int
    shard_rows: int


def build_index(
    embeddings: DataFrame,
    config: GraphConfig = GraphConfig(),
    shard_rows: int | None = None,
) -> GraphIndex:
    """Build and materialize an index with one graph per shard of about `shard_rows` rows.

    Rows are hash-partitioned by id, so clusters of similar vectors are spread across all shards.
    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vectors = _deduplicate_by_id(embeddings)
    num_rows, dimensions = embeddings.agg(count("*"), F.max(size("embedding"))).first()
    if shard_rows is None:
        max_rows = MAX_SHARD_COMPONENTS // max(dimensions or 0, config.capacity)
        shard_rows = min(
            max(math.isqrt(num_rows * SHARD_GROWTH), MIN_SHARD_ROWS), max_rows + 1
        )
    num_shards = max(math.ceil(num_rows / shard_rows), 1)
    schema = ddl_to_arrow_schema(_NODES_SCHEMA)

    def build_shard(shard: pa.Table) -> pa.Table:
        return pa.table(list(_build_shard_index(shard, config)), schema)

    ship_library(embeddings.sparkSession)
    sharded_df = vectors.withColumn("shard", _hash_to_group(num_shards))
    partitioned_df = sharded_df.repartition(
        _choose_num_partitions(embeddings, num_shards), "shard"
    )
    nodes = partitioned_df.groupBy("shard").applyInArrow(build_shard, _NODES_SCHEMA)
    return GraphIndex(materialize(nodes, "graph"), num_shards, shard_rows)


def find_nearest_neighbors(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    recall: float = RECALL,
    min_beam: int = MIN_BEAM,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Every block of queries is run against every shard. The beam width is first increased until a
    sample of the queries reaches `recall` relative to brute force. Candidates are then rescored
    with the exact double-precision inner product of the original vectors; ties go to the lower id.

    Self-matches (same id) are excluded. Queries are validated and deduplicated like indexed rows,
    and shorter vectors are treated as zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_blocks = max(math.ceil(queries.count() / (block_rows or index.shard_rows)), 1)
    query_blocks = _deduplicate_by_id(queries).withColumn(
        "block", _hash_to_group(num_blocks)
    )
    query_blocks = query_blocks.withColumn("shard", _explode_group_ids(index.shards))
    nodes = index.nodes.withColumn("block", _explode_group_ids(num_blocks))
    schema = ddl_to_arrow_schema(_MATCHES_SCHEMA)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        return pa.table(
            list(_search_shard(shard, block, k, recall, max(min_beam, k + 1))), schema
        )

    ship_library(queries.sparkSession)
    num_partitions = _choose_num_partitions(queries, index.shards * num_blocks)
    keys = ("shard", "block")
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (nodes, query_blocks)
    )
    matches = left.cogroup(right).applyInArrow(search, _MATCHES_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(col("rank") <= k)


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    valid_df = validate_vectors(embeddings).dropna()
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_to_group(num_groups: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_groups))


def _explode_group_ids(num_groups: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_groups - 1)))


def _choose_num_partitions(df: DataFrame, num_groups: int) -> int:
    """Choose an explicit partition count. Groups are small in bytes, so Spark would coalesce them."""
    return min(
        8 * num_groups,
        max(num_groups, 8 * df.sparkSession.sparkContext.defaultParallelism),
    )


def _to_padded_matrix(
    column: pa.ChunkedArray, dtype: type, fill_value: int = 0
) -> np.ndarray:
    lists = column.combine_chunks()
    return to_padded_matrix(
        lists, lists.value_lengths().to_numpy().max(), dtype, fill_value
    )


def _build_shard_index(shard: pa.Table, config: GraphConfig) -> Columns:
    ids = shard["vec_id"].to_numpy()
    vectors, row_to_node, id_counts = np.unique(
        _to_padded_matrix(shard["vector"], np.float64),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    graph = Graph.build(vectors, config)
    node_ids = np.arange(len(vectors))
    is_valid_edge = graph.edges < len(vectors)
    return (
        shard["shard"][: len(vectors)],
        node_ids,
        to_list_column(ids[np.lexsort((ids, row_to_node))], id_counts),
        to_matrix_column(vectors),
        to_list_column(graph.edges[is_valid_edge], is_valid_edge.sum(axis=1)),
        np.isin(node_ids, graph.entries),
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, recall: float, beam_width: int
) -> Columns:
    shard, block = shard.sort_by("node"), block.sort_by("vec_id")
    graph = Graph(
        _to_padded_matrix(shard["edges"], np.int32, len(shard)),
        np.flatnonzero(shard["entry"]),
    )
    vectors, queries = (
        _to_padded_matrix(table["vector"], np.float64) for table in (shard, block)
    )
    common_dims = min(vectors.shape[1], queries.shape[1])
    vectors, queries = vectors[:, :common_dims], queries[:, :common_dims]
    scaled_vectors = rescale_vectors(vectors, axis=None).astype(np.float32)
    scaled_queries = rescale_vectors(queries).astype(np.float32)
    sample = scaled_queries[:: len(scaled_queries) // CALIBRATION_QUERIES + 1]
    while (
        beam_width < len(scaled_vectors)
        and graph.recall(scaled_vectors, sample, beam_width, k + 1) < recall
    ):
        beam_width += beam_width // 2
    ids = shard["ids"].combine_chunks()
    query_ids = block["vec_id"].to_numpy()
    results = []
    for start in range(0, len(queries), SEARCHES_PER_BATCH):
        batch_slice = slice(start, start + SEARCHES_PER_BATCH)
        candidates, _ = graph.beam_search(
            scaled_vectors, scaled_queries[batch_slice], beam_width
        )
        scores = np.array(
            [
                (vectors.take(nodes, axis=0, mode="clip") * query).sum(axis=1)
                for nodes, query in zip(candidates, queries[batch_slice], strict=True)
            ]
        )
        is_valid = candidates < len(shard)
        repeated_query_ids = np.repeat(query_ids[batch_slice], is_valid.sum(axis=1))
        results.append(
            _top_k_ids(
                repeated_query_ids, candidates[is_valid], scores[is_valid], ids, k
            )
        )
    return [np.concatenate(column) for column in zip(*results, strict=True)]


def _top_k_ids(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    ids: pa.ListArray,
    k: int,
) -> Columns:
    """Expand scored nodes to vector ids and keep the top `k` per query, excluding self-matches."""
    offsets = ids.offsets.to_numpy()
    # Ids are sorted within a node and ties go to the lower id, so only the first k + 1 can qualify.
    id_counts = np.minimum(np.diff(offsets)[nodes], k + 1)
    candidate_ids = ids.values.to_numpy()[concat_ranges(offsets[nodes], id_counts)]
    query_ids = np.repeat(query_ids, id_counts)
    scores = np.repeat(scores, id_counts)
    order = np.lexsort((candidate_ids, -scores, query_ids))
    order = order[candidate_ids[order] != query_ids[order]]
    top_k = order[rank_within_runs(query_ids[order]) < k]
    return query_ids[top_k], candidate_ids[top_k], scores[top_k]
