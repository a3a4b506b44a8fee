"""Connected components of the near-duplicate graph."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from reelmart.llm.common.arrays import to_numpy_columns, splitmix64
from reelmart.llm.common.tasks import Columns, map_batches
from reelmart.operators.joins import broadcast_if_small, lookup_join
from reelmart.sources.scratch import LoopMaterializer, materialize

LINKS_PER_TASK = 500_000


def find_local_components(
    left: np.ndarray, right: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the given edges and the pseudo-randomly chosen component root of each.

    Linking each node to its root preserves connectivity with one edge per node.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    order = np.argsort(splitmix64(nodes, seed))
    nodes = nodes[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in the connected component of each `node`.

    `edges` has the columns `left` and `right`. `nodes` is read twice.
    """
    labels = _compute_component_labels(edges, links_per_task)
    if labels is None:
        return nodes.withColumn("component_id", col("first_id"))
    members = nodes.join(broadcast_if_small(labels), "node")
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    node_components = materialize(
        lookup_join(labels, component_ids, ["root"]).drop("root"), "components"
    )
    labeled = nodes.join(broadcast_if_small(node_components), "node", "left")
    return labeled.withColumn("component_id", coalesce("component_id", "first_id"))


def _compute_component_labels(
    edges: DataFrame, links_per_task: int
) -> DataFrame | None:
    """Map each connected `node` to its component's `root`. Return None if there are no edges.

    Each task finds the components of a bounded partition of the edges, and each node merges into
    the lowest-ranked root proposed by any task. Roots get new random ranks in each iteration, so
    the graph contracts by a constant factor even along chains. The last iteration is the one whose
    edges fit in a single task.
    """
    root_mappings = []
    materializer = LoopMaterializer(edges.sparkSession, "links")
    for seed in count():
        endpoints = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        edges = materializer.advance(
            edges.where("left != right").select(*endpoints).distinct()
        )
        num_tasks = math.ceil(edges.count() / links_per_task)
        if num_tasks == 1:
            root_mappings.append(
                materialize(
                    _propose_roots(edges.coalesce(1), seed).drop("rank"), "merges"
                )
            )
        if num_tasks <= 1:
            break
        candidate_roots = _propose_roots(
            edges.repartitionByRange(num_tasks, "left", "right"), seed
        )
        best_roots = candidate_roots.groupBy("node").agg(
            min_by("root", "rank").alias("root")
        )
        root_mappings.append(materialize(best_roots, "merges"))
        edges = _relabel(
            _relabel(edges, "left", root_mappings[-1]), "right", root_mappings[-1]
        )

    labels = root_mappings.pop() if root_mappings else None
    for root_mapping in reversed(root_mappings):
        labels = materialize(_relabel(root_mapping, "root", labels), "labels")
    return labels


def _propose_roots(edges: DataFrame, seed: int) -> DataFrame:
    return map_batches(
        edges,
        partial(_resolve_partition_roots, seed),
        "node long, root long, rank long",
    )


def _resolve_partition_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    if partition_batches := list(batches):
        left, right = to_numpy_columns(
            pa.concat_batches(partition_batches), "left", "right"
        )
        nodes, roots = find_local_components(left, right, seed)
        yield nodes, roots, splitmix64(roots, seed) >> 1


def _relabel(df: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    lookup = root_mapping.select(col("node").alias(column), col("root").alias("_root"))
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
