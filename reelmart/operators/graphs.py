"""Graph algorithms over bipartite membership tables.

A membership table has the columns `member` and `hub`, such as an actor and a film, or an account
and an email address. Members that share a hub are neighbors. Traversals go through the hubs, so a
hub with n members costs n rows rather than n^2 pairs. Each step is an aggregation with map-side
combining or a join that Spark can split, and its result is materialized before the next step.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.rowsets import union_all
from reelmart.sources.scratch import LoopMaterializer, materialize

CHECKPOINT_INTERVAL = 5


def connected_components(members: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find the connected component of each `member` in `members`.

    Returns `member`, `group_id` (the smallest member in the component) and `group_size`.
    """
    hub_representatives = (
        memberships.groupBy("hub")
        .agg(F.min("member").alias("right"), F.count("*").alias("size"))
        .where(col("size") > 1)
    )
    edges = lookup_join(memberships, hub_representatives, ["hub"]).select(
        col("member").alias("left"), "right"
    )
    labeled = members.select("member", col("member").alias("label"))
    if (labels := _component_labels(edges)) is not None:
        labeled = materialize(_relabel(labeled, "label", labels), "components")
    components = labeled.groupBy("label").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(labeled, components, ["label"]).drop("label")


def shortest_distances(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the shortest distance, in hubs, from any `member` in `sources` to each reachable one.

    Runs a breadth-first search whose levels alternate between members and hubs. Each neighbor of
    the frontier is either in the previous level or unvisited, so no visited set is needed. Each
    level is materialized, so Spark knows when it is small and then only scans the memberships.
    """
    frontier = materialize(sources.select("member"), "frontier")
    levels = [frontier]
    src_col, dst_col = "member", "hub"
    while not frontier.isEmpty():
        neighbors = (
            memberships.join(frontier, src_col, "left_semi").select(dst_col).distinct()
        )
        if len(levels) > 1:
            neighbors = neighbors.join(levels[-2], dst_col, "left_anti")
        frontier = materialize(neighbors, "frontier")
        levels.append(frontier)
        src_col, dst_col = dst_col, src_col
    return union_all(
        level.withColumn("distance", lit(distance))
        for distance, level in enumerate(levels[::2])
    )


def page_rank(memberships: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank for the member-to-hub-to-member random walk.

    Returns `member`, its degree as `hubs`, and `score`. The scores sum to 1.
    """
    degrees = memberships.groupBy("member").agg(F.count("*").alias("hubs"))
    uniform_score = 1.0 / max(degrees.count(), 1)
    scores = degrees.withColumn("score", lit(uniform_score))
    materializer = LoopMaterializer(memberships.sparkSession, "scores")
    for iteration in range(1, iterations + 1):
        member_contribs = scores.select(
            "member", (col("score") / col("hubs")).alias("share")
        )
        outgoing = lookup_join(memberships, member_contribs, ["member"])
        hub_contribs = outgoing.groupBy("hub").agg(avg("share").alias("share"))
        incoming = lookup_join(memberships, hub_contribs, ["hub"])
        scores = incoming.groupBy("member").agg(
            F.count("*").alias("hubs"),
            ((1 - damping) * uniform_score + damping * F.sum("share")).alias("score"),
        )
        # Iterations between checkpoints share one query plan, which shuffles the memberships once.
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materializer.advance(scores)
    return scores


def resolve_terminal_values(links: DataFrame) -> DataFrame:
    """For each `node`, follow `next` until it is null and return the terminal node's `value`.

    The links must be acyclic. Pointer jumping doubles the distance covered in each iteration, and
    resolved nodes are not advanced any further.
    """
    materializer = LoopMaterializer(links.sparkSession, "links")
    links = materializer.advance(links.select("node", "next", "value"))
    while not (unresolved := links.where(col("next").isNotNull())).isEmpty():
        successors = links.select(col("node").alias("via"), "next", "value")
        advanced = unresolved.select("node", col("next").alias("via")).join(
            successors, "via"
        )
        resolved = links.where(col("next").isNull())
        links = materializer.advance(resolved.unionByName(advanced.drop("via")))
    return links.drop("next")


def find_nodes_reaching(targets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `node` in `targets`, plus every node that can reach one by following `next`.

    Links may form cycles. Pointer jumping doubles the distance covered in each iteration, so even
    long chains converge quickly.
    """
    visited = materialize(targets.select("node"), "reached")
    materializer = LoopMaterializer(links.sparkSession, "links")
    while True:
        links = materializer.advance(links.select("node", "next").distinct())
        predecessors = (
            links.join(visited.toDF("next"), "next", "left_semi")
            .select("node")
            .distinct()
        )
        new_nodes = materialize(
            predecessors.join(visited, "node", "left_anti"), "reached"
        )
        if new_nodes.isEmpty():
            return visited
        visited = visited.unionByName(new_nodes)
        links = links.toDF("node", "via").join(links.toDF("via", "next"), "via")


def _component_labels(edges: DataFrame) -> DataFrame | None:
    """Map each `node` in `edges` to its component label, `target`. Return None without edges.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node takes two hops to the
    neighbor with the smallest hash and is merged into the node it reaches. Each iteration removes
    a constant fraction of the nodes, so even a long chain needs only O(log n) iterations.
    """
    mappings = []
    materializer = LoopMaterializer(edges.sparkSession, "edges")
    for seed in count():
        canonical_edges = edges.where(col("left") != col("right")).select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        edges = materializer.advance(canonical_edges.distinct())
        if edges.isEmpty():
            break
        min_neighbors = _smallest_neighbors(edges, seed)
        mappings.append(
            materialize(_relabel(min_neighbors, "target", min_neighbors), "merges")
        )
        edges = _relabel(_relabel(edges, "left", mappings[-1]), "right", mappings[-1])

    # Compose the mappings in reverse, smallest first, to keep the total work linear.
    labels = None
    for mapping in reversed(mappings):
        labels = mapping if labels is None else _relabel(mapping, "target", labels)
    return labels


def _smallest_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(side, lit(seed)).alias("hash"), col(side).alias("node"))
        for side in ("left", "right")
    ]
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), least(*endpoints).alias("best")
    )
    # xxHash64 is a bijection on 64-bit integers, so two nodes never tie.
    return candidates.groupBy("node").agg(
        min_by("best.node", "best.hash").alias("target")
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply the `node`-to-`target` mapping to `column`, leaving unmapped values unchanged."""
    targets = mapping.select(col("node").alias(column), col("target").alias("_target"))
    mapped = lookup_join(df, targets, [column], "left")
    return mapped.withColumn(column, coalesce("_target", column)).drop("_target")
