"""A robust-pruned proximity graph over the vectors of one shard (Subramanya et al., 2019).

Points are inserted in batches of increasing size. A greedy search of the current graph finds
candidate neighbors for each point, and pruning keeps a diverse subset. Searches are vectorized
across a batch of queries.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from reelmart.llm.common.arrays import rank_within_runs
from reelmart.llm.common.vectors import normalize_vectors, rescale_vectors

SEARCHES_PER_BATCH = 256
EXPANSIONS_PER_STEP = 4
ENTRY_POINTS = 64
NORM_BIAS = 0.2

# A beam entry is packed into one integer that sorts best first: 32 bits of cost, the node id, and a
# flag that is set once the node is expanded. An empty slot sorts last and counts as expanded.
_EMPTY_BEAM_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Pruning keeps up to `degree` edges per node, chosen by a search with beam width `build_beam`.
    An edge is dropped if a selected neighbor is closer to its endpoint by a factor of `relaxation`.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2

    @property
    def capacity(self) -> int:
        """The maximum out-degree a node can have before it is pruned again."""
        return self.degree * 3 // 2


@dataclass
class Graph:
    """A proximity graph. Row i of `edges` is node i's adjacency list, padded with the node count."""

    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, config: GraphConfig) -> Self:
        """Build an inner-product search graph over distinct vectors, with every node reachable."""
        num_nodes = len(vectors)
        points = _transform_for_inner_product(vectors)
        # Augment the points so that query (p, 1) has the largest inner product with the one nearest to p.
        targets = np.column_stack([points, -0.5 * (points**2).sum(axis=1)])
        queries = np.column_stack([points, np.ones(num_nodes, np.float32)])
        order = np.random.default_rng(0).permutation(num_nodes)
        graph = cls(
            np.full((num_nodes, config.capacity), num_nodes, np.int32), order[:1]
        )
        num_inserted = 1
        while num_inserted < num_nodes:
            new_nodes = order[
                num_inserted : num_inserted
                + min(num_inserted // 4 + 1, SEARCHES_PER_BATCH)
            ]
            _, visited = graph.beam_search(
                targets, queries[new_nodes], config.build_beam
            )
            graph.edges[new_nodes] = robust_prune(points, new_nodes, visited, config)
            graph._link_back(points, new_nodes, config)
            num_inserted += len(new_nodes)
            graph.entries = order[: min(num_inserted, ENTRY_POINTS)]
        top_norm_nodes = np.argsort(
            -np.linalg.norm(rescale_vectors(vectors, axis=None), axis=1)
        )[:ENTRY_POINTS]
        graph.entries = np.union1d(graph.entries, top_norm_nodes)
        graph.entries = np.union1d(graph.entries, graph.unreachable())
        return graph

    def beam_search(
        self, targets: np.ndarray, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for the nodes whose targets have the largest inner product with each query.

        Returns the top `beam_width` nodes found and all expanded nodes, as one padded row per query.
        """
        num_nodes = len(self.edges)
        num_queries = len(queries)
        seen = np.zeros((num_queries, num_nodes + 1), bool)
        seen[:, self.entries] = seen[:, num_nodes] = True
        initial_entries = _encode_beam_entries(
            queries @ targets[self.entries].T, self.entries
        )
        beams = np.sort(
            np.hstack(
                [initial_entries, np.full((num_queries, beam_width), _EMPTY_BEAM_ENTRY)]
            )
        )[:, :beam_width]
        active, visited = np.arange(num_queries), []
        while len(active := active[(beams[active] & 1 == 0).any(axis=1)]):
            beam, rows = beams[active], np.arange(len(active))
            candidates = [beam]
            for _ in range(EXPANSIONS_PER_STEP):
                best_slots = (beam & 1).argmin(axis=1)
                selected = beam[rows, best_slots]
                beam[rows, best_slots] |= 1
                visited.append(np.full(num_queries, num_nodes))
                visited[-1][active] = np.where(
                    selected & 1, num_nodes, _decode_beam_nodes(selected)
                )
                neighbors = self.edges[_decode_beam_nodes(selected)]
                is_unseen = ~seen[active[:, None], neighbors]
                query_indices = np.repeat(active, is_unseen.sum(axis=1))
                nodes = neighbors[is_unseen]
                seen[query_indices, nodes] = True
                scores = np.einsum(
                    "ij,ij->i", targets.take(nodes, 0), queries.take(query_indices, 0)
                )
                candidates.append(np.full(neighbors.shape, _EMPTY_BEAM_ENTRY))
                candidates[-1][is_unseen] = _encode_beam_entries(scores, nodes)
            beams[active] = np.sort(np.hstack(candidates))[:, :beam_width]
        return np.minimum(_decode_beam_nodes(beams), num_nodes), np.column_stack(
            visited
        )

    def recall(
        self, targets: np.ndarray, queries: np.ndarray, beam_width: int, k: int
    ) -> float:
        """Return mean recall@k at this beam width, counting ties with the k-th best score as hits."""
        k = min(k, len(targets))
        scores = np.pad(queries @ targets.T, ((0, 0), (0, 1)), constant_values=-np.inf)
        retrieved_scores = np.take_along_axis(
            scores, self.beam_search(targets, queries, beam_width)[0], axis=1
        )
        is_top_k = retrieved_scores >= np.partition(scores, -k)[:, [-k]]
        return np.minimum(is_top_k.sum(axis=1), k).mean() / k

    def unreachable(self) -> np.ndarray:
        """Return the nodes that cannot be reached from any entry point."""
        reached = np.zeros(len(self.edges) + 1, bool)
        reached[-1] = True
        frontier = self.entries
        while len(frontier):
            reached[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~reached[frontier]]
        return np.flatnonzero(~reached)

    def _link_back(
        self, points: np.ndarray, new_nodes: np.ndarray, config: GraphConfig
    ) -> None:
        """Add reverse edges to the new nodes, and prune any neighbors that then exceed capacity."""
        num_nodes = len(self.edges)
        sources = np.repeat(new_nodes, config.capacity)
        destinations = self.edges[new_nodes].ravel()
        order = np.argsort(destinations, kind="stable")[
            : np.count_nonzero(destinations < num_nodes)
        ]
        nodes, rows = np.unique(destinations[order], return_inverse=True)
        slots = rank_within_runs(rows)
        reverse_edges = np.full((len(nodes), slots.max() + 1), num_nodes, np.int32)
        reverse_edges[rows, slots] = sources[order]
        merged = np.sort(np.hstack([self.edges[nodes], reverse_edges]))
        self.edges[nodes] = merged[:, : config.capacity]
        degrees = (merged < num_nodes).sum(axis=1)
        overflow_rows = np.argsort(-degrees)[
            : np.count_nonzero(degrees > config.capacity)
        ]
        for start in range(0, len(overflow_rows), SEARCHES_PER_BATCH // 4):
            batch = overflow_rows[start : start + SEARCHES_PER_BATCH // 4]
            candidates = merged[batch, : degrees[batch[0]]]
            self.edges[nodes[batch]] = robust_prune(
                points, nodes[batch], candidates, config
            )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Return the `Graph.edges` rows for `nodes`, selected from candidate rows with the same padding.

    Candidates are selected nearest first, skipping any that are closer to an already selected
    neighbor than to the node. Remaining slots go to candidates that pass only the relaxed rule.
    """
    num_nodes = len(points)
    rows = np.arange(len(nodes))
    displacements = (
        points.take(candidates, axis=0, mode="clip") - points[nodes][:, None]
    )
    dot_products = displacements @ displacements.transpose(0, 2, 1)
    sq_dists = np.einsum("ijj->ij", dot_products)
    is_available = candidates < num_nodes
    min_neighbor_sq_dists = np.full(candidates.shape, np.inf, np.float32)
    edges = np.full((len(nodes), config.capacity), num_nodes, np.int32)
    for slot in range(config.degree):
        passes_strict = is_available & (min_neighbor_sq_dists > sq_dists)
        passes_relaxed = is_available & (
            config.relaxation**2 * min_neighbor_sq_dists > sq_dists
        )
        is_eligible = np.where(
            passes_strict.any(axis=1, keepdims=True), passes_strict, passes_relaxed
        )
        nearest = np.where(is_eligible, sq_dists, np.inf).argmin(axis=1)
        edges[:, slot] = np.where(
            is_eligible[rows, nearest], candidates[rows, nearest], num_nodes
        )
        is_available[rows, nearest] = False
        neighbor_sq_dists = (
            sq_dists
            + sq_dists[rows, nearest][:, None]
            - 2 * dot_products[rows, nearest]
        )
        min_neighbor_sq_dists = np.minimum(min_neighbor_sq_dists, neighbor_sq_dists)
    return edges


def _transform_for_inner_product(vectors: np.ndarray) -> np.ndarray:
    """Rescale vectors for inner-product search, keeping directions and mapping larger norms to smaller radii.

    This moves high-norm vectors closer to all others, giving them the high in-degree they need as
    frequent top results. It is a mild form of the inversion of Zhou et al. (2019).
    """
    unit_vectors = normalize_vectors(vectors)
    log_norms = np.log(np.abs(vectors).max(axis=1)) - np.log(
        np.abs(unit_vectors).max(axis=1)
    )
    radii = np.exp(-NORM_BIAS * np.clip(log_norms - np.median(log_norms), -2, 2))
    return (unit_vectors * radii[:, None]).astype(np.float32)


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | nodes << 1


def _decode_beam_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
