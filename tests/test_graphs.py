"""Test graph algorithms and cast network jobs against pure Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from reelmart.analytics import jobs
from reelmart.operators import graphs
from tests.comparison import query_duckdb, collect_sorted_rows
from tests.shops import read_rows, rows


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(0).sample(range(10, 5000), 400)
    edges = [(member, hub) for hub in range(399) for member in chain[hub : hub + 2]]
    members_df = spark.createDataFrame([(n,) for n in (*chain, 1, 2, 3)], "member long")
    memberships_df = spark.createDataFrame(
        [*edges, (2, -1), (3, -1)], "member long, hub long"
    )
    assert collect_sorted_rows(
        graphs.connected_components(members_df, memberships_df)
    ) == [
        (1, 1, 1),
        (2, 2, 2),
        (3, 2, 2),
        *((member, min(chain), 400) for member in sorted(chain)),
    ]


def test_converging_chains_resolve_to_same_terminal_value(spark):
    edges = [(n, n + 1, "on the way") for n in range(100)]
    edges += [(100, None, "end"), (200, 50, "joins"), (300, None, "alone")]
    resolved_df = graphs.resolve_terminal_values(
        spark.createDataFrame(edges, "node int, next int, value string")
    )
    assert collect_sorted_rows(resolved_df) == [
        *((n, "end") for n in (*range(101), 200)),
        (300, "alone"),
    ]


def test_costar_distance_matches_breadth_first_search(spark, awkward_shop):
    roles = query_duckdb(awkward_shop, "FROM known_roles")
    film_counts = Counter(actor for actor, _ in roles)
    source_actor = min(film_counts, key=lambda actor: (-film_counts[actor], actor))
    distances, frontier, depth = {}, {source_actor}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        films = {film for actor, film in roles if actor in frontier}
        frontier = {actor for actor, film in roles if film in films} - distances.keys()
        depth += 1
    actors = sorted(row["actor_id"] for row in read_rows(awkward_shop, "actors"))
    assert collect_sorted_rows(jobs.costar_distance(spark, awkward_shop)) == [
        (actor, source_actor, distances.get(actor)) for actor in actors
    ]


def test_costar_distance_finds_shortest_path_in_cycle(spark, make_shop):
    nodes = range(31)
    source_dir = make_shop(
        actors=[{"actor_id": n} for n in nodes],
        films=[{"film_id": n} for n in nodes],
        film_actors=rows(
            "actor_id film_id", *((a % 31, n) for n in nodes for a in (n, n + 1))
        ),
    )
    assert collect_sorted_rows(jobs.costar_distance(spark, source_dir)) == [
        (n, 0, min(n, 31 - n)) for n in nodes
    ]


def test_actor_influence_matches_twenty_pagerank_iterations(spark, awkward_shop):
    roles = query_duckdb(awkward_shop, "FROM known_roles")
    film_counts = Counter(a for a, _ in roles)
    cast_sizes = Counter(f for _, f in roles)
    scores = dict.fromkeys(film_counts, 1 / len(film_counts))
    for _ in range(20):
        film_scores = defaultdict(float)
        for actor, film in roles:
            film_scores[film] += scores[actor] / film_counts[actor]
        scores = dict.fromkeys(film_counts, 0.15 / len(film_counts))
        for actor, film in roles:
            scores[actor] += 0.85 * film_scores[film] / cast_sizes[film]
    assert collect_sorted_rows(jobs.actor_influence(spark, awkward_shop)) == [
        (actor, film_counts[actor], pytest.approx(scores[actor], rel=1e-12))
        for actor in sorted(film_counts)
    ]


def test_empty_cast_network_returns_no_rows(spark, make_shop):
    source_dir = make_shop()
    assert jobs.costar_distance(spark, source_dir).isEmpty()
    assert jobs.actor_influence(spark, source_dir).isEmpty()
