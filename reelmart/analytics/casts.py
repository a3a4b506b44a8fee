"""Graph analytics on the co-star network, in which actors are linked by shared films."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from reelmart.operators import graphs
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop


def known_roles(shop: Shop) -> DataFrame:
    """Return (`actor_id`, `film_id`) pairs with valid foreign keys, materialized for reuse."""
    roles = shop.film_actors.join(shop.actors, "actor_id", "left_semi")
    roles = roles.join(shop.films, "film_id", "left_semi")
    return materialize(roles.select("actor_id", "film_id"), "roles")


def find_costar_groups(shop: Shop) -> DataFrame:
    """Assign each actor to a connected component of the co-star graph."""
    actors = shop.actors.select(col("actor_id").alias("member"))
    components = graphs.connected_components(actors, _get_actor_film_edges(shop))
    return components.withColumnRenamed("member", "actor_id")


def compute_costar_distances(shop: Shop) -> DataFrame:
    """Compute each actor's shortest distance, in co-star hops, to the actor with the most films."""
    edges = _get_actor_film_edges(shop)
    actors = shop.actors.select(col("actor_id").alias("member"))
    film_counts = actors.join(edges.groupBy("member").count(), "member", "left")
    top_actor = film_counts.orderBy(desc("count"), "member").first()
    start_actor_id = lit(top_actor and top_actor["member"]).cast("long")
    distances = graphs.shortest_distances(
        actors.where(col("member") == start_actor_id), edges
    )
    return actors.join(distances, "member", "left").select(
        col("member").alias("actor_id"),
        start_actor_id.alias("start_actor_id"),
        "distance",
    )


def compute_actor_pagerank(shop: Shop, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank for each actor with at least one film."""
    ranks = graphs.page_rank(_get_actor_film_edges(shop), iterations, damping)
    return ranks.toDF("actor_id", "film_count", "influence")


def _get_actor_film_edges(shop: Shop) -> DataFrame:
    return known_roles(shop).toDF("member", "hub")
