"""Recommend films by popularity within the groups that a customer rents from.

A group (the `shelf` column) is a category at a store, a category across the chain, a whole store,
or the whole chain. Within a group, a film's score is the customer's affinity for the group times
the film's share of its renters. The final score is the maximum over groups, so the top k unseen
films are among the top k unseen films of each group. Scanning each group to that depth gives exact
results at a cost that scales with the customer's history, whereas a dense model would score every
customer against every film.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.functions.text import distinct_category_names
from reelmart.operators.joins import lookup_join
from reelmart.operators.running import preceding_sum, with_running_aggregates
from reelmart.routines.loans import film_rentals
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop

# Affinity added per rental for the broader groups, relative to 1 for a category at a store.
BROAD_GROUP_WEIGHT = 0.5
CHAIN_WEIGHT = 0.1

# Pseudo-count added to each group's renter total to dampen scores from sparse groups.
GROUP_PRIOR = 10

RANKS_PER_BLOCK = 1_000
CUSTOMER_FILM_KEY = ["customer_id", "film_id"]


def recommend_films(shop: Shop, cut_off: date, k: int) -> DataFrame:
    """Return each customer's top `k` unseen films. Both must have rentals before `cut_off`."""
    history = materialize(
        film_rentals(shop)
        .where(col("rental_date") < timestamp_ntz_literal(cut_off))
        .join(shop.rental_customers, "customer_id", "left_semi")
        .groupBy(*CUSTOMER_FILM_KEY)
        .agg(F.min("store_id").alias("store_id")),
        "history",
    )
    interactions = _build_group_interactions(history, shop.films)
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "film_id")
    return (
        _get_candidate_ranks(interactions, k)
        .join(_rank_films_by_group(interactions), ["shelf", "place"])
        .groupBy(*CUSTOMER_FILM_KEY)
        .agg(F.max(col("liking") * col("share")).alias("score"))
        .join(history, CUSTOMER_FILM_KEY, "left_anti")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("position"),
            "film_id",
            "score",
        )
        .where(col("position") <= k)
    )


def _build_group_interactions(history: DataFrame, films: DataFrame) -> DataFrame:
    """Explode each customer-film pair into one row per group (`shelf`), with its `weight`."""

    def build_group(weight: float, *keys: Column | str) -> Column:
        return struct(xxhash64(*keys).alias("shelf"), lit(weight).alias("weight"))

    names = coalesce(distinct_category_names(), array().cast("array<string>")).alias(
        "names"
    )
    groups = concat(
        transform("names", lambda name: build_group(1.0, "store_id", name)),
        transform("names", lambda name: build_group(BROAD_GROUP_WEIGHT, name)),
        array(
            build_group(BROAD_GROUP_WEIGHT, "store_id"),
            build_group(CHAIN_WEIGHT, lit(True)),
        ),
    )
    interactions = lookup_join(history, films.select("film_id", names), ["film_id"])
    return interactions.select(*CUSTOMER_FILM_KEY, inline(groups))


def _rank_films_by_group(interactions: DataFrame) -> DataFrame:
    """Return each film's zero-based rank (`place`) and `share` of renters within each group."""
    renter_counts = materialize(
        interactions.groupBy("shelf", "film_id").count(), "shelves"
    )
    totals = renter_counts.groupBy("shelf").agg(
        (F.sum("count") + GROUP_PRIOR).alias("total")
    )
    ranked = with_running_aggregates(
        renter_counts,
        ["shelf"],
        [desc("count"), "film_id"],
        ahead=preceding_sum(lit(1)),
    )
    rank = zeroifnull("ahead")
    share = col("count") / col("total")
    film_ranks = lookup_join(ranked, totals, ["shelf"]).withColumns(
        {"place": rank, "share": share}
    )
    return materialize(
        film_ranks.select("shelf", "place", "film_id", "share"), "charts"
    )


def _get_candidate_ranks(interactions: DataFrame, k: int) -> DataFrame:
    """Generate enough ranks per customer and group to cover `k` unseen films."""
    affinities = interactions.groupBy("customer_id", "shelf").agg(
        (count("*") * F.max("weight")).alias("liking"),
        (count("*") + k - 1).alias("last"),
    )
    # Customers who have seen most films need many ranks, so repartition by block to limit skew.
    blocks = explode(sequence(lit(0), "last", lit(RANKS_PER_BLOCK)))
    ranks = explode(
        sequence("block", least(col("block") + RANKS_PER_BLOCK - 1, "last"))
    )
    num_partitions = int(
        interactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = affinities.withColumn("block", blocks).repartition(
        num_partitions, "customer_id", "block"
    )
    return repartitioned.select("customer_id", "shelf", "liking", ranks.alias("place"))
