"""Nearest-store lookup for customers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    hypot,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from reelmart.functions.geometry import wkb_coordinate
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop

STORES_PER_BLOCK = 1000


def find_nearest_stores(shop: Shop) -> DataFrame:
    """Return each customer's nearest store and the distances to it and to their home store.

    Distances are Euclidean, ties go to the lowest store ID, and missing coordinates yield nulls.
    The number of stores is small, so they are collected into array blocks for comparison. This
    avoids a cross join with one row per customer-store pair.
    """
    x, y = (wkb_coordinate(col("location"), axis) for axis in (0, 1))
    coordinates = shop.addresses.select("address_id", x.alias("x"), y.alias("y"))
    coordinates = materialize(coordinates, "places").dropna()
    stores = shop.stores.join(coordinates, "address_id").select(
        struct("store_id", "x", "y")
    )
    stores = materialize(stores.toDF("store"), "stores")
    block_count = max(math.ceil(stores.count() / STORES_PER_BLOCK), 1)
    block_id = pmod(F.hash("store.store_id"), lit(block_count)).alias("block")
    store_blocks = stores.groupBy(block_id).agg(collect_list("store").alias("stores"))

    def build_distance_struct(store: Column) -> Column:
        distance = hypot(col("x") - store["x"], col("y") - store["y"])
        return struct(distance.alias("distance"), store["store_id"].alias("store_id"))

    home_matches = F.filter(
        "trips", lambda candidate: candidate["store_id"] == col("store_id")
    )
    return (
        shop.rental_customers.join(coordinates, "address_id", "left")
        .withColumn("block", explode(sequence(lit(0), lit(block_count - 1))))
        .join(store_blocks, "block", "left")
        .withColumn(
            "trips",
            when(col("x").isNotNull(), transform("stores", build_distance_struct)),
        )
        .groupBy("customer_id", col("store_id").alias("home_store_id"))
        .agg(
            F.min(array_min("trips")).alias("nearest"),
            F.min(array_min(home_matches)).alias("home"),
        )
        .select(
            "customer_id",
            "home_store_id",
            col("nearest.store_id").alias("nearest_store_id"),
            col("nearest.distance").alias("nearest_distance"),
            col("home.distance").alias("home_distance"),
        )
    )
