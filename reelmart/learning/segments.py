"""Cluster customers by the categories they rent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, greatest, lit, struct

from reelmart.functions.text import distinct_category_names
from reelmart.learning.kmeans import cluster_profiles
from reelmart.operators.joins import lookup_join
from reelmart.routines.loans import film_rentals
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop


def segment_customers_by_taste(shop: Shop, num_segments: int) -> DataFrame:
    """Return each renter's top category, k-means segment, and squared distance to its centroid.

    A customer's profile is the share of each category name in their rentals.
    """
    shares = materialize(_compute_category_shares(shop), "tastes")
    clusters = cluster_profiles(
        shares.withColumnRenamed("customer_id", "member"), num_segments
    )
    assignments = materialize(clusters.toDF("customer_id", "segment"), "segments")

    member_shares = shares.join(assignments, "customer_id")
    segment_sizes = assignments.groupBy("segment").count()
    centroids = (
        member_shares.groupBy("segment", "name")
        .agg(F.sum("share").alias("sum"))
        .join(segment_sizes, "segment")
        .select("segment", "name", (col("sum") / col("count")).alias("mean"))
    )
    share, mean = col("share"), col("mean")
    # |p - m|^2 = |m|^2 + sum(p * (p - 2m)), so the sum needs only the customer's own categories.
    squared_norms = centroids.groupBy("segment").agg(F.sum(mean * mean).alias("norm"))
    return (
        lookup_join(member_shares, centroids, ["segment", "name"])
        .groupBy("customer_id", "segment")
        .agg(
            F.min(struct(-col("rentals"), "name"))["name"].alias("top_category"),
            F.sum(share * (share - 2 * mean)).alias("own_part"),
        )
        .join(broadcast(squared_norms), "segment")
        .select(
            "customer_id",
            "top_category",
            "segment",
            greatest(col("norm") + col("own_part"), lit(0.0)).alias("squared_distance"),
        )
    )


def _compute_category_shares(shop: Shop) -> DataFrame:
    counts = (
        film_rentals(shop, distinct_category_names().alias("names"))
        .select("customer_id", explode("names").alias("name"))
        .groupBy("customer_id", "name")
        .agg(count("*").alias("rentals"))
        .join(shop.rental_customers, "customer_id", "left_semi")
    )
    totals = counts.groupBy("customer_id").agg(F.sum("rentals").alias("total"))
    share = col("rentals") / col("total")
    return (
        lookup_join(counts, totals, ["customer_id"])
        .withColumn("share", share)
        .drop("total")
    )
