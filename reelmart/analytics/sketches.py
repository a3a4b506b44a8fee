"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from reelmart.functions.dates import month_key, format_month_key, date_key_to_month_key
from reelmart.routines.loans import copy_rentals, film_rentals
from reelmart.sources.shop import Shop
from reelmart.warehouse.star import Star

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_PRECISION = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# A frequent-items sketch of this size has a count error below 0.03% of the row count.
MAX_TRACKED_FILMS = 10_000

# Frequent-items sketches are large, so pre-merge by bucket to spread each month across tasks.
MERGE_BUCKETS = 256


def renter_sketches(star: Star) -> DataFrame:
    """Compute the exact rental count and a HyperLogLog sketch of renters per month and store."""
    month = date_key_to_month_key("rental_date_id").alias("year_month")
    by_month_store = star.rentals().groupBy(month, "store_key")
    sketches = by_month_store.agg(
        count("*").alias("rental_count"),
        hll_sketch_agg("customer_key", HLL_PRECISION).alias("renters"),
    )
    return sketches.join(star.stores(), "store_key").drop("store_key")


def estimate_unique_renters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct renters per month and store from sketches, including 'all' rollups."""
    return (
        sketches.withColumn(
            "period", explode(array(format_month_key("year_month"), lit("all")))
        )
        .withColumn("store", explode(array(col("store_id").cast("string"), lit("all"))))
        .groupBy("period", "store")
        .agg(
            F.sum("rental_count").alias("rental_count"),
            hll_sketch_estimate(hll_union_agg("renters")).alias("unique_customers"),
        )
    )


def estimate_rental_time_quantiles(shop: Shop) -> DataFrame:
    """Estimate p50, p90 and p99 rental times in seconds per store and allowed rental duration."""
    returned_rentals = film_rentals(shop, "rental_duration").where(
        "return_date >= rental_date"
    )
    seconds = (col("return_date") - col("rental_date")).cast("long")
    duration_stats = returned_rentals.groupBy("store_id", "rental_duration").agg(
        count("*").alias("rental_count"),
        percentile_approx(seconds, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "found"
        ),
    )
    quantile_columns = {
        name: col("found")[index] for index, name in enumerate(QUANTILES)
    }
    return duration_stats.withColumns(quantile_columns).drop("found")


def find_popular_films(shop: Shop, min_share: float) -> DataFrame:
    """Find films that account for at least `min_share` of a month's rentals.

    The threshold is lowered by the sketch's maximum error to avoid false negatives.
    """
    max_error = 3 / MAX_TRACKED_FILMS
    if min_share <= 2 * max_error:
        raise ValueError(
            f"the sketch cannot resolve shares of {2 * max_error:.2%} or less"
        )
    threshold = min_share - max_error
    sketch_size = lit(MAX_TRACKED_FILMS)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("film_id"), sketch_size
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), sketch_size)
    return (
        copy_rentals(shop)
        .withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy(month_key("rental_date").alias("year_month"), "lane")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rentals"))
        .groupBy("year_month")
        .agg(merged_sketch.alias("sketch"), F.sum("rentals").alias("month_rentals"))
        .withColumn(
            "leaders",
            call_function("approx_top_k_estimate", col("sketch"), sketch_size),
        )
        .select("year_month", inline("leaders"), "month_rentals")
        .where(col("count") >= threshold * col("month_rentals"))
        .withColumnsRenamed({"item": "film_id", "count": "estimated_rentals"})
    )
