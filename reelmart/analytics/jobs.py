"""Analytics jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import casts, customers, occupancy, proximity, revenue, sketches
from reelmart.sources.releases import Draft
from reelmart.sources.shop import Shop
from reelmart.warehouse.star import LiveStar


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up rental revenue and distinct paying customers over the date and store hierarchies."""
    return revenue.compute_revenue_rollup(LiveStar(Shop.from_folder(spark, source_dir)))


def top_films_by_category_month(
    spark: SparkSession, source_dir: str, k: int = 5
) -> DataFrame:
    """Return the top `k` films by revenue per category and month, with prior-month revenue."""
    return revenue.get_top_films_by_category_month(
        Shop.from_folder(spark, source_dir), k
    )


def actor_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute rental revenue to actors, both in full and split evenly across each cast."""
    return revenue.compute_actor_revenue(Shop.from_folder(spark, source_dir))


def store_daily_stock(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Build a daily snapshot of rented and in-stock copies for each store."""
    period = occupancy.DateRange(first_day, last_day)
    return occupancy.compute_daily_stock(Shop.from_folder(spark, source_dir), period)


def film_store_utilization(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute inventory utilization and out-of-stock days per film and store."""
    period = occupancy.DateRange(first_day, last_day)
    return occupancy.utilization(Shop.from_folder(spark, source_dir), period)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first rental month."""
    return customers.compute_cohort_retention(Shop.from_folder(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each paying customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(Shop.from_folder(spark, source_dir))


def films_rented_together(
    spark: SparkSession, source_dir: str, min_together: int = 2
) -> DataFrame:
    """Find pairs of films rented in the same checkout and compute their lift."""
    return customers.find_films_rented_together(
        Shop.from_folder(spark, source_dir), min_together
    )


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster duplicate customer accounts and total the payments for each person."""
    return customers.find_duplicate_accounts(Shop.from_folder(spark, source_dir))


def costar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of actors linked by shared films."""
    return casts.find_costar_groups(Shop.from_folder(spark, source_dir))


def costar_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films."""
    return casts.compute_costar_distances(Shop.from_folder(spark, source_dir))


def actor_influence(
    spark: SparkSession, source_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star network."""
    return casts.compute_actor_pagerank(
        Shop.from_folder(spark, source_dir), iterations, damping
    )


def approx_unique_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per store and month, then estimate distinct renters from them."""
    star = LiveStar(Shop.from_folder(spark, source_dir))
    draft = Draft(spark, target_dir)
    draft.write("renter_sketches", sketches.renter_sketches(star))
    return sketches.estimate_unique_renters(draft.publish()["renter_sketches"])


def approx_rental_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 rental times per store and allowed rental duration."""
    return sketches.estimate_rental_time_quantiles(Shop.from_folder(spark, source_dir))


def approx_popular_films(
    spark: SparkSession, source_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find each month's most rented films and estimate their rental counts with bounded error."""
    return sketches.find_popular_films(Shop.from_folder(spark, source_dir), min_share)


def customer_nearest_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each customer's nearest store and the distance to their home store."""
    return proximity.find_nearest_stores(Shop.from_folder(spark, source_dir))
