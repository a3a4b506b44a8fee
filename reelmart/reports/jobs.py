"""Report jobs. Each computes its report from the source tables in `source_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.reports import listings, sales, star_reports
from reelmart.sources.shop import Shop
from reelmart.warehouse.star import LiveStar


def rental_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each rental in the calendar range with its customer, film and store location."""
    return star_reports.rental_summary(_star(spark, source_dir))


def rental_summary_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rental summary, including rentals that started after the last return date."""
    return star_reports.rental_summary(_star(spark, source_dir, whole_calendar=True))


def payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payment in the calendar range, its customer and whether it was for a rental."""
    return star_reports.payment_summary(_star(spark, source_dir))


def payment_summary_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payment summary, including payments dated outside the trading calendar."""
    return star_reports.payment_summary(_star(spark, source_dir, whole_calendar=True))


def film_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rental counts, revenue and averages per film and store."""
    return star_reports.film_performance(_star(spark, source_dir))


def film_performance_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank films by revenue across all stores, counting each rental once."""
    return star_reports.film_ranking(_star(spark, source_dir))


def top_films(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` film and store pairs by revenue."""
    return star_reports.top_films(_star(spark, source_dir), k)


def top_films_corrected(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` film and store pairs, with mean days rented not weighted by payments."""
    return star_reports.top_films(_star(spark, source_dir), k, corrected=True)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer lifetime value with join fan-out: each payment counts once per rental."""
    return star_reports.customer_lifetime_value(_star(spark, source_dir))


def customer_lifetime_value_corrected(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return each customer's actual total paid and actual last payment date."""
    return star_reports.customer_lifetime_value(
        _star(spark, source_dir), corrected=True
    )


def top_customers(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` customers by the warehouse's uncorrected lifetime value."""
    return star_reports.top_customers(_star(spark, source_dir), k)


def top_customers_corrected(
    spark: SparkSession, source_dir: str, k: int = 5
) -> DataFrame:
    """Return the top `k` customers by actual total paid."""
    return star_reports.top_customers(_star(spark, source_dir), k, corrected=True)


def store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rental counts, revenue, distinct customers and the mean payment per store."""
    return star_reports.store_performance(_star(spark, source_dir))


def customer_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """List customers with their address, phone and status."""
    return listings.customer_list(Shop.from_folder(spark, source_dir))


def staff_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """List staff with their address and phone."""
    return listings.staff_list(Shop.from_folder(spark, source_dir))


def film_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """List films by category, with price and cast."""
    return listings.film_list(Shop.from_folder(spark, source_dir))


def film_list_titlecase(spark: SparkSession, source_dir: str) -> DataFrame:
    """List films by category, with actor names in title case."""
    return listings.film_list(Shop.from_folder(spark, source_dir), readable_names=True)


def actor_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each actor's filmography as a single string, grouped by category."""
    return listings.actor_info(Shop.from_folder(spark, source_dir))


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total sales per store, attributed to the store that owns the rented copy."""
    return sales.sales_by_store(Shop.from_folder(spark, source_dir))


def sales_by_film_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total sales per category, counting a film's full sales in each of its categories."""
    return sales.sales_by_film_category(Shop.from_folder(spark, source_dir))


def sales_by_category_case_blind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total sales per category, using case- and accent-insensitive name matching."""
    return sales.sales_by_film_category(
        Shop.from_folder(spark, source_dir), case_blind=True
    )


def _star(
    spark: SparkSession, source_dir: str, whole_calendar: bool = False
) -> LiveStar:
    return LiveStar(Shop.from_folder(spark, source_dir), whole_calendar)
