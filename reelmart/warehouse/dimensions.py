"""Dimension attributes and surrogate key assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, inline, when

from reelmart.functions.text import distinct_category_names, full_name, join_sorted
from reelmart.model.star import DIM_CUSTOMER
from reelmart.operators.joins import prefiltered_left_join
from reelmart.operators.numbering import assign_surrogate_keys, extend_surrogate_keys
from reelmart.sources.shop import Shop


def with_keys(
    df: DataFrame, entity: str, existing: DataFrame | None = None
) -> DataFrame:
    """Add a surrogate `{entity}_key` for each `{entity}_id`, preserving the keys in `existing`."""
    if existing is None:
        return assign_surrogate_keys(df, f"{entity}_id", f"{entity}_key")
    return extend_surrogate_keys(df, f"{entity}_id", f"{entity}_key", existing)


def customer_rows(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add status and location to customers. Location is null if the address has no match."""
    status = when(col("active"), "active").otherwise("inactive")
    return with_location(customers, addresses).withColumns(
        {"customer_status": status, "date_created": col("create_date")}
    )


def build_customer_dimension(
    customers: DataFrame, addresses: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the customer dimension, assigning keys first to avoid recomputing the address join."""
    keyed_df = with_keys(customers, "customer", existing)
    return customer_rows(keyed_df, addresses).select(*DIM_CUSTOMER.columns)


def film_rows(films: DataFrame) -> DataFrame:
    """Select film attributes, with categories as a sorted, comma-separated string."""
    return films.select(
        "film_id",
        "title",
        "description",
        "release_year",
        col("language_name").alias("language"),
        "rating",
        "length",
        "rental_duration",
        "rental_rate",
        "replacement_cost",
        join_sorted(distinct_category_names()).alias("category"),
    )


def select_actor_columns(actors: DataFrame) -> DataFrame:
    return actors.select("actor_id", "first_name", "last_name")


def store_rows(stores: DataFrame, addresses: DataFrame, staff: DataFrame) -> DataFrame:
    """Return stores with their location and manager, each null if unmatched."""
    enriched_df = with_manager(with_store_location(stores, addresses), staff)
    return enriched_df.select("store_id", "address", "city", "country", "manager_name")


def get_categories(shop: Shop) -> DataFrame:
    """Return all categories for a normalized source, otherwise only those referenced by films.

    If films have conflicting names for a category id, the first name in sort order is used.
    """
    if shop.normalized is not None:
        return shop.normalized["categories"].selectExpr(
            "category_id", "name AS category_name"
        )
    film_categories = category_entries(shop.films)
    return film_categories.groupBy("category_id").agg(
        F.min("name").alias("category_name")
    )


def category_entries(films: DataFrame, *columns: str) -> DataFrame:
    """Explode each film's distinct categories, keeping `columns` and dropping null ids or names."""
    exploded_df = films.select(*columns, inline(array_distinct("categories")))
    return exploded_df.dropna(subset=["category_id", "name"])


def with_location(df: DataFrame, addresses: DataFrame) -> DataFrame:
    locations = addresses.select(
        "address_id", "address", "city", "postal_code", "country", "phone"
    )
    return df.join(locations, "address_id", "left")


def with_store_location(stores: DataFrame, addresses: DataFrame) -> DataFrame:
    locations = addresses.select("address_id", "address", "city", "country")
    return prefiltered_left_join(stores, locations, ["address_id"])


def with_manager(stores: DataFrame, staff: DataFrame) -> DataFrame:
    managers = staff.select(
        col("staff_id").alias("manager_staff_id"), full_name().alias("manager_name")
    )
    return stores.join(managers, "manager_staff_id", "left")
