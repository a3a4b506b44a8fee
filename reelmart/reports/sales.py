"""Sales totals from the source tables. Unlike the star schema, they require no matching customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, explode, lit

from reelmart.functions.text import category_entry_names, apply_collation
from reelmart.model.tables import TOTAL
from reelmart.reports.listings import with_complete_location
from reelmart.sources.shop import Shop
from reelmart.warehouse.dimensions import with_manager


def sales_by_store(shop: Shop) -> DataFrame:
    """Return sales per store with a manager and a complete address, ordered by country and city."""
    totals = (
        _sales_per_copy(shop).groupBy("store_id").agg(F.sum("sales").alias("sales"))
    )
    stores = with_manager(
        with_complete_location(shop.stores, shop.addresses), shop.staff
    )
    return (
        totals.join(stores.where(col("manager_name").isNotNull()), "store_id")
        .orderBy("country", "city")
        .select(
            concat("city", lit(","), "country").alias("store"),
            col("manager_name").alias("manager"),
            col("sales").cast(TOTAL).alias("total_sales"),
        )
    )


def sales_by_film_category(shop: Shop, case_blind: bool = False) -> DataFrame:
    """Return sales per category name in descending order.

    A film's sales are attributed in full to each of its categories. With `case_blind`, names are
    grouped ignoring case and accents, and each group uses its first name in code-point order.
    """
    film_sales = (
        _sales_per_copy(shop).groupBy("film_id").agg(F.sum("sales").alias("sales"))
    )
    film_categories = shop.films.select(
        "film_id", explode(category_entry_names()).alias("category")
    )
    totals = film_sales.join(film_categories, "film_id").groupBy("category")
    totals = totals.agg(F.sum("sales").alias("sales"))
    if case_blind:
        totals = totals.groupBy(apply_collation(col("category")).alias("spelling")).agg(
            F.min("category").alias("category"), F.sum("sales").alias("sales")
        )
    total_sales = col("sales").cast(TOTAL).alias("total_sales")
    return totals.select("category", total_sales).orderBy(desc("total_sales"))


def _sales_per_copy(shop: Shop) -> DataFrame:
    return (
        shop.payments.groupBy("rental_id")
        .agg(F.sum("amount").alias("paid"))
        .join(shop.rentals.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("paid").alias("sales"))
        .join(shop.inventory, "inventory_id")
    )
