"""Inventory availability and current renters. A copy with an open rental is out of stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, format_string, when, zeroifnull

from reelmart.operators.joins import lookup_join
from reelmart.sources.shop import Shop


def current_renters(open_rentals: DataFrame) -> DataFrame:
    """Count open rentals per rented-out copy. `customer_id` is null unless there is exactly one."""
    count = F.count("*")
    return open_rentals.groupBy("inventory_id").agg(
        when(count == 1, F.min("customer_id")).alias("customer_id"),
        count.alias("open_rentals"),
    )


def copy_status(shop: Shop) -> DataFrame:
    """Return every copy with its film, store, `in_stock`, `open_rentals` and current renter."""
    renters = current_renters(shop.rentals.where(col("return_date").isNull()))
    return shop.inventory.join(renters, "inventory_id", "left").select(
        "inventory_id",
        "film_id",
        "store_id",
        col("open_rentals").isNull().alias("in_stock"),
        zeroifnull("open_rentals").alias("open_rentals"),
        "customer_id",
    )


def held_by_customer(shop: Shop, strict: bool = False) -> DataFrame:
    """Return each copy's current renter.

    A copy with multiple open rentals gets a null `customer_id`, or fails the job if `strict`.
    """
    status = copy_status(shop)
    if strict:
        error_message = format_string(
            "copy %d has %d open rentals", "inventory_id", "open_rentals"
        )
        status = status.where(
            assert_true(col("open_rentals") <= 1, error_message).isNull()
        )
    return status.select("inventory_id", "customer_id", "open_rentals")


def film_copies(
    shop: Shop, in_stock: bool, film_id: int | None = None, store_id: int | None = None
) -> DataFrame:
    """Return the copies whose status matches `in_stock`, with their count per film and store."""
    copies = copy_status(shop).where(col("in_stock") == in_stock)
    if film_id is not None:
        copies = copies.where(col("film_id") == film_id)
    if store_id is not None:
        copies = copies.where(col("store_id") == store_id)
    group_keys = ["film_id", "store_id"]
    counts = copies.groupBy(*group_keys).agg(F.count("*").alias("film_count"))
    return lookup_join(copies.select(*group_keys, "inventory_id"), counts, group_keys)
