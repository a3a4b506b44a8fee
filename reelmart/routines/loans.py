"""Rentals joined to inventory and films. Hot inventory and film keys are salted to reduce skew."""

from pyspark.sql import Column, DataFrame

from reelmart.operators.hot_keys import Join, join_salted
from reelmart.sources.shop import Shop


def copy_rentals(shop: Shop) -> DataFrame:
    """Inner join rentals to inventory, adding `film_id` and `store_id`."""
    inventory = shop.inventory.drop("last_update")
    return join_salted(shop.rentals, inventory, "inventory_id", shop.rentals)


def film_rentals(
    shop: Shop, *film_columns: Column | str, join: Join = join_salted
) -> DataFrame:
    """Inner join rentals to inventory and films, adding `film_id`, `store_id` and `film_columns`."""
    films = shop.films.select("film_id", *film_columns)
    film_inventory = join(
        shop.inventory.drop("last_update"), films, "film_id", shop.inventory
    )
    return join(shop.rentals, film_inventory, "inventory_id", shop.rentals)
