"""Fact table builders.

Dimension inputs contain a surrogate key, a natural id and any attributes to include in the fact.
Facts use their already unique natural id as the primary key: generating surrogate keys for the
largest tables would require a shuffle and would not be stable across incremental loads.

No broadcast hints are used. Spark broadcasts dimensions below its size threshold; above it, skewed
customer, inventory, film and store keys are salted.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.functions.dates import date_key, days_rented
from reelmart.model.star import FACT_RENTAL
from reelmart.operators.hot_keys import Join, join_salted
from reelmart.operators.joins import join_nullable_key


class RentalDimensions(NamedTuple):
    """Dimension lookup tables for the rental fact."""

    customers: DataFrame
    films: DataFrame
    stores: DataFrame


def select_rental_measures(rentals: DataFrame) -> DataFrame:
    """Select the rental fact columns that need no lookup, plus the join keys."""
    return rentals.select(
        col("rental_id").alias("rental_key"),
        "rental_id",
        date_key("rental_date").alias("rental_date_id"),
        date_key("return_date").alias("return_date_id"),
        days_rented().alias("days_rented"),
        "rental_date",
        "inventory_id",
        "customer_id",
    )


def join_inventory_dimensions(
    inventory: DataFrame, films: DataFrame, stores: DataFrame, join: Join = join_salted
) -> DataFrame:
    """Inner join inventory items to the film and store dimensions."""
    inventory_keys = inventory.select("inventory_id", "film_id", "store_id")
    return join(
        join(inventory_keys, stores, "store_id", inventory), films, "film_id", inventory
    )


def build_rental_facts(
    rentals: DataFrame, inventory: DataFrame, dimensions: RentalDimensions
) -> DataFrame:
    """Build facts for rentals with a matching customer, inventory item, film and store.

    The store comes from the inventory item. Films and stores are joined to inventory first, so the
    rentals table needs only two joins.
    """
    enriched_inventory = join_inventory_dimensions(
        inventory, dimensions.films, dimensions.stores
    )
    keyed_df = join_salted(
        select_rental_measures(rentals), dimensions.customers, "customer_id", rentals
    )
    return join_salted(keyed_df, enriched_inventory, "inventory_id", rentals).select(
        *FACT_RENTAL.columns
    )


def select_payment_measures(payments: DataFrame) -> DataFrame:
    """Select the payment fact columns that need no lookup, plus the join keys."""
    return payments.select(
        col("payment_id").alias("payment_key"),
        "payment_id",
        date_key("payment_date").alias("payment_date_id"),
        "amount",
        "payment_date",
        "customer_id",
        "rental_id",
    )


def with_rental_key(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    """Add `rental_key`, which is null if the payment has no match in the `rentals` fact table."""
    keys = rentals.select("rental_key")
    return join_nullable_key(
        payments, "rental_id", keys, "rental_key", spread=col("payment_id")
    )


def build_payment_facts(
    payments: DataFrame, customers: DataFrame, rentals: DataFrame
) -> DataFrame:
    """Build facts for payments with a matching customer, adding the rental key where available."""
    keyed_df = join_salted(
        select_payment_measures(payments), customers, "customer_id", payments
    )
    return with_rental_key(keyed_df, rentals)


def build_film_actor_bridge(
    film_actors: DataFrame, films: DataFrame, actors: DataFrame
) -> DataFrame:
    """Build the film-actor bridge table from the distinct pairs that match both dimensions."""
    return (
        film_actors.join(films.select("film_id", "film_key"), "film_id")
        .join(actors.select("actor_id", "actor_key"), "actor_id")
        .select("film_key", "actor_key")
        .distinct()
    )
