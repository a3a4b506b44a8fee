"""Mappings from natural ids to surrogate keys, for building facts without the full dimensions."""

from functools import partial

from pyspark.sql import DataFrame

from reelmart.operators.parallel import run_concurrently
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import Shop
from reelmart.warehouse.dimensions import with_keys

# Maps each entity to its source table and the dimension columns that facts need.
_ENTITY_SOURCES = {
    "actor": ("actors", ["actor_id"]),
    "customer": ("rental_customers", ["customer_id"]),
    "film": ("films", ["film_id", "rental_rate"]),
    "store": ("stores", ["store_id"]),
}


def read_stored_keys(release: Release, entity: str) -> DataFrame | None:
    """Read existing surrogate keys from the dimension, falling back to the key map, then None."""
    table_names = (
        name for name in (f"dim_{entity}", f"{entity}_keys") if name in release
    )
    return next((release[name] for name in table_names), None)


def prepare_key_maps(shop: Shop, draft: Draft, *entities: str) -> list[DataFrame]:
    """Return a key map per entity, with the surrogate key and natural id as its first two columns.

    Uses the stored dimension if there is one; otherwise creates or updates `{entity}_keys`.
    """

    def prepare_key_map(entity: str) -> DataFrame:
        table_name, columns = _ENTITY_SOURCES[entity]
        key_map = read_stored_keys(draft, entity)
        if f"dim_{entity}" not in draft:
            keyed_df = with_keys(shop[table_name].select(*columns), entity, key_map)
            key_map = draft.write(f"{entity}_keys", keyed_df)
        return key_map.select(f"{entity}_key", *columns)

    return run_concurrently(
        shop.spark, *(partial(prepare_key_map, entity) for entity in entities)
    )


def with_natural_ids(df: DataFrame, *key_maps: DataFrame) -> DataFrame:
    """Add natural ids by joining each key map on its surrogate key."""
    for key_map in key_maps:
        surrogate_key, natural_id = key_map.columns[:2]
        df = df.join(key_map.select(surrogate_key, natural_id), surrogate_key)
    return df


def with_surrogate_keys(df: DataFrame, *key_maps: DataFrame) -> DataFrame:
    """Replace the natural ids that `LiveStar` uses as keys with stored surrogate keys."""
    for key_map in key_maps:
        surrogate_key, natural_id = key_map.columns[:2]
        df = df.withColumnRenamed(surrogate_key, natural_id)
        df = df.join(key_map.select(surrogate_key, natural_id), natural_id).drop(
            natural_id
        )
    return df
