"""Read a shop database that uses the schema in `reelmart.model.normalized`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from reelmart.model.normalized import (
    FILM_ROWS,
    FILM_TEXTS,
    LOOKUP_KINDS,
    LOOKUPS,
    NORMALIZED_TABLES,
)
from reelmart.model.shop import FEEDS
from reelmart.model.tables import Table
from reelmart.sources.tables import TableDirectory, TableProvider


class NormalizedFolder(TableDirectory):
    """Provides access to the normalized tables and feeds by name.

    An export stores all four lookup tables in a single `lookups` file. It has no file for the film
    text table, which is derived from the film rows.
    """

    def __getitem__(self, name: str) -> DataFrame:
        table = (NORMALIZED_TABLES | FEEDS)[name]
        if name in self._published:
            return self.open(table)
        if name in LOOKUP_KINDS:
            entries = self.open(LOOKUPS).where(col("kind") == name)
            return entries.select("lookup_id", "name", *table.columns[2:]).toDF(
                *table.columns
            )
        return self.open(FILM_ROWS if table is FILM_TEXTS else table).select(
            *table.columns
        )


def denormalize_table(tables: TableProvider, table: Table) -> DataFrame:
    """Build a shop table from the normalized tables, joining lookups onto addresses and films.

    Lookups are joined on id only, and an unmatched foreign key yields no name. Narrow integer ids,
    integer flags and low-precision decimals are cast to the declared types.
    """
    denormalize = {
        "addresses": _denormalize_addresses,
        "films": _denormalize_films,
    }.get(table.name)
    df = denormalize(tables) if denormalize else tables[table.name]
    return df.select(*(col(field.name).cast(field.dtype) for field in table.fields))


def _denormalize_addresses(tables: TableProvider) -> DataFrame:
    cities = tables["cities"].join(tables["countries"], "country_id", "left")
    locations = cities.select("city_id", "city", "country")
    return tables["address_rows"].join(locations, "city_id", "left")


def _denormalize_films(tables: TableProvider) -> DataFrame:
    languages = tables["languages"].select("language_id", "name")
    categories = (
        tables["film_categories"]
        .join(tables["categories"], "category_id")
        .groupBy("film_id")
        .agg(
            sort_array(collect_list(struct("category_id", "name"))).alias("categories")
        )
    )
    films = tables["film_rows"].join(categories, "film_id", "left")
    for role in ("language", "original_language"):
        films = films.join(
            languages.toDF(f"{role}_id", f"{role}_name"), f"{role}_id", "left"
        )
    return films
