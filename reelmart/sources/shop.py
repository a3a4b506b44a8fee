"""Typed access to the shop's tables."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from reelmart.model.shop import SHOP_TABLES
from reelmart.model.tables import Table
from reelmart.sources.normalized import NormalizedFolder, denormalize_table
from reelmart.sources.tables import TableDirectory, TableProvider, require_schema

# Spark config key that makes every job read its source directory in the normalized layout.
NORMALIZED_SOURCE = "spark.reelmart.normalizedSource"


class Shop:
    """Provides source tables and change feeds by name, as `shop.rentals` or `shop["rentals"]`.

    Tables are loaded lazily, so only the tables a job reads need to exist.
    """

    actors: DataFrame
    addresses: DataFrame
    customer_updates: DataFrame
    film_actors: DataFrame
    film_changes: DataFrame
    films: DataFrame
    inventory: DataFrame
    payments: DataFrame
    rental_customers: DataFrame
    rentals: DataFrame
    staff: DataFrame
    stores: DataFrame

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[Table], DataFrame],
        normalized: TableProvider | None = None,
    ) -> None:
        self.spark = spark
        self.normalized = normalized
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, source_dir: str, verify: bool = False
    ) -> Self:
        """Read a `TableDirectory`, or a `NormalizedFolder` if `NORMALIZED_SOURCE` is enabled."""
        if spark.conf.get(NORMALIZED_SOURCE, "false").lower() == "true":
            return cls.from_normalized(
                spark, NormalizedFolder(spark, source_dir, verify)
            )
        return cls(spark, TableDirectory(spark, source_dir, verify).open)

    @classmethod
    def from_normalized(cls, spark: SparkSession, tables: TableProvider) -> Self:
        """Denormalize `tables` on read. The originals remain available as `normalized`."""
        return cls(spark, lambda table: denormalize_table(tables, table), tables)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Read the catalog tables `database.NAME`, regardless of storage format."""
        return cls(
            spark,
            lambda table: require_schema(
                spark.table(f"{database}.{table.name}"), table
            ),
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, dataframes: TableProvider) -> Self:
        """Create a shop from existing DataFrames."""
        return cls(spark, lambda table: require_schema(dataframes[table.name], table))

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden, for example by earlier snapshots."""
        shop = type(self)(self.spark, lambda table: self[table.name], self.normalized)
        shop._opened.update(overrides)
        return shop

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(SHOP_TABLES[name])
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SHOP_TABLES:
            raise AttributeError(f"the shop has no table {name!r}")
        return self[name]
