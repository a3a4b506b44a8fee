"""Star schema interface for reports, backed by stored tables or computed from source on demand."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reelmart.model.star import STAR_TABLES
from reelmart.operators.hot_keys import join_plain, join_salted
from reelmart.sources.releases import Release
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop
from reelmart.sources.tables import require_schema
from reelmart.warehouse import dimensions, facts
from reelmart.warehouse.calendar import (
    DateRange,
    in_trading_date_range,
    get_calendar_date_range,
    get_trading_date_range,
)

Columns = Sequence[str]

# Release marker set to 1 when the star schema has the full calendar and corrected aggregates.
CORRECTED = "corrected_star"


class Star(ABC):
    """Access to facts and dimensions, reading only the dimension columns that callers request.

    Callers that validate a foreign key later, or do not use it, can pass `check_customer=False` or
    `check_rental=False`. The result may then contain orphaned keys, but the join can run after
    aggregation instead of on every fact row.
    """

    @abstractmethod
    def in_calendar(self, date_col: str) -> Column:
        """Return a predicate for whether `rental_date` or `payment_date` is within the calendar."""

    @abstractmethod
    def customers(self, *columns: str) -> DataFrame:
        """Select `customer_key`, `customer_id` and `columns` from the customer dimension."""

    @abstractmethod
    def films(self, *columns: str) -> DataFrame:
        """Select `film_key`, `film_id` and `columns` from the film dimension."""

    @abstractmethod
    def stores(self, *columns: str) -> DataFrame:
        """Select `store_key`, `store_id` and `columns` from the store dimension."""

    @abstractmethod
    def rentals(
        self,
        customer: Columns = (),
        film: Columns = (),
        store: Columns = (),
        check_customer: bool = True,
    ) -> DataFrame:
        """Return rental facts with the requested dimension columns."""

    @abstractmethod
    def payments(
        self,
        customer: Columns = (),
        check_customer: bool = True,
        check_rental: bool = True,
    ) -> DataFrame:
        """Return payment facts with the requested columns of the paying customer."""

    @abstractmethod
    def of_known_customers(self, df: DataFrame) -> DataFrame:
        """Filter to known customers, applying the check skipped by `check_customer=False`."""

    def deferred(self) -> Self:
        """Return an instance for long-lived views, with no precomputed values that can go stale."""
        return self


class StoredStar(Star):
    """A star schema stored in a release or draft. Foreign keys were validated at load time."""

    def __init__(self, release: Release) -> None:
        self.release = release

    def __getitem__(self, name: str) -> DataFrame:
        return require_schema(self.release[name], STAR_TABLES[name])

    @property
    def calendar(self) -> DataFrame:
        return self["dim_date"]

    @cached_property
    def _span(self) -> DateRange:
        return get_calendar_date_range(self.calendar)

    def in_calendar(self, date_col: str) -> Column:
        return self._span.holds_key(f"{date_col}_id")

    def customers(self, *columns: str) -> DataFrame:
        return self["dim_customer"].select("customer_key", "customer_id", *columns)

    def films(self, *columns: str) -> DataFrame:
        return self["dim_film"].select("film_key", "film_id", *columns)

    def stores(self, *columns: str) -> DataFrame:
        return self["dim_store"].select("store_key", "store_id", *columns)

    def rental_dimensions(self) -> facts.RentalDimensions:
        """Return the stored dimensions used to look up surrogate keys for new rental facts."""
        return facts.RentalDimensions(
            self.customers(), self.films("rental_rate"), self.stores()
        )

    def rentals(
        self,
        customer: Columns = (),
        film: Columns = (),
        store: Columns = (),
        check_customer: bool = True,
    ) -> DataFrame:
        df = self["fact_rental"]
        if customer:
            df = df.join(self.customers(*customer), "customer_key")
        if film:
            df = df.join(self.films(*film), "film_key")
        if store:
            df = df.join(self.stores(*store), "store_key")
        return df

    def payments(
        self,
        customer: Columns = (),
        check_customer: bool = True,
        check_rental: bool = True,
    ) -> DataFrame:
        df = self["fact_payment"]
        return df.join(self.customers(*customer), "customer_key") if customer else df

    def of_known_customers(self, df: DataFrame) -> DataFrame:
        return df


class LiveStar(Star):
    """The star schema that a refresh would write, expressed as queries over the source tables.

    Natural ids replace surrogate keys, which no report exposes. Only calendar bounds, store
    locations and hot keys are computed eagerly; with `lazy`, nothing is. With `whole_calendar`,
    the calendar covers every fact date.
    """

    def __init__(
        self, shop: Shop, whole_calendar: bool = False, lazy: bool = False
    ) -> None:
        self.shop = shop
        self._whole_calendar = whole_calendar
        self._lazy = lazy
        self._join = join_plain if lazy else join_salted

    @cached_property
    def _span(self) -> DateRange:
        return get_trading_date_range(self.shop)

    def in_calendar(self, date_col: str) -> Column:
        if self._whole_calendar:
            return lit(True)
        return (
            in_trading_date_range(self.shop, date_col)
            if self._lazy
            else self._span.holds_time(date_col)
        )

    def deferred(self) -> Self:
        return type(self)(self.shop, self._whole_calendar, lazy=True)

    def customers(self, *columns: str) -> DataFrame:
        df = self.shop.rental_customers
        if not set(columns) <= set(df.columns):
            df = dimensions.customer_rows(df, self.shop.addresses)
        return _select_with_natural_key(df, "customer", columns)

    def films(self, *columns: str) -> DataFrame:
        df = self.shop.films
        if not set(columns) <= set(df.columns):
            df = dimensions.film_rows(df)
        return _select_with_natural_key(df, "film", columns)

    def stores(self, *columns: str) -> DataFrame:
        df = self.shop.stores
        if "manager_name" in columns:
            df = dimensions.with_manager(df, self.shop.staff)
        if set(columns) <= set(df.columns):
            return _select_with_natural_key(df, "store", columns)
        # Unless this join is materialized, Spark estimates its size from the addresses table and
        # shuffles the facts when joining them to it.
        enriched_df = dimensions.with_store_location(df, self.shop.addresses)
        enriched_df = _select_with_natural_key(enriched_df, "store", columns)
        return enriched_df if self._lazy else materialize(enriched_df, "stores")

    def rentals(
        self,
        customer: Columns = (),
        film: Columns = (),
        store: Columns = (),
        check_customer: bool = True,
    ) -> DataFrame:
        films = self.films("rental_rate", *film)
        stores = self.stores(*store)
        enriched_inventory = facts.join_inventory_dimensions(
            self.shop.inventory, films, stores, self._join
        )
        source_df = self.shop.rentals
        df = self._with_customer(
            facts.select_rental_measures(source_df), customer, check_customer, source_df
        )
        return self._join(df, enriched_inventory, "inventory_id", source_df)

    def payments(
        self,
        customer: Columns = (),
        check_customer: bool = True,
        check_rental: bool = True,
    ) -> DataFrame:
        df = facts.select_payment_measures(self.shop.payments)
        if check_rental:
            df = facts.with_rental_key(df, self.rentals())
        else:
            df = df.withColumn("rental_key", col("rental_id"))
        return self._with_customer(df, customer, check_customer, self.shop.payments)

    def of_known_customers(self, df: DataFrame) -> DataFrame:
        return df.join(self.customers(), "customer_key", "left_semi").select(
            *df.columns
        )

    def _with_customer(
        self,
        df: DataFrame,
        columns: Columns,
        check_customer: bool,
        source_df: DataFrame,
    ) -> DataFrame:
        if check_customer or columns:
            return self._join(df, self.customers(*columns), "customer_id", source_df)
        return df.withColumnRenamed("customer_id", "customer_key")


def _select_with_natural_key(df: DataFrame, entity: str, columns: Columns) -> DataFrame:
    return df.select(
        col(f"{entity}_id").alias(f"{entity}_key"), f"{entity}_id", *columns
    )
