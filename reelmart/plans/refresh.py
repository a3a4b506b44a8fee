"""Full refresh of the star schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.maintenance.incremental import RENTAL_MONTHS, write_rental_months
from reelmart.model import star as model
from reelmart.model.tables import Table
from reelmart.operators.parallel import run_concurrently
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import Shop
from reelmart.warehouse import aggregates, dimensions, facts
from reelmart.warehouse.calendar import full_calendar, trading_calendar
from reelmart.warehouse.dimensions import with_keys
from reelmart.warehouse.star import CORRECTED, StoredStar


class StarRefresh:
    """Rebuilds all eleven tables and publishes them atomically.

    Each stage reads the persisted output of earlier stages, so facts reference exactly the stored
    keys and losing an executor reruns at most one stage's tasks. An interrupted refresh leaves only
    orphan files that no release references; the next refresh starts over alongside them.

    With `corrected`, the date dimension covers every fact date and the aggregates use the corrected
    calculations.
    """

    def __init__(
        self, shop: Shop, target_dir: str | None = None, corrected: bool = False
    ) -> None:
        self._shop = shop
        self._corrected = corrected
        self._draft = Draft(shop.spark, target_dir)
        self._star = StoredStar(self._draft)
        self._written: set[str] = set()
        self.target_dir = self._draft.target_dir

    def run(self) -> StoredStar:
        self.load_dimensions()
        self.load_rentals_and_casts()
        self.load_payments()
        self.load_aggregates()
        return self.publish()

    def load_dimensions(self) -> None:
        shop = self._shop
        build_calendar = full_calendar if self._corrected else trading_calendar
        self._write(
            {
                model.DIM_DATE: lambda: build_calendar(shop),
                model.DIM_CUSTOMER: lambda: dimensions.build_customer_dimension(
                    shop.rental_customers, shop.addresses
                ),
                model.DIM_FILM: lambda: with_keys(
                    dimensions.film_rows(shop.films), "film"
                ),
                model.DIM_ACTOR: lambda: with_keys(
                    dimensions.select_actor_columns(shop.actors), "actor"
                ),
                model.DIM_STORE: lambda: with_keys(
                    dimensions.store_rows(shop.stores, shop.addresses, shop.staff),
                    "store",
                ),
                model.DIM_CATEGORY: lambda: with_keys(
                    dimensions.get_categories(shop), "category"
                ),
            }
        )

    def load_rentals_and_casts(self) -> None:
        shop, star = self._shop, self._star
        self._require("dim_customer", "dim_film", "dim_store", "dim_actor")
        self._write(
            {
                model.FACT_RENTAL: lambda: facts.build_rental_facts(
                    shop.rentals, shop.inventory, star.rental_dimensions()
                ),
                model.FACT_FILM_ACTOR: lambda: facts.build_film_actor_bridge(
                    shop.film_actors, star.films(), star["dim_actor"]
                ),
            }
        )

    def load_payments(self) -> None:
        shop, star = self._shop, self._star
        self._require("fact_rental")
        payments_df = facts.build_payment_facts(
            shop.payments, star.customers(), star.rentals()
        )
        self._write({model.FACT_PAYMENT: lambda: payments_df})

    def load_aggregates(self) -> None:
        self._require("fact_payment")
        self._write(
            {
                model.AGG_RENTAL: lambda: aggregates.build_monthly_rentals(
                    self._star, self._corrected
                ),
                model.AGG_PAYMENT: lambda: aggregates.build_monthly_payments(
                    self._star, self._corrected
                ),
            }
        )
        if RENTAL_MONTHS.name in self._draft:
            write_rental_months(self._draft)

    def publish(self) -> StoredStar:
        self._require(*model.STAR_TABLES)
        self._draft.marks[CORRECTED] = int(self._corrected)
        return StoredStar(self._draft.publish())

    def _require(self, *table_names: str) -> None:
        """Raise unless this refresh wrote the tables, to avoid mixing in a previous release."""
        if missing := sorted(set(table_names) - self._written):
            raise RuntimeError(f"this refresh has not written {', '.join(missing)} yet")

    def _write(self, builders: dict[Table, Callable[[], DataFrame]]) -> None:
        def make_writer(table: Table) -> Callable[[], DataFrame]:
            return lambda: self._draft.write_table(table, builders[table]())

        run_concurrently(self._shop.spark, *map(make_writer, builders))
        self._written.update(table.name for table in builders)


def open_or_build_star(
    shop: Shop, star_dir: str | None, corrected: bool = False
) -> StoredStar:
    """Open the star schema published in `star_dir`, or build one in a scratch directory if None."""
    if star_dir is None:
        return StarRefresh(shop, corrected=corrected).run()
    return StoredStar(Release(shop.spark, star_dir))
