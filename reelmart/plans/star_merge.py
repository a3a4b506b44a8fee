"""Incremental load of a stored star schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from reelmart.maintenance.incremental import (
    ChangeBatch,
    merge_change_batch,
    summarize_monthly_changes,
)
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.rowsets import missing_rows
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import Shop
from reelmart.warehouse.dimensions import (
    customer_rows,
    film_rows,
    store_rows,
    with_keys,
)
from reelmart.warehouse.star import StoredStar


def merge_into_star(shop: Shop, star_dir: str, batch: ChangeBatch) -> DataFrame:
    """Merge a change batch into the star schema as one release and return the monthly changes.

    `shop` is the source with the batch applied. New customers, films and stores are inserted first
    so that their facts can load. Updates to existing members are deferred to the next full refresh.
    """
    draft = Draft(shop.spark, star_dir)
    previous_release = Release(shop.spark, star_dir, draft.number)
    dimension_specs = (
        (
            "customer",
            shop.rental_customers,
            partial(customer_rows, addresses=shop.addresses),
        ),
        ("film", shop.films, film_rows),
        (
            "store",
            shop.stores,
            partial(store_rows, addresses=shop.addresses, staff=shop.staff),
        ),
    )
    run_concurrently(
        shop.spark,
        *(partial(_append_dimension_members, draft, *spec) for spec in dimension_specs),
    )
    merge_change_batch(draft, shop, batch, StoredStar(draft).rental_dimensions())
    return summarize_monthly_changes(previous_release, draft.publish())


def _append_dimension_members(
    draft: Draft,
    entity: str,
    source: DataFrame,
    describe: Callable[[DataFrame], DataFrame],
) -> None:
    existing_df = draft[f"dim_{entity}"]
    new_df = missing_rows(existing_df, source, [f"{entity}_id"])
    if not new_df.isEmpty():
        draft.append(f"dim_{entity}", with_keys(describe(new_df), entity, existing_df))
