"""Streaming ingestion of rentals and payments, joined to static shop tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.dates import date_key, days_rented
from reelmart.functions.rules import Rule
from reelmart.model.shop import RENTALS
from reelmart.model.tables import MergeOnRead, partition_by_month
from reelmart.operators.conform import validate_rows
from reelmart.operators.joins import (
    prefiltered_left_join,
    join_nullable_key,
    lookup_join,
    filter_by_ids,
)
from reelmart.operators.parallel import run_concurrently
from reelmart.reports.star_reports import summarize_rentals
from reelmart.sources.releases import Draft
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop
from reelmart.streaming.sink import build_release_writer
from reelmart.warehouse.facts import join_inventory_dimensions, select_payment_measures
from reelmart.warehouse.star import LiveStar

RENTAL_SUMMARY = "rental_summary"
REJECTED_RENTALS = "rentals_rejected"
LINKED_PAYMENTS = "linked_payments"
SEEN_RENTALS = "rentals_seen"
PENDING_PAYMENTS = "payments_waiting"

_PAYMENT_COLUMNS = [
    "named_id",
    "payment_id",
    "payment_date_id",
    "customer_id",
    "amount",
]


def keep_rental_summary(
    rentals: DataFrame, shop: Shop, target_dir: str
) -> DataStreamWriter:
    """Append rentals enriched with customer, film and store data, quarantining failed lookups."""
    star = LiveStar(shop)
    customers_df = star.customers("first_name", "last_name")
    inventory_df = (
        shop.inventory.drop("last_update")
        .join(star.stores("city", "country"), "store_id", "left")
        .join(star.films("title", "category", "rental_rate"), "film_id", "left")
    )
    inventory_df = materialize(inventory_df, "copies")
    has_inventory = col("film_id").isNotNull()
    lookup_rules = [
        Rule("customer_id", "unknown", col("customer_key").isNull()),
        Rule("inventory_id", "unknown", ~has_inventory),
        Rule("film_id", "unknown", has_inventory & col("film_key").isNull()),
        Rule("store_id", "unknown", has_inventory & col("store_key").isNull()),
    ]

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_inventory_df = inventory_df.join(
            batch_df.select("inventory_id").distinct(), "inventory_id"
        )
        enriched_df = prefiltered_left_join(batch_df, customers_df, ["customer_id"])
        enriched_df = lookup_join(
            enriched_df, batch_inventory_df, ["inventory_id"], "left"
        )
        valid_df, rejected_df = validate_rows(
            materialize(enriched_df, "rentals"), lookup_rules
        )
        date_columns = {
            "rental_date_id": date_key("rental_date"),
            "days_rented": days_rented(),
        }
        run_concurrently(
            draft.spark,
            lambda: draft.append(
                RENTAL_SUMMARY, summarize_rentals(valid_df.withColumns(date_columns))
            ),
            lambda: draft.append(
                REJECTED_RENTALS, rejected_df.select(*RENTALS.columns, "broken_rules")
            ),
        )

    return build_release_writer(rentals, target_dir, RENTAL_SUMMARY, apply_batch)


def keep_linked_payments(
    payments: DataFrame, rentals: DataFrame, shop: Shop, target_dir: str
) -> DataStreamWriter:
    """Write each payment immediately and link it to its rental once the rental is available."""
    star = LiveStar(shop)
    customers_df = shop.rental_customers.select("customer_id")
    inventory_df = join_inventory_dimensions(
        shop.inventory, star.films(), star.stores()
    )
    inventory_df = materialize(
        inventory_df.select("inventory_id", "film_id", "store_id"), "copies"
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df.join(customers_df, "customer_id"), "arrived")
        new_rentals_df = incoming_df.join(inventory_df, "inventory_id").select(
            "rental_id", "film_id", "store_id"
        )
        new_rentals_df = materialize(new_rentals_df, "rentals")
        draft.append(SEEN_RENTALS, new_rentals_df, sorted_by="rental_id")
        new_payments_df = incoming_df.where(col("payment_id").isNotNull())
        _link_payments(
            draft,
            new_payments_df.withColumnRenamed("rental_id", "named_id"),
            new_rentals_df,
        )

    # Union both streams into one query so that they share a checkpoint. Only payments have a
    # `payment_id`, and only rentals have an `inventory_id`.
    combined_df = rentals.select(
        "rental_id", "customer_id", "inventory_id"
    ).unionByName(
        select_payment_measures(payments).drop("payment_key", "payment_date"),
        allowMissingColumns=True,
    )
    return build_release_writer(combined_df, target_dir, LINKED_PAYMENTS, apply_batch)


def _link_payments(
    draft: Draft, new_payments_df: DataFrame, new_rentals_df: DataFrame
) -> None:
    """Append new payments and re-append pending payments that match the new rentals.

    Seen rentals and pending payments are sorted by rental ID, and only the batch's IDs are read.
    """
    payments_df = new_payments_df.select(*_PAYMENT_COLUMNS, lit(0).alias("waiting"))
    if PENDING_PAYMENTS in draft:
        rental_ids_df = new_rentals_df.selectExpr("rental_id AS named_id")
        payments_df = payments_df.unionByName(
            filter_by_ids(draft[PENDING_PAYMENTS], rental_ids_df)
        )
    referenced_rentals_df = filter_by_ids(
        draft[SEEN_RENTALS], payments_df.selectExpr("named_id AS rental_id")
    )
    joined_df = join_nullable_key(
        payments_df,
        "named_id",
        referenced_rentals_df,
        "rental_id",
        spread=col("payment_id"),
    )
    joined_df = materialize(joined_df, "payments")

    is_unmatched = col("rental_id").isNull()
    output_df = joined_df.select(
        "payment_id",
        "payment_date_id",
        "customer_id",
        "rental_id",
        "film_id",
        "store_id",
        "amount",
        when(is_unmatched, "Other").otherwise("Rental").alias("payment_type"),
    )
    partitioning = partition_by_month("payment_date_id", "{} div 100")
    linked_merge_spec = MergeOnRead.latest(
        output_df.columns, ["payment_id"], "rental_id"
    )
    pending_delta = (is_unmatched & col("named_id").isNotNull()).cast("int") - col(
        "waiting"
    )
    pending_deltas_df = joined_df.where(pending_delta != 0).select(
        *_PAYMENT_COLUMNS, pending_delta.alias("waiting")
    )
    pending_merge_spec = MergeOnRead.balance(_PAYMENT_COLUMNS, "waiting")
    run_concurrently(
        draft.spark,
        partial(
            draft.append,
            LINKED_PAYMENTS,
            output_df,
            partitioning,
            fold=linked_merge_spec,
        ),
        partial(
            draft.append,
            PENDING_PAYMENTS,
            pending_deltas_df,
            sorted_by="named_id",
            fold=pending_merge_spec,
        ),
    )
