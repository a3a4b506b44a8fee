"""Detection of rental and payment anomalies that key constraints do not prevent."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_first,
    inline,
    lit,
    struct,
    when,
)

from reelmart.functions.dates import interval_literal
from reelmart.operators.asof import asof_join
from reelmart.operators.running import (
    earlier_max,
    earlier_min,
    preceding_sum,
    with_running_aggregates,
)
from reelmart.sources.scratch import materialize


def overlapping_rentals(rentals: DataFrame) -> DataFrame:
    """Find rentals that started before an earlier rental of the same copy was returned.

    A sweep-line pass scans each copy's checkout and return events in reverse chronological order,
    treating open rentals as ending at infinity. A checkout conflicts with exactly those rentals
    whose return has been scanned but whose checkout has not, so no self-join is needed.
    """
    is_open = col("return_date").isNull()
    # A rental with zero or negative duration cannot block another rental.
    has_duration = (is_open | (col("return_date") > col("rental_date"))).cast("int")

    def build_event(timestamp_column: str, is_checkout: bool) -> Column:
        sign = -1 if is_checkout else 1
        return struct(
            col(timestamp_column).alias("at"),
            lit(is_checkout).alias("is_checkout"),
            (has_duration * sign).alias("out"),
            (is_open.cast("int") * sign).alias("open"),
        )

    boundary_events = array(
        build_event("rental_date", True), build_event("return_date", False)
    )
    events = rentals.select(
        "inventory_id", "rental_id", "rental_date", inline(boundary_events)
    )
    running_totals = with_running_aggregates(
        events,
        ["inventory_id"],
        [desc_nulls_first("at"), desc("is_checkout"), desc("rental_id")],
        out_so_far=preceding_sum(col("out")),
        open_so_far=preceding_sum(col("open")),
        oldest=earlier_min(when(col("out") > 0, struct("rental_date", "rental_id"))),
    )
    checkouts = running_totals.where("is_checkout").select(
        "rental_id",
        "inventory_id",
        (col("out_so_far") + col("out")).alias("conflicts"),
        (col("open_so_far") + col("open")).alias("open_conflicts"),
        col("oldest.rental_id").alias("first_conflict_id"),
    )
    return checkouts.where(col("conflicts") > 0)


def duplicate_payments(payments: DataFrame, tolerance: timedelta) -> DataFrame:
    """Find charges within `tolerance` of a prior one with the same customer, rental and amount."""
    key_columns = ["customer_id", "rental_id", "amount"]
    order_columns = ["payment_date", "payment_id"]
    charges = payments.where(col("rental_id").isNotNull() & (col("amount") > 0))
    charges = charges.select(*key_columns, *order_columns)
    return (
        with_running_aggregates(
            charges,
            key_columns,
            order_columns,
            previous=earlier_max(struct(*order_columns)),
        )
        .where(
            col("payment_date") - col("previous.payment_date")
            <= interval_literal(tolerance)
        )
        .select(
            "payment_id",
            col("previous.payment_id").alias("previous_payment_id"),
            *key_columns
        )
    )


def match_unlinked_payments(
    payments: DataFrame, rentals: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Match payments with no known rental to the customer's last prior rental within `tolerance`."""
    # Null rental IDs bypass the join to avoid skew, as they would all hash to one partition.
    is_null_key = col("rental_id").isNull()
    orphan_payments = payments.where(~is_null_key).join(
        rentals, "rental_id", "left_anti"
    )
    unlinked = payments.where(is_null_key).unionByName(orphan_payments)
    unlinked = materialize(
        unlinked.select("payment_id", "customer_id", "payment_date"), "unlinked"
    )

    candidates = rentals.select("customer_id", "rental_date", "rental_id")
    matches = asof_join(
        unlinked, candidates, ["customer_id"], "payment_date", "rental_date"
    )
    is_recent = col("payment_date") - col("rental_date") <= interval_literal(tolerance)
    return matches.select(
        "payment_id",
        "customer_id",
        when(is_recent, col("rental_id")).alias("matched_rental_id"),
        when(is_recent, col("rental_date")).alias("matched_rental_date"),
    )
