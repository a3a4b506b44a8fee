"""Stock status per inventory item, updated incrementally from checkout and return events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from reelmart.model.tables import BIGINT, TEXT, TIMESTAMP_NTZ, Field, MergeOnRead, Table
from reelmart.operators.joins import filter_by_ids
from reelmart.routines.stock import current_renters
from reelmart.sources.releases import Draft, Release
from reelmart.sources.scratch import materialize
from reelmart.streaming.sink import build_release_writer

STOCK_STATUS = "stock_status"
UNPAIRED_EVENTS = "unpaired_events"

STOCK_EVENTS = Table(
    "stock_events",
    (
        Field("rental_id", BIGINT),
        Field("kind", TEXT, allowed=("checkout", "return")),
        Field("inventory_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("event_at", TIMESTAMP_NTZ),
    ),
    primary_key=("rental_id", "kind"),
)

_RENTAL_BALANCE_FOLD = MergeOnRead.balance(
    ["inventory_id", "rental_id", "customer_id"], "out"
)
_STOCK_STATUS_FOLD = MergeOnRead(
    ["inventory_id"],
    {
        "checkouts": "sum(checkouts)",
        **{
            c: f"max_by({c}, release_no)"
            for c in ("open_rentals", "in_stock", "holder_id")
        },
        "last_event_at": "max(last_event_at)",
        "release_no": "max(release_no)",
    },
)


def keep_stock_status(
    events: DataFrame, inventory: DataFrame, target_dir: str
) -> DataStreamWriter:
    """Update stock status from a stream of `STOCK_EVENTS`, ignoring unknown inventory items.

    An event stays in state only until its matching checkout or return arrives. A return that
    arrives before its checkout is also buffered, so it never cancels another open rental of the
    same item.
    """
    draft = Draft(events.sparkSession, target_dir)
    if STOCK_STATUS not in draft:
        draft.write(STOCK_STATUS, _build_initial_stock_status(inventory))
        draft.publish()
    return build_release_writer(
        events, target_dir, STOCK_STATUS, partial(_apply_events, inventory)
    )


def read_stock_status(release: Release) -> DataFrame:
    """Return the status of each inventory item, without the internal `release_no` column."""
    return release[STOCK_STATUS].drop("release_no")


def _build_initial_stock_status(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "inventory_id",
        lit(0).cast(BIGINT).alias("checkouts"),
        lit(0).cast(BIGINT).alias("open_rentals"),
        lit(True).alias("in_stock"),
        lit(None).cast(BIGINT).alias("holder_id"),
        lit(None).cast(TIMESTAMP_NTZ).alias("last_event_at"),
        lit(0).alias("release_no"),
    )


def _apply_events(inventory: DataFrame, draft: Draft, events: DataFrame) -> None:
    is_checkout = col("kind") == "checkout"
    events = materialize(events.join(inventory, "inventory_id", "left_semi"), "events")
    balance_deltas_df = events.select(
        *_RENTAL_BALANCE_FOLD.key, when(is_checkout, 1).otherwise(-1).alias("out")
    )
    draft.append(
        UNPAIRED_EVENTS,
        balance_deltas_df,
        sorted_by="inventory_id",
        fold=_RENTAL_BALANCE_FOLD,
    )

    unpaired_df = filter_by_ids(draft[UNPAIRED_EVENTS], events.select("inventory_id"))
    activity_df = events.groupBy("inventory_id").agg(
        count_if(is_checkout).alias("checkouts"),
        F.max("event_at").alias("last_event_at"),
    )
    status_df = activity_df.join(
        current_renters(unpaired_df.where("out > 0")), "inventory_id", "left"
    ).withColumns(
        {
            "open_rentals": zeroifnull("open_rentals"),
            "in_stock": col("open_rentals").isNull(),
            "holder_id": col("customer_id"),
            "release_no": lit(draft.number + 1),
        }
    )
    draft.append(STOCK_STATUS, status_df, fold=_STOCK_STATUS_FOLD)
