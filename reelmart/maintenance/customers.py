"""Apply the stores' customer feed to the customer dimension and its SCD Type 2 history.

Valid updates are persisted alongside the tables, and the customers affected by a batch are rebuilt
from them. The result therefore does not depend on how the feed is batched, ordered or replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, zeroifnull

from reelmart.functions.rules import build_validation_rules
from reelmart.model.shop import CUSTOMER_ATTRIBUTES
from reelmart.model.star import DIM_CUSTOMER
from reelmart.model.tables import TIMESTAMP_NTZ, MergeOnRead
from reelmart.operators.conform import validate_rows
from reelmart.operators.joins import filter_by_ids
from reelmart.operators.running import (
    Scan,
    earlier_max,
    earlier_min,
    preceding_sum,
    scan_groups,
)
from reelmart.sources.releases import Draft, choose_bucketing
from reelmart.warehouse.dimensions import build_customer_dimension

REJECTED_UPDATES = "customer_updates_rejected"
LATEST_UPDATES = "dim_customer_updates"
HISTORY = "dim_customer_history"
HISTORY_UPDATES = "dim_customer_history_updates"
TRACKED_COLUMNS = ("store_id", "address_id", "active")


def validate_updates(draft: Draft, updates: DataFrame) -> DataFrame:
    """Return valid updates and quarantine the rest, deduplicated, with their rule violations."""
    valid_df, rejected_df = validate_rows(
        updates, build_validation_rules(CUSTOMER_ATTRIBUTES)
    )
    draft.append(
        REJECTED_UPDATES,
        rejected_df,
        fold=MergeOnRead.latest(rejected_df.columns, ["seq"], "seq"),
    )
    return valid_df


def merge_dimension(draft: Draft, updates: DataFrame, addresses: DataFrame) -> None:
    """Upsert each updated customer using their latest update across all batches (SCD Type 1).

    Existing customers keep their surrogate key, and new ones get keys above the current maximum.
    """
    latest_updates = _upsert_updates(draft, LATEST_UPDATES, updates, ["customer_id"])
    dimension_df = build_customer_dimension(
        latest_updates, addresses, existing=draft[DIM_CUSTOMER.name]
    )
    draft.merge(DIM_CUSTOMER.name, dimension_df, ["customer_id"])


def initialize_history(draft: Draft, customers: DataFrame) -> None:
    """Write version 1 of every customer, valid from the account creation date."""
    first_versions = customers.select(
        "customer_id",
        lit(1).alias("version"),
        *TRACKED_COLUMNS,
        col("create_date").alias("valid_from"),
        lit(None).cast(TIMESTAMP_NTZ).alias("valid_to"),
        lit(True).alias("is_current"),
        lit(None).cast("long").alias("seq"),
    )
    draft.write(HISTORY, first_versions, choose_bucketing(customers, "customer_id"))


def update_history(draft: Draft, updates: DataFrame) -> None:
    """Add a history version for each update that changes a customer's store, address or status.

    Late-arriving updates are inserted in `seq` order, and subsequent versions are renumbered.
    """
    candidates = updates.select(
        "customer_id", *TRACKED_COLUMNS, col("changed_at").alias("valid_from"), "seq"
    )
    candidates = _upsert_updates(
        draft, HISTORY_UPDATES, candidates, ["customer_id", "seq"]
    )
    draft.merge(HISTORY, candidates, ["customer_id"], _rebuild_versions)


def _upsert_updates(
    draft: Draft, table_name: str, updates: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Upsert the latest update per key and return all stored updates for the affected customers."""
    merge_on_read = MergeOnRead.latest(updates.columns, key_columns, "seq")
    draft.append(table_name, updates, sorted_by="customer_id", fold=merge_on_read)
    return filter_by_ids(draft[table_name], updates.select("customer_id"))


def _rebuild_versions(stored: DataFrame, offers: DataFrame) -> DataFrame:
    snapshot_versions = stored.where(col("seq").isNull()).select(*offers.columns)
    versions = scan_groups(
        snapshot_versions.unionByName(offers), ["customer_id"], _number_versions
    )
    return versions.select(*stored.columns)


def _number_versions(candidates: DataFrame, scan: Scan) -> DataFrame:
    tracked = struct(*TRACKED_COLUMNS)
    previous = earlier_max(struct("seq", tracked.alias("tracked")))
    versions = scan(candidates, ["seq"], previous=previous).where(
        ~col("previous.tracked").eqNullSafe(tracked)
    )
    versions = scan(versions.drop("previous"), ["seq"], earlier=preceding_sum(lit(1)))
    versions = scan(
        versions, [desc("seq")], next=earlier_min(struct("seq", "valid_from"))
    )
    return versions.withColumns(
        {
            "version": (zeroifnull("earlier") + 1).cast("int"),
            "valid_to": col("next.valid_from"),
            "is_current": col("next").isNull(),
        }
    )
