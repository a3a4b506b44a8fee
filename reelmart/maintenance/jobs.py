"""Maintenance jobs that modify stored tables.

Each job publishes to `target_dir`, or to a new scratch directory if none is given. Jobs that apply
a change feed initialize an empty target from the snapshot in `source_dir`, and otherwise update
the existing tables.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DecimalType

from reelmart.functions.dates import month_key, timestamp_ntz_literal
from reelmart.maintenance import (
    customers,
    film_text,
    incremental,
    integrity,
    lookups,
    payment_loads,
    references,
    writes,
)
from reelmart.model.normalized import BASE_TABLES
from reelmart.model.shop import CUSTOMERS, FILM_TEXT, FILMS, RENTALS
from reelmart.model.star import DIM_CUSTOMER, FACT_PAYMENT, FACT_RENTAL
from reelmart.model.tables import (
    BIGINT,
    INT,
    TIMESTAMP_NTZ,
    Field,
    Table,
    partition_by_month,
)
from reelmart.operators.rowsets import union_all
from reelmart.sources.normalized import NormalizedFolder
from reelmart.sources.releases import Draft, choose_bucketing
from reelmart.sources.retention import compact_all, expire_releases
from reelmart.sources.shop import Shop
from reelmart.warehouse.dimensions import build_customer_dimension
from reelmart.warehouse.facts import RentalDimensions
from reelmart.warehouse.key_maps import prepare_key_maps, with_natural_ids

# Watermark key: the date, as an ordinal, through which both rentals and payments are merged.
MERGED_THROUGH = "merged_through"

TYPED_PAYMENTS = Table(
    "typed_payments",
    (
        Field("payment_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("rental_id", BIGINT, nullable=True),
        Field("amount", DecimalType(5, 2)),
        Field("payment_date", TIMESTAMP_NTZ),
        Field("year_month", INT),
    ),
    primary_key=("payment_id",),
    partitioning=partition_by_month("year_month"),
)


def sync_film_text(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply the film change log to the mirror of id, title and description."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    if FILM_TEXT.name not in draft:
        film_text.initialize_mirror(draft, shop.films)
    film_text.apply_changes(draft, shop.film_changes)
    return film_text.read_mirror(draft.publish())


def sync_film_text_corrected(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the mirror, including changes to or from null, and flag the stale rows."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    draft.write(
        "film_text_repaired",
        film_text.build_corrected_mirror(shop.films, shop.film_changes),
    )
    return draft.publish()["film_text_repaired"]


def payments_typed_write(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    append_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Overwrite the typed payment table with rows before `append_from`, then append newer ones."""
    draft = Draft(spark, target_dir)
    payments = Shop.from_folder(spark, source_dir).payments
    payments = payments.withColumn("year_month", month_key("payment_date"))
    is_older = col("payment_date") < timestamp_ntz_literal(append_from)
    writes.insert(draft, TYPED_PAYMENTS, payments.where(is_older), overwrite=True)
    writes.insert(draft, TYPED_PAYMENTS, payments.where(~is_older))
    return draft.publish()[TYPED_PAYMENTS.name]


def customer_insert_missing(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert new customers from the feed, leaving existing ones unchanged.

    `inserted` flags the rows that came from the feed.
    """
    draft, updates = _load_customers_and_updates(spark, source_dir, target_dir)
    writes.insert_missing(draft, CUSTOMERS, updates)
    inserted = col("last_seq").isNotNull().alias("inserted")
    return draft.publish()[CUSTOMERS.name].select(*CUSTOMERS.columns, inserted)


def customer_upsert_stamped(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the customer feed, setting `last_update` only for new or changed rows."""
    draft, updates = _load_customers_and_updates(spark, source_dir, target_dir)
    writes.upsert_with_timestamps(draft, CUSTOMERS, updates)
    return draft.publish()[CUSTOMERS.name].select(*CUSTOMERS.columns)


def dim_customer_merge(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the customer feed into the dimension and return it with old and new surrogate keys.

    `is_new` flags customers absent from the source snapshot, regardless of which run inserted them.
    """
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    if DIM_CUSTOMER.name not in draft:
        dimension = build_customer_dimension(shop.rental_customers, shop.addresses)
        draft.write(
            DIM_CUSTOMER.name,
            dimension,
            choose_bucketing(shop.rental_customers, "customer_id"),
        )
    before = draft[DIM_CUSTOMER.name].selectExpr(
        "customer_id", "customer_key AS previous_key"
    )
    updates = customers.validate_updates(draft, shop.customer_updates)
    customers.merge_dimension(draft, updates, shop.addresses)
    merged = draft.publish()[DIM_CUSTOMER.name].join(before, "customer_id", "left")
    snapshot_ids = shop.rental_customers.select(
        "customer_id", lit(False).alias("is_new")
    )
    merged = merged.join(snapshot_ids, "customer_id", "left").fillna({"is_new": True})
    previous_key = when(~col("is_new"), col("previous_key")).alias("previous_key")
    return merged.select(
        "customer_key", previous_key, *DIM_CUSTOMER.columns[1:], "is_new"
    )


def dim_customer_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 history of each customer's store, address and status."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    if customers.HISTORY not in draft:
        customers.initialize_history(draft, shop.rental_customers)
    customers.update_history(
        draft, customers.validate_updates(draft, shop.customer_updates)
    )
    return draft.publish()[customers.HISTORY].drop("seq")


def agg_rental_month_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    loaded_until: datetime = datetime(2024, 12, 1),
    resume: bool = False,
) -> DataFrame:
    """Incrementally update the monthly rental aggregate with rows modified since `loaded_until`.

    An empty target is first loaded with the rows modified before that time. With `resume`, the
    watermark from earlier runs is used as the cutoff instead. Rows with a null `last_update` are
    compared on every run but, like any other row, only affect the aggregate if they have changed.
    """
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    key_maps = RentalDimensions(
        *prepare_key_maps(shop, draft, "customer", "film", "store")
    )
    table, cutoff = incremental.RENTAL_MONTHS, timestamp_ntz_literal(loaded_until)
    if FACT_RENTAL.name not in draft or FACT_PAYMENT.name not in draft:
        initial_load = {
            n: shop[n].where(col("last_update") < cutoff)
            for n in ("rentals", "payments")
        }
        incremental.write_facts(draft, shop.replacing(**initial_load), key_maps)
    if table.name not in draft:
        incremental.write_rental_months(draft)
    if resume and MERGED_THROUGH in draft.marks:
        cutoff = timestamp_ntz_literal(date.fromordinal(draft.marks[MERGED_THROUGH]))

    before = draft[table.name]
    batch = incremental.get_changes_since(shop, cutoff)
    incremental.merge_change_batch(draft, shop, batch, key_maps)
    if watermark := batch.written_through():
        draft.marks[MERGED_THROUGH] = watermark.toordinal()
    after = draft.publish()[table.name]
    merged = incremental.with_merge_action(before, after, list(table.primary_key))
    return with_natural_ids(merged, key_maps.films, key_maps.stores).select(
        "year_month", "film_id", "store_id", "rental_count", "revenue", "action"
    )


def fact_compact_expire(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    loads_until: tuple[date, ...] = (
        date(2024, 10, 1),
        date(2024, 11, 1),
        date(2024, 12, 1),
    ),
    keep: int = 2,
) -> DataFrame:
    """Load a payment fact in batches, compact before the last, and expire all but `keep` releases.

    Each load and the compaction publish a release. Returns monthly totals per retained release.
    """
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    for cutoff in loads_until:
        batch = shop.payments.where(col("last_update") < timestamp_ntz_literal(cutoff))
        payment_loads.append_payments(draft, batch, shop.rental_customers)
        draft.publish()
    compact_all(draft)
    payment_loads.append_payments(draft, shop.payments, shop.rental_customers)
    latest_release = draft.publish()
    expire_releases(draft, keep)
    return payment_loads.retained_month_totals(latest_release)


def lookup_merge_cascade(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Deduplicate a normalized export's lookup tables and return the foreign key changes."""
    draft = Draft(spark, target_dir)
    lookups.merge_lookups(draft, NormalizedFolder(spark, source_dir))
    return draft.publish()[lookups.CHANGES]


def source_integrity_repair(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Audit all foreign keys of a normalized export and publish a copy without violations."""
    draft = Draft(spark, target_dir)
    integrity.repair_references(draft, NormalizedFolder(spark, source_dir), BASE_TABLES)
    return draft.publish()[integrity.FINDINGS]


def cascade_film_ids(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Cascade film id updates from the change log to every table that references a film."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    id_updates = shop.film_changes.where(col("op") == "update").selectExpr(
        "seq", "old_film_id AS old_id", "new_film_id AS new_id"
    )
    references.cascade_id_updates(
        draft, shop, FILMS, references.resolve_final_ids(id_updates)
    )
    release = draft.publish()
    id_columns = {
        "films": "old_film_id",
        "inventory": "inventory_id",
        "film_actors": "actor_id",
    }
    return union_all(
        release[name].select(
            lit(name).alias("table_name"),
            col(id_column).alias("row_id"),
            "old_film_id",
            "film_id",
        )
        for name, id_column in id_columns.items()
    )


def delete_customers_restricted(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Delete inactive customers unless rentals or payments still reference them."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    references.delete_rows(draft, shop, CUSTOMERS, ~col("active"), all_or_nothing)
    return draft.publish()["rental_customers_delete_requests"].select(
        "customer_id",
        col("refs_in_rentals").alias("rental_refs"),
        col("refs_in_payments").alias("payment_refs"),
        "deleted",
    )


def purge_rentals_detach_payments(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    returned_before: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Delete old returned rentals, nullify payment references to them, and return all payments."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    references.delete_rows(
        draft,
        shop,
        RENTALS,
        col("return_date") < timestamp_ntz_literal(returned_before),
    )
    return draft.publish()["payments"]


def _load_customers_and_updates(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> tuple[Draft, DataFrame]:
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    writes.prepare_for_feed(draft, CUSTOMERS, shop.rental_customers)
    return draft, customers.validate_updates(draft, shop.customer_updates)
