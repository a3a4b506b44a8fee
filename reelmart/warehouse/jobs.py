"""Jobs that build and publish a single star schema table and return the stored data.

Each job writes to `target_dir`, or to a new scratch directory if none is given. Existing surrogate
keys are preserved so that the target's other tables stay valid. To build all tables together, use
`reelmart.plans.jobs.star_full_refresh`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmart.model import star as model
from reelmart.model.tables import Table
from reelmart.sources.releases import Draft
from reelmart.sources.shop import Shop
from reelmart.warehouse import aggregates, calendar, dimensions, facts
from reelmart.warehouse.key_maps import (
    prepare_key_maps,
    read_stored_keys,
    with_natural_ids,
    with_surrogate_keys,
)
from reelmart.warehouse.star import LiveStar

_RENTAL_MONTH_MEASURES = ("rental_count", "revenue", "avg_rental_days")
_PAYMENT_MONTH_MEASURES = ("total_payments", "total_amount", "avg_payment")


def dim_date(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension from the first rental to the last return."""
    dates = calendar.trading_calendar(Shop.from_folder(spark, source_dir))
    return _publish(Draft(spark, target_dir), model.DIM_DATE, dates)


def dim_date_corrected(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish a date dimension covering every rental, return and payment date."""
    dates = calendar.full_calendar(Shop.from_folder(spark, source_dir))
    return _publish(Draft(spark, target_dir), model.DIM_DATE, dates)


def dim_date_extend(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Extend the stored date dimension to cover every fact date, flagging new dates as `added`.

    If the target has no date dimension, it is first initialized with the trading calendar.
    """
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    if "dim_date" not in draft:
        _publish(draft, model.DIM_DATE, calendar.trading_calendar(shop))
    existing_df = draft["dim_date"].select("date_id", lit(False).alias("added"))
    calendar.extend_calendar(draft, calendar.full_calendar(shop))
    return (
        draft.publish()["dim_date"]
        .join(existing_df, "date_id", "left")
        .fillna({"added": True})
    )


def dim_customer(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the customer dimension with status, flattened location and a surrogate key."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    existing_keys = read_stored_keys(draft, "customer")
    df = dimensions.build_customer_dimension(
        shop.rental_customers, shop.addresses, existing_keys
    )
    return _publish(draft, model.DIM_CUSTOMER, df)


def dim_category(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the film category dimension with a surrogate key."""
    df = dimensions.get_categories(Shop.from_folder(spark, source_dir))
    return _publish_dimension(Draft(spark, target_dir), "category", df)


def dim_film(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the film dimension with language, category list and a surrogate key."""
    df = dimensions.film_rows(Shop.from_folder(spark, source_dir).films)
    return _publish_dimension(Draft(spark, target_dir), "film", df)


def dim_actor(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the actor dimension with a surrogate key."""
    df = dimensions.select_actor_columns(Shop.from_folder(spark, source_dir).actors)
    return _publish_dimension(Draft(spark, target_dir), "actor", df)


def dim_store(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the store dimension with location, manager and a surrogate key."""
    shop = Shop.from_folder(spark, source_dir)
    df = dimensions.store_rows(shop.stores, shop.addresses, shop.staff)
    return _publish_dimension(Draft(spark, target_dir), "store", df)


def fact_rental(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the rental fact table with surrogate keys and return it with natural ids."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    key_maps = facts.RentalDimensions(
        *prepare_key_maps(shop, draft, "customer", "film", "store")
    )
    df = facts.build_rental_facts(shop.rentals, shop.inventory, key_maps)
    return with_natural_ids(_publish(draft, model.FACT_RENTAL, df), *key_maps).select(
        "rental_key",
        "rental_id",
        "rental_date_id",
        "return_date_id",
        "customer_id",
        "film_id",
        "store_id",
        "days_rented",
        "rental_rate",
    )


def fact_payment(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the payment fact table with surrogate keys and return it with natural ids."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    (customers,) = prepare_key_maps(shop, draft, "customer")
    df = facts.build_payment_facts(shop.payments, customers, LiveStar(shop).rentals())
    return with_natural_ids(_publish(draft, model.FACT_PAYMENT, df), customers).select(
        "payment_key",
        "payment_id",
        "payment_date_id",
        "customer_id",
        col("rental_key").alias("rental_id"),
        "amount",
    )


def fact_film_actor(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the film-actor bridge table and return it with both natural ids."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    key_maps = prepare_key_maps(shop, draft, "film", "actor")
    stored_df = _publish(
        draft,
        model.FACT_FILM_ACTOR,
        facts.build_film_actor_bridge(shop.film_actors, *key_maps),
    )
    return with_natural_ids(stored_df, *key_maps).select(
        "film_key", "actor_key", "film_id", "actor_id"
    )


def agg_rental_by_film_store_month(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish rental count, revenue and average days rented per month, film and store."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    key_maps = prepare_key_maps(shop, draft, "film", "store")
    df = with_surrogate_keys(
        aggregates.build_monthly_rentals(LiveStar(shop)), *key_maps
    )
    stored_df = with_natural_ids(_publish(draft, model.AGG_RENTAL, df), *key_maps)
    return stored_df.select(
        "year_month", "film_id", "store_id", *_RENTAL_MONTH_MEASURES
    )


def agg_payment_by_customer_month(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish payment count, sum and average per month and customer."""
    shop = Shop.from_folder(spark, source_dir)
    draft = Draft(spark, target_dir)
    key_maps = prepare_key_maps(shop, draft, "customer")
    df = with_surrogate_keys(
        aggregates.build_monthly_payments(LiveStar(shop)), *key_maps
    )
    stored_df = with_natural_ids(_publish(draft, model.AGG_PAYMENT, df), *key_maps)
    return stored_df.select("year_month", "customer_id", *_PAYMENT_MONTH_MEASURES)


def agg_rental_month_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate rentals by month over all dates, with an unweighted average of returned rentals."""
    star = LiveStar(Shop.from_folder(spark, source_dir))
    monthly_df = aggregates.build_monthly_rentals(star, corrected=True)
    return monthly_df.withColumnsRenamed(
        {"film_key": "film_id", "store_key": "store_id"}
    )


def agg_payment_month_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate payments by month, including those dated outside the calendar."""
    star = LiveStar(Shop.from_folder(spark, source_dir))
    monthly_df = aggregates.build_monthly_payments(star, corrected=True)
    return monthly_df.withColumnRenamed("customer_key", "customer_id")


def _publish_dimension(draft: Draft, entity: str, rows: DataFrame) -> DataFrame:
    keyed_df = dimensions.with_keys(rows, entity, read_stored_keys(draft, entity))
    return _publish(draft, model.STAR_TABLES[f"dim_{entity}"], keyed_df)


def _publish(draft: Draft, table: Table, rows: DataFrame) -> DataFrame:
    stored_df = draft.write_table(table, rows)
    draft.publish()
    return stored_df
