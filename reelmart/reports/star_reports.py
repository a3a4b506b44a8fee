"""Reports over the star schema, supporting both stored and live stars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from reelmart.functions.dates import date_key_to_date
from reelmart.functions.money import MEAN_DAYS_TYPE, MEAN_MONEY_TYPE, exact_mean
from reelmart.functions.text import full_name
from reelmart.model.star import TABLE_LABELS
from reelmart.operators.numbering import count_smaller
from reelmart.operators.rowsets import top_k, union_all
from reelmart.sources.scratch import materialize
from reelmart.warehouse.aggregates import (
    avg_rental_days,
    get_rentals_with_revenue,
    revenue,
)
from reelmart.warehouse.star import Star, StoredStar

_NAME_COLUMNS = ("first_name", "last_name")
_LOCATION_COLUMNS = ("city", "country")


def rental_summary(star: Star) -> DataFrame:
    """Return rentals started within the calendar range, with customer, film and store location."""
    rentals = star.rentals(
        customer=_NAME_COLUMNS, film=("title", "category"), store=_LOCATION_COLUMNS
    )
    return summarize_rentals(rentals.where(star.in_calendar("rental_date")))


def summarize_rentals(enriched_rentals: DataFrame) -> DataFrame:
    """Select the rental summary columns from rentals already joined to all their dimensions."""
    return enriched_rentals.select(
        "rental_id",
        col("first_name").alias("customer_first_name"),
        col("last_name").alias("customer_last_name"),
        col("title").alias("film_title"),
        "category",
        *_LOCATION_COLUMNS,
        date_key_to_date("rental_date_id").alias("rental_date"),
        "days_rented",
        "rental_rate",
    )


def payment_summary(star: Star) -> DataFrame:
    """Return payments within the calendar range, with customer location and payment type."""
    payments = star.payments(customer=(*_NAME_COLUMNS, *_LOCATION_COLUMNS))
    return payments.where(star.in_calendar("payment_date")).select(
        "payment_id",
        col("first_name").alias("customer_first_name"),
        col("last_name").alias("customer_last_name"),
        *_LOCATION_COLUMNS,
        date_key_to_date("payment_date_id").alias("payment_date"),
        "amount",
        when(col("rental_key").isNull(), "Other")
        .otherwise("Rental")
        .alias("payment_type"),
    )


def film_performance(
    star: Star, corrected: bool = False, rentals: DataFrame | None = None
) -> DataFrame:
    """Return rental counts, revenue and averages per film and store.

    A film with no rentals has one row with a zero count and null location, revenue and averages.
    Pass a stored `get_rentals_with_revenue` result as `rentals` to avoid joining the fact tables.
    """
    rentals = get_rentals_with_revenue(star) if rentals is None else rentals
    return _film_store_totals(star, rentals, corrected, store=_LOCATION_COLUMNS).select(
        "title",
        "category",
        *_LOCATION_COLUMNS,
        "rental_count",
        "total_revenue",
        "avg_rental_rate",
        "avg_rental_days",
    )


def top_films(star: Star, k: int = 5, corrected: bool = False) -> DataFrame:
    """Return the top `k` (film, store) pairs by revenue. A title can appear more than once."""
    totals = _film_store_totals(star, get_rentals_with_revenue(star), corrected)
    return top_k(totals, k, desc("total_revenue"), "film_id", "store_id").select(
        "position",
        "title",
        "category",
        "rental_count",
        "total_revenue",
        "avg_rental_days",
    )


def film_ranking(star: Star) -> DataFrame:
    """Rank films by revenue across all stores, counting each rental once."""
    rentals = get_rentals_with_revenue(star)
    per_film = rentals.groupBy("film_key").agg(
        count("*").alias("rental_count"),
        count_distinct("store_key").alias("store_count"),
        revenue().alias("total_revenue"),
        avg_rental_days(col("days_rented"), MEAN_DAYS_TYPE, corrected=True).alias(
            "avg_rental_days"
        ),
    )
    ranked = count_smaller(
        materialize(per_film, "films"), {"ahead": -col("total_revenue")}
    )
    films = star.films("title").join(ranked, "film_key", "left")
    return films.select(
        "film_id",
        "title",
        zeroifnull("rental_count").alias("rental_count"),
        zeroifnull("store_count").alias("store_count"),
        "total_revenue",
        "avg_rental_days",
        (col("ahead") + 1).alias("revenue_rank"),
    )


def customer_lifetime_value(star: Star, corrected: bool = False) -> DataFrame:
    """Return each customer's rental count, lifetime value, last payment date and average payment.

    The default matches the warehouse: lifetime value counts each payment once per rental by that
    customer, and the last payment date ignores dates outside the calendar range. With `corrected`,
    each payment is counted once and all dates are considered.
    """
    payments = star.payments(check_customer=False, check_rental=False)
    if not corrected:
        in_range_date_id = when(
            star.in_calendar("payment_date"), col("payment_date_id")
        )
        payments = payments.withColumn("payment_date_id", in_range_date_id)
    return _customer_totals(
        star, payments, corrected, customer=_LOCATION_COLUMNS
    ).select(
        "customer_id",
        "customer_name",
        *_LOCATION_COLUMNS,
        "rental_count",
        "lifetime_value",
        date_key_to_date("last_date_id").alias("last_payment_date"),
        "avg_payment",
    )


def top_customers(star: Star, k: int = 5, corrected: bool = False) -> DataFrame:
    """Return the top `k` customers by lifetime value."""
    payments = star.payments(check_customer=False, check_rental=False)
    totals = _customer_totals(star, payments, corrected)
    return top_k(totals, k, desc("lifetime_value"), "customer_id").select(
        "position", "customer_name", "rental_count", "lifetime_value", "avg_payment"
    )


def store_performance(star: Star, rentals: DataFrame | None = None) -> DataFrame:
    """Return each store's rental count, revenue, distinct customer count and average payment.

    Stores with no rentals are included. See `film_performance` for the `rentals` parameter.
    """
    rentals = get_rentals_with_revenue(star) if rentals is None else rentals
    totals = rentals.groupBy("store_key").agg(
        count("*").alias("rentals"),
        revenue().alias("total_revenue"),
        count_distinct("customer_key").alias("renters"),
        F.sum("payments").alias("payments"),
    )
    mean_payment = exact_mean(col("total_revenue"), col("payments"), MEAN_MONEY_TYPE)
    stores = star.stores(*_LOCATION_COLUMNS, "manager_name").join(
        totals, "store_key", "left"
    )
    return stores.select(
        "store_id",
        *_LOCATION_COLUMNS,
        "manager_name",
        zeroifnull("rentals").alias("total_rentals"),
        "total_revenue",
        zeroifnull("renters").alias("unique_customers"),
        mean_payment.alias("avg_transaction_value"),
    )


def customer_activity(star: Star) -> DataFrame:
    """Return each customer's rental, distinct film and payment totals, defaulting to 0."""
    rentals = star.rentals(check_customer=False)
    payments = star.payments(check_customer=False)
    rental_counts = rentals.groupBy("customer_key").agg(
        count("*").alias("rental_count"), count_distinct("film_key").alias("film_count")
    )
    payment_totals = payments.groupBy("customer_key").agg(
        count("*").alias("payment_count"),
        F.sum("amount").alias("total_amount"),
        count("rental_key").alias("linked_payments"),
    )
    return (
        star.customers()
        .join(rental_counts, "customer_key", "left")
        .join(payment_totals, "customer_key", "left")
        .drop("customer_key")
        .fillna(0)
    )


def category_performance(star: StoredStar, film_categories: DataFrame) -> DataFrame:
    """Return the film count, rental count and revenue for every category.

    A film in multiple categories is counted in full in each one.
    """
    per_film = get_rentals_with_revenue(star).groupBy("film_key")
    per_film = per_film.agg(count("*").alias("rentals"), revenue().alias("paid"))
    totals = (
        film_categories.join(star.films().join(per_film, "film_key", "left"), "film_id")
        .groupBy("category_id")
        .agg(
            count("*").alias("film_count"),
            F.sum("rentals").alias("rental_count"),
            revenue().alias("revenue"),
        )
    )
    categories = star["dim_category"]
    measures = (zeroifnull(name).alias(name) for name in totals.columns[1:])
    return categories.join(totals, "category_id", "left").select(
        *categories.columns, *measures
    )


def row_counts(star: StoredStar) -> DataFrame:
    """Return the row count of each stored table, sorted by table label."""
    counts = (
        star[name].agg(lit(label).alias("table_name"), count("*").alias("row_count"))
        for name, label in TABLE_LABELS.items()
    )
    return union_all(counts).orderBy("table_name")


def _film_store_totals(
    star: Star, rentals: DataFrame, corrected: bool, store: tuple[str, ...] = ()
) -> DataFrame:
    totals = rentals.groupBy("film_key", "store_key").agg(
        count("*").alias("rentals"),
        revenue().alias("total_revenue"),
        avg_rental_days(col("days_rented"), MEAN_DAYS_TYPE, corrected).alias(
            "avg_rental_days"
        ),
    )
    totals_with_store = totals.join(star.stores(*store), "store_key")
    # All rentals of a film share its rental rate, so the mean equals that rate.
    mean_rate = when(
        col("rentals").isNotNull(), col("rental_rate").cast(MEAN_MONEY_TYPE)
    )
    return (
        star.films("title", "category", "rental_rate")
        .join(totals_with_store, "film_key", "left")
        .withColumns(
            {"rental_count": zeroifnull("rentals"), "avg_rental_rate": mean_rate}
        )
    )


def _customer_totals(
    star: Star, payments: DataFrame, corrected: bool, customer: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate rentals and payments by customer before joining to avoid join fan-out."""
    rental_counts = star.rentals(check_customer=False).groupBy("customer_key").count()
    payment_totals = payments.groupBy("customer_key").agg(
        count("*").alias("payments"),
        F.sum("amount").alias("paid"),
        F.max("payment_date_id").alias("last_date_id"),
    )
    lifetime_value = col("paid")
    if not corrected:
        lifetime_value = (lifetime_value * coalesce("count", lit(1))).cast(
            DecimalType(38, 2)
        )
    return (
        star.customers(*_NAME_COLUMNS, *customer)
        .join(rental_counts, "customer_key", "left")
        .join(payment_totals, "customer_key", "left")
        .withColumns(
            {
                "customer_name": full_name(),
                "rental_count": zeroifnull("count"),
                "lifetime_value": lifetime_value,
                "avg_payment": exact_mean(
                    col("paid"), col("payments"), MEAN_MONEY_TYPE
                ),
            }
        )
    )
