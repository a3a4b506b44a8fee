"""Revenue by period, location, category and actor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    format_string,
    inline,
    lag,
    lit,
    row_number,
    struct,
)

from reelmart.analytics.casts import known_roles
from reelmart.functions.dates import (
    month_key,
    month_key_to_index,
    date_key_to_month_key,
)
from reelmart.functions.money import cast_to_total
from reelmart.functions.text import distinct_category_names
from reelmart.operators.joins import lookup_join
from reelmart.sources.shop import Shop
from reelmart.warehouse.star import Star

# Grouping columns for each level of the store hierarchy.
LOCATION_LEVELS = {"all": (), "country": ("country",), "store": ("store_id",)}

# (Months per period, label format) for each level of the date hierarchy. The format arguments
# are year, quarter and month.
PERIOD_LEVELS = {
    "all": (None, "all"),
    "year": (12, "%1$04d"),
    "quarter": (3, "%1$04d-Q%2$d"),
    "month": (1, "%1$04d-%3$02d"),
}


def compute_revenue_rollup(star: Star) -> DataFrame:
    """Roll up rental payment counts, revenue and exact distinct customers by period and location.

    A distinct count over grouping sets would replicate each payment twelve times. Instead, each
    customer is counted only on their first occurrence in a period and location. This makes the
    counts additive, so only one row per store and month is expanded to the twelve levels.
    """
    month = col("month")
    date_parts = floor(month / 12), floor(month % 12 / 3) + 1, month % 12 + 1
    first_seen_counts, level_structs = [], []
    for location_level, location_columns in LOCATION_LEVELS.items():
        previous_month = col(f"month_before_in_{location_level}")
        location = (
            col(*location_columns).cast("string") if location_columns else lit("all")
        )
        for period_level, (period_months, label_format) in PERIOD_LEVELS.items():
            is_first = previous_month.isNull()
            if period_months is not None:
                is_first |= previous_month < month - month % period_months
            first_seen_counts.append(
                count_if(is_first).alias(f"{location_level}_{period_level}")
            )
            level_structs.append(
                struct(
                    format_string(label_format, *date_parts).alias("period"),
                    lit(location_level).alias("place_level"),
                    location.alias("place"),
                    col(f"{location_level}_{period_level}").alias("newcomers"),
                )
            )
    return (
        _aggregate_payer_months(star)
        .groupBy("store_id", "country", "month")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("paid").alias("paid"),
            *first_seen_counts,
        )
        .select(inline(array(*level_structs)), "payments", "paid")
        .groupBy("period", "place_level", "place")
        .agg(
            F.sum("payments").alias("payment_count"),
            cast_to_total(F.sum("paid")).alias("revenue"),
            F.sum("newcomers").alias("customers"),
        )
    )


def get_top_films_by_category_month(shop: Shop, k: int) -> DataFrame:
    """Return the top `k` films by revenue per category and month, with prior-month revenue.

    Spark limits each task to its top `k` rows per category and month before the ranking shuffle.
    """
    monthly_revenue = (
        shop.payments.select(
            "rental_id", month_key("payment_date").alias("year_month"), "amount"
        )
        .join(shop.rentals, "rental_id")
        .join(shop.inventory, "inventory_id")
        .groupBy("film_id", "year_month")
        .agg(F.sum("amount").alias("revenue"))
    )
    film_window = Window.partitionBy("film_id").orderBy(
        month_key_to_index("year_month")
    )
    previous_revenue = first("revenue").over(film_window.rangeBetween(-1, -1))
    rank_window = Window.partitionBy("year_month", "category").orderBy(
        desc("revenue"), "film_id"
    )
    return (
        monthly_revenue.withColumn("previous_revenue", previous_revenue)
        .join(
            shop.films.select(
                "film_id", "title", distinct_category_names().alias("names")
            ),
            "film_id",
        )
        .withColumn("category", explode("names"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= k)
        .select(
            "year_month",
            "category",
            "position",
            "film_id",
            "title",
            "revenue",
            "previous_revenue",
        )
    )


def compute_actor_revenue(shop: Shop) -> DataFrame:
    """Compute each actor's film count, rental count and revenue (full and split across the cast)."""
    roles = known_roles(shop)
    rental_revenue = shop.payments.groupBy("rental_id").agg(
        F.sum("amount").alias("paid")
    )
    film_revenue = (
        shop.rentals.select("rental_id", "inventory_id")
        .join(rental_revenue, "rental_id", "left")
        .join(shop.inventory, "inventory_id")
        .groupBy("film_id")
        .agg(count("*").alias("rentals"), F.sum("paid").alias("paid"))
    )
    cast_sizes = roles.groupBy("film_id").agg(count("*").alias("cast_size"))
    role_revenue = lookup_join(
        roles, cast_sizes.join(film_revenue, "film_id", "left"), ["film_id"]
    )
    actor_totals = role_revenue.groupBy("actor_id").agg(
        count("*").alias("film_count"),
        F.sum("rentals").alias("rental_count"),
        cast_to_total(F.sum("paid")).alias("revenue"),
        F.sum(col("paid").cast("double") / col("cast_size")).alias("shared_revenue"),
    )
    return (
        shop.actors.select("actor_id").join(actor_totals, "actor_id", "left").fillna(0)
    )


def _aggregate_payer_months(star: Star) -> DataFrame:
    """Aggregate payments by customer, store and month, with a lagged month per location level."""
    monthly_payments = (
        star.payments(check_customer=False, check_rental=False)
        .join(star.rentals().select("rental_key", "store_key"), "rental_key")
        .withColumn("year_month", date_key_to_month_key("payment_date_id"))
        .groupBy(
            "customer_key", "store_key", month_key_to_index("year_month").alias("month")
        )
        .agg(count("*").alias("payments"), F.sum("amount").alias("paid"))
        .join(star.stores("country").fillna({"country": "(unknown)"}), "store_key")
    )
    return star.of_known_customers(monthly_payments).withColumns(
        {
            f"month_before_in_{level}": lag("month").over(
                Window.partitionBy("customer_key", *columns).orderBy("month")
            )
            for level, columns in LOCATION_LEVELS.items()
        }
    )
