"""Customer analytics: cohort retention, RFM scores, basket analysis and duplicate accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lower,
    struct,
    to_date,
    to_json,
    trim,
    unix_date,
    when,
)

from reelmart.functions.dates import month_key, month_key_to_index
from reelmart.functions.money import cast_to_total
from reelmart.operators.baskets import frequent_pairs
from reelmart.operators.graphs import connected_components
from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import count_smaller
from reelmart.routines.loans import film_rentals
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop

MAX_RFM_SCORE = 5


def compute_cohort_retention(shop: Shop) -> DataFrame:
    """Compute retention and rental counts by cohort (first rental month) and months elapsed."""
    active_months = (
        shop.rentals.groupBy(
            "customer_id", month_key("rental_date").alias("year_month")
        )
        .count()
        .join(shop.rental_customers, "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("year_month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        month_key_to_index("year_month") - month_key_to_index("cohort_month")
    ).alias("months_since")
    cohort_activity = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), F.sum("count").alias("rental_count")
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "rental_count",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def compute_rfm_scores(shop: Shop) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quintile scores, 1 to 5. Ties share a score."""
    customer_metrics = shop.payments.groupBy("customer_id").agg(
        to_date(F.max("payment_date")).alias("last_payment_date"),
        count("*").alias("payment_count"),
        F.sum("amount").alias("total_amount"),
    )
    customer_metrics = materialize(
        customer_metrics.join(shop.rental_customers, "customer_id", "left_semi"),
        "payers",
    )
    customer_count = customer_metrics.count()
    measures = {
        "recency_score": unix_date("last_payment_date"),
        "frequency_score": col("payment_count"),
        "money_score": col("total_amount"),
    }
    return count_smaller(customer_metrics, measures).withColumns(
        {
            name: expr(f"int(1 + {MAX_RFM_SCORE} * {name} div {customer_count})")
            for name in measures
        }
    )


def find_films_rented_together(shop: Shop, min_support_count: int) -> DataFrame:
    """Find frequent film pairs, where a basket is rentals with the same customer, staff and time."""
    basket_items = film_rentals(shop).select(
        struct("customer_id", "staff_id", "rental_date").alias("basket"),
        col("film_id").alias("item"),
    )
    pairs = frequent_pairs(basket_items, min_support_count)
    return pairs.toDF(
        "film_a", "film_b", "together", "checkouts_a", "checkouts_b", "lift"
    )


def find_duplicate_accounts(shop: Shop) -> DataFrame:
    """Cluster accounts that match transitively on email, or on both address and name."""
    email = _normalize_text("email")
    match_keys = array(
        when(email != "", to_json(struct(email.alias("email")))),
        to_json(
            struct(
                "address_id",
                _normalize_text("first_name").alias("first"),
                _normalize_text("last_name").alias("last"),
            )
        ),
    )
    accounts = shop.rental_customers.withColumnRenamed("customer_id", "member")
    edges = accounts.select("member", explode(match_keys).alias("hub")).dropna()
    clusters = connected_components(accounts, edges).toDF(
        "customer_id", "person_id", "account_count"
    )

    account_totals = shop.payments.groupBy("customer_id").agg(
        F.sum("amount").alias("paid")
    )
    by_person = clusters.join(account_totals, "customer_id", "left").groupBy(
        "person_id"
    )
    return lookup_join(
        clusters,
        by_person.agg(cast_to_total(F.sum("paid")).alias("person_paid")),
        ["person_id"],
    )


def _normalize_text(column: str) -> Column:
    return lower(trim(column))
