"""Monthly aggregates and the rental measures they share with the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull
from pyspark.sql.types import DecimalType

from reelmart.functions.dates import date_key_to_month_key
from reelmart.functions.money import exact_mean
from reelmart.model.tables import TOTAL
from reelmart.warehouse.star import Star


def get_rentals_with_revenue(star: Star) -> DataFrame:
    return with_revenue(star.rentals(), star.payments(check_rental=False))


def with_revenue(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each rental's payment count (`payments`) and sum (`paid`), both null without payments.

    Aggregating before the join keeps one row per rental, so rental counts need no distinct.
    """
    payment_totals = payments.groupBy("rental_key").agg(
        count("*").alias("payments"), F.sum("amount").alias("paid")
    )
    return rentals.join(payment_totals, "rental_key", "left")


def revenue() -> Column:
    """Return the sum of `paid`, or null if the group has no payments."""
    return F.sum("paid").cast(TOTAL)


def avg_rental_days(days: Column, dtype: DecimalType, corrected: bool) -> Column:
    """Return the average of `days`, ignoring nulls.

    By default, each rental is weighted by its payment count, with a minimum weight of 1. With
    `corrected`, the average is unweighted.
    """
    weight = lit(1) if corrected else coalesce("payments", lit(1))
    return exact_mean(
        F.sum(days * weight), F.sum(when(days.isNotNull(), weight)), dtype
    )


def build_monthly_rentals(star: Star, corrected: bool = False) -> DataFrame:
    """Compute rental count, revenue and average days rented per rental month, film and store.

    By default, rentals outside the calendar are excluded, open rentals count as 0 days and the
    average is weighted by payment count. `corrected` removes all three biases.
    """
    rentals = get_rentals_with_revenue(star)
    if not corrected:
        rentals = rentals.where(star.in_calendar("rental_date"))
    return aggregate_rentals_by_month(rentals, corrected)


def aggregate_rentals_by_month(rentals: DataFrame, corrected: bool) -> DataFrame:
    """Aggregate rentals by month, film and store. Expects the columns added by `with_revenue`."""
    days = col("days_rented") if corrected else zeroifnull("days_rented")
    month = date_key_to_month_key("rental_date_id").alias("year_month")
    return rentals.groupBy(month, "film_key", "store_key").agg(
        count("*").alias("rental_count"),
        revenue().alias("revenue"),
        avg_rental_days(days, TOTAL, corrected).alias("avg_rental_days"),
    )


def build_monthly_payments(star: Star, corrected: bool = False) -> DataFrame:
    """Compute payment count, sum and average per payment month and customer.

    Payments outside the calendar are excluded unless `corrected` is set.
    """
    payments = star.payments(check_customer=False, check_rental=False)
    if not corrected:
        payments = payments.where(star.in_calendar("payment_date"))
    return star.of_known_customers(aggregate_payments_by_month(payments))


def aggregate_payments_by_month(payments: DataFrame) -> DataFrame:
    """Aggregate payments by month and customer."""
    month = date_key_to_month_key("payment_date_id").alias("year_month")
    return payments.groupBy(month, "customer_key").agg(
        count("*").alias("total_payments"),
        F.sum("amount").alias("total_amount"),
        exact_mean(F.sum("amount"), count("*"), TOTAL).alias("avg_payment"),
    )
