"""Reconciliation of reported revenue against source payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reelmart.functions.dates import date_key_to_month_key
from reelmart.functions.money import cast_to_total
from reelmart.sources.shop import Shop
from reelmart.warehouse.star import LiveStar

PAYMENT_OUTCOMES = ("unknown_customer", "outside_calendar", "rental", "other")


def reconcile_revenue(shop: Shop) -> DataFrame:
    """Break down monthly payments by pipeline outcome, using the first outcome that applies.

    The load drops payments from unknown customers, and reports drop those outside the date
    dimension. Of the rest, only payments for a loaded rental count toward film and store revenue.
    """
    star = LiveStar(shop)
    known_customers = star.customers().select(
        "customer_key", lit(True).alias("is_known")
    )
    payments = star.payments(check_customer=False).join(
        known_customers, "customer_key", "left"
    )
    outcome = (
        when(col("is_known").isNull(), "unknown_customer")
        .when(~star.in_calendar("payment_date"), "outside_calendar")
        .when(col("rental_key").isNotNull(), "rental")
        .otherwise("other")
    )
    month = date_key_to_month_key("payment_date_id").alias("year_month")
    outcome_totals = payments.groupBy(month, outcome.alias("fate")).agg(
        count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    return outcome_totals.groupBy("year_month").agg(
        F.sum("payments").alias("payment_count"),
        cast_to_total(F.sum("amount")).alias("source_amount"),
        *(
            cast_to_total(F.sum(when(col("fate") == name, col("amount")))).alias(
                f"{name}_amount"
            )
            for name in PAYMENT_OUTCOMES
        ),
    )
