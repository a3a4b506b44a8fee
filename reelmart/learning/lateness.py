"""Predict at checkout whether a rental will be returned late."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    greatest,
    inline,
    lit,
    log,
    log1p,
    struct,
    to_date,
)

from reelmart.functions.dates import days_rented
from reelmart.learning.logistic import fit_logistic_regression
from reelmart.operators.joins import lookup_join
from reelmart.routines.loans import film_rentals
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop


def predict_late_returns(shop: Shop, cut_off: date) -> DataFrame:
    """Train on rentals returned before `cut_off` and score completed rentals started since then.

    Features are the film's allowed rental duration and the customer's return history through the
    day before checkout.
    """
    rentals = film_rentals(shop, "rental_duration").where(
        col("return_date").isNotNull()
    )
    rentals = rentals.select(
        "rental_id",
        "customer_id",
        "rental_duration",
        to_date("rental_date").alias("day"),
        # Prevent label leakage when a return is dated before its own checkout.
        date_add(to_date(greatest("rental_date", "return_date")), 1).alias(
            "known_from"
        ),
        (days_rented() > col("rental_duration")).alias("is_late"),
    )
    rentals = materialize(
        lookup_join(rentals, _build_return_history(rentals), ["customer_id", "day"]),
        "lateness",
    )

    late_count = col("late_before")
    on_time_count = col("punctual_before")
    features = [
        log1p(greatest("rental_duration", lit(0))),
        log((late_count + 1) / (on_time_count + 2)),
        (late_count + 1) / (late_count + on_time_count + 3),
    ]
    training_df = rentals.where(col("known_from") <= cut_off)
    probability = fit_logistic_regression(training_df, features, col("is_late"))
    return rentals.where(col("day") >= cut_off).select(
        "rental_id", "is_late", probability.alias("late_probability")
    )


def _build_return_history(rentals: DataFrame) -> DataFrame:
    """Count each customer's late and on-time returns as of the start of each checkout day."""

    def build_event(date_column: str, is_late: Column) -> Column:
        return struct(
            col(date_column).alias("day"), is_late.cast("boolean").alias("is_late")
        )

    events = array(
        build_event("known_from", col("is_late")), build_event("day", lit(None))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        rentals.select("customer_id", inline(events))
        .groupBy("customer_id", "day")
        .agg(
            F.sum(count_if("is_late")).over(cumulative_window).alias("late_before"),
            F.sum(count_if(~col("is_late")))
            .over(cumulative_window)
            .alias("punctual_before"),
        )
    )
