"""Predict customer churn from rental history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from reelmart.learning.logistic import fit_logistic_regression
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop


def predict_churn(shop: Shop, cut_off: date, horizon_days: int) -> DataFrame:
    """Predict each customer's probability of not renting in the `horizon_days` from `cut_off`.

    The model trains on customer snapshots from one horizon earlier, whose labels are known by the
    cutoff. The returned `churned` column is the actual outcome and is not used for training.
    """
    training_date = cut_off - timedelta(days=horizon_days)
    snapshots = materialize(
        _build_customer_snapshots(shop, [training_date, cut_off], horizon_days), "churn"
    )
    visits = col("visits")
    recency = col("quiet_days")
    tenure = col("tenure_days")
    # Expected visits during the inactive period, based on the customer's visit rate while active.
    missed_visits = recency * visits / (tenure - recency + horizon_days)
    features = [
        log(visits),
        log(recency),
        log(tenure),
        log1p("recent_visits"),
        log1p(missed_visits),
    ]
    training_df = snapshots.where(col("as_of") == training_date)
    probability = fit_logistic_regression(training_df, features, col("churned"))
    return snapshots.where(col("as_of") == cut_off).select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def _build_customer_snapshots(
    shop: Shop, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build visit features and churn labels per `as_of` date for customers with prior rentals."""
    visits = shop.rentals.select(
        "customer_id", to_date("rental_date").alias("day")
    ).distinct()
    visit_age = datediff("as_of", "day")
    past_visit_age = when(visit_age > 0, visit_age)
    return (
        visits.withColumn("as_of", explode(lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            count(past_visit_age).alias("visits"),
            count_if(past_visit_age <= horizon_days).alias("recent_visits"),
            F.min(past_visit_age).alias("quiet_days"),
            F.max(past_visit_age).alias("tenure_days"),
            (count_if(visit_age.between(1 - horizon_days, 0)) == 0).alias("churned"),
        )
        .where(col("visits") > 0)
        .join(shop.rental_customers, "customer_id", "left_semi")
    )
