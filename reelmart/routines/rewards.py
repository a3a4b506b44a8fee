"""Monthly customer reward eligibility."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.sources.shop import Shop

ZERO_PURCHASES_MESSAGE = "the minimum number of purchases must not be zero"
ZERO_AMOUNT_MESSAGE = "the minimum amount must not be zero"


def rewarded_customers(
    shop: Shop, as_of: date, min_purchases: int, min_amount: Decimal
) -> DataFrame:
    """Return the customers whose payments in the month before `as_of` exceed both thresholds."""
    if min_purchases == 0:
        raise ValueError(ZERO_PURCHASES_MESSAGE)
    if min_amount == 0:
        raise ValueError(ZERO_AMOUNT_MESSAGE)
    end = as_of.replace(day=1)
    start = (end - timedelta(days=1)).replace(day=1)
    paid_at = col("payment_date")
    eligible_customers = (
        shop.payments.where(
            (paid_at >= timestamp_ntz_literal(start))
            & (paid_at < timestamp_ntz_literal(end))
        )
        .groupBy("customer_id")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("spent"))
        .where((col("purchases") > min_purchases) & (col("spent") > min_amount))
    )
    return shop.rental_customers.join(eligible_customers, "customer_id", "left_semi")
