"""Incrementally load an append-only payment fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, to_date

from reelmart.functions.dates import month_key
from reelmart.model.tables import partition_by_month
from reelmart.operators.joins import covering_range_filter
from reelmart.operators.rowsets import missing_rows, union_all
from reelmart.sources.releases import Draft, Release

PAYMENT_DAYS = "payment_days"


def append_payments(draft: Draft, payments: DataFrame, customers: DataFrame) -> None:
    """Append payments from known customers, skipping payments that are already loaded."""
    if PAYMENT_DAYS in draft:
        existing_in_range = draft[PAYMENT_DAYS].where(
            covering_range_filter(payments.select("payment_id"))
        )
        payments = missing_rows(existing_in_range, payments, ["payment_id"])
    new_payments = payments.join(customers, "customer_id", "left_semi").select(
        "payment_id",
        "customer_id",
        to_date("payment_date").alias("payment_day"),
        "amount",
    )
    partitioning = partition_by_month("payment_day", "year({}) * 100 + month({})")
    draft.append(PAYMENT_DAYS, new_payments, partitioning, sorted_by="payment_id")


def retained_month_totals(latest_release: Release) -> DataFrame:
    """Return payment count, distinct customers and total amount per retained release and month."""
    release_numbers = range(latest_release.oldest_retained(), latest_release.number + 1)
    releases = (
        Release(latest_release.spark, latest_release.target_dir, number)
        for number in release_numbers
    )
    payments = union_all(
        release[PAYMENT_DAYS].withColumn("release_no", lit(release.number))
        for release in releases
        if PAYMENT_DAYS in release
    )
    return payments.groupBy(
        "release_no", month_key("payment_day").alias("year_month")
    ).agg(
        count("*").alias("payment_count"),
        count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("total_amount"),
    )
