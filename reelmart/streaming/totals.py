"""Streaming payment aggregates. Late payments update their month or hour with no lateness limit.

Each micro-batch appends partial aggregates without reading the target. They are merged on read
and during compaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.dates import hour_start, month_key
from reelmart.functions.money import cast_to_total
from reelmart.model.tables import MergeOnRead, partition_by_month
from reelmart.sources.releases import Draft
from reelmart.streaming.sink import build_release_writer

PAYMENT_MONTHS = "payment_months"
STORE_REVENUE = "store_takings"

_MONTHLY_PAYMENTS_FOLD = MergeOnRead(
    ["year_month", "customer_id"],
    {
        "total_payments": "sum(total_payments)",
        "total_amount": "sum(total_amount)",
        "avg_payment": "CAST(sum(total_amount) AS DECIMAL(22, 2)) / sum(total_payments)",
    },
)
_HOURLY_REVENUE_FOLD = MergeOnRead(
    ["store_id", "hour_start"],
    {name: f"sum({name})" for name in ("payment_count", "takings", "refunds")},
)


def keep_payment_months(
    payments: DataFrame, customers: DataFrame, target_dir: str
) -> DataStreamWriter:
    """Build a stream writer for monthly payment count, sum and average per known customer."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        monthly_df = batch_df.groupBy(
            month_key("payment_date").alias("year_month"), "customer_id"
        ).agg(
            count("*").alias("total_payments"),
            F.sum("amount").alias("total_amount"),
            cast_to_total(avg("amount")).alias("avg_payment"),
        )
        matched_df = monthly_df.join(
            customers.select("customer_id"), "customer_id"
        ).select(*monthly_df.columns)
        draft.append(
            PAYMENT_MONTHS,
            matched_df,
            partition_by_month("year_month"),
            fold=_MONTHLY_PAYMENTS_FOLD,
        )

    input_df = payments.select("customer_id", "payment_date", "amount")
    return build_release_writer(input_df, target_dir, PAYMENT_MONTHS, apply_batch)


def keep_store_takings(
    payments: DataFrame, staff: DataFrame, target_dir: str
) -> DataStreamWriter:
    """Build a stream writer for hourly revenue and refunds per store.

    Each payment is attributed to the store of the staff member who processed it.
    """
    partitioning = partition_by_month("hour_start", "year({}) * 100 + month({})")
    amount = col("amount")

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        revenue_df = batch_df.join(
            staff.select("staff_id", "store_id"), "staff_id"
        ).select(
            "store_id",
            hour_start("payment_date").alias("hour_start"),
            lit(1).cast("long").alias("payment_count"),
            cast_to_total(amount).alias("takings"),
            cast_to_total(when(amount < 0, -amount)).alias("refunds"),
        )
        draft.append(STORE_REVENUE, revenue_df, partitioning, fold=_HOURLY_REVENUE_FOLD)

    input_df = payments.select("staff_id", "payment_date", "amount")
    return build_release_writer(input_df, target_dir, STORE_REVENUE, apply_batch)
