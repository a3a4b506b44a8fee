"""Customer accounts: charges, payments and outstanding balances.

Ledger entries are pre-aggregated by customer and period before any window function runs. This
limits skew: a customer's window partition has at most one row per day or month.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    inline,
    least,
    lit,
    struct,
    to_date,
    when,
)

from reelmart.functions.dates import days_rented, month_key, timestamp_ntz_literal
from reelmart.functions.money import cast_to_total
from reelmart.model.tables import MONEY, TOTAL
from reelmart.operators.hot_keys import Join, join_plain, join_salted
from reelmart.routines.loans import film_rentals
from reelmart.sources.shop import Shop

LATE_FEE_PER_DAY = Decimal("1.00")


def ledger(shop: Shop, join: Join = join_salted) -> DataFrame:
    """Return one ledger entry per rental or payment, with `customer_id`, `posted_at` and amounts.

    Rentals have a `rental_rate` and `late_days`, both posted at checkout regardless of the return
    date. Open rentals have zero late days. Payments have an `amount`.
    """
    days_overdue = days_rented().cast("long") - col("rental_duration")
    charges = film_rentals(shop, "rental_rate", "rental_duration", join=join).select(
        "customer_id",
        col("rental_date").alias("posted_at"),
        "rental_rate",
        greatest(days_overdue, lit(0)).alias("late_days"),
    )
    payments = shop.payments.select(
        "customer_id", col("payment_date").alias("posted_at"), "amount"
    )
    return charges.unionByName(payments, allowMissingColumns=True)


def charge_amount() -> Column:
    """Return a ledger entry's charge (rental rate plus late fee), or null for a payment."""
    return (col("rental_rate") + col("late_days") * LATE_FEE_PER_DAY).cast(TOTAL)


def postings(shop: Shop) -> DataFrame:
    """Pre-aggregate balance changes so point-in-time lookups read few rows, even for hot accounts.

    Each ledger entry contributes to two rows: an intraday row at its own timestamp with `open_day`
    set, and a daily total posted at the next midnight with a null `open_day`. The balance at a
    given time is the sum of the rows posted up to then whose `open_day` is null or that same day.
    """
    day = to_date("posted_at")
    next_midnight = date_add(day, 1).cast("timestamp_ntz")
    intraday_key = struct(day.alias("open_day"), "posted_at")
    daily_key = struct(
        lit(None).cast("date").alias("open_day"), next_midnight.alias("posted_at")
    )
    balance_change = coalesce(charge_amount(), -col("amount")).alias("owed")
    return (
        ledger(shop, join_plain)
        .select("customer_id", inline(array(intraday_key, daily_key)), balance_change)
        .groupBy("customer_id", "open_day", "posted_at")
        .agg(F.sum("owed").alias("owed"))
    )


def balances(shop: Shop, effective_at: datetime) -> DataFrame:
    """Return each customer's fees, payments and balance as of `effective_at`, inclusive."""
    entries = ledger(shop).where(
        col("posted_at") <= timestamp_ntz_literal(effective_at)
    )
    totals = entries.groupBy("customer_id").agg(*_balance_aggregates())
    accounts = shop.rental_customers.join(totals, "customer_id", "left").select(
        "customer_id", *(cast_to_total(name).alias(name) for name in totals.columns[1:])
    )
    return accounts.withColumn("balance", _net_balance().cast(TOTAL))


def monthly_statements(shop: Shop) -> DataFrame:
    """Return fees, payments and closing balance per customer for each month with activity."""
    monthly_entries = ledger(shop).groupBy(
        "customer_id", month_key("posted_at").alias("year_month")
    )
    running_window = Window.partitionBy("customer_id").orderBy("year_month")
    return (
        monthly_entries.agg(*_balance_aggregates())
        .join(shop.rental_customers, "customer_id", "left_semi")
        .withColumn(
            "closing_balance", F.sum(_net_balance()).over(running_window).cast(TOTAL)
        )
    )


def receivables_aging(shop: Shop, as_of: date) -> DataFrame:
    """Return unpaid charges per customer by aging bucket, applying payments oldest charge first."""
    daily_totals = (
        ledger(shop)
        .where(col("posted_at") < timestamp_ntz_literal(as_of + timedelta(days=1)))
        .groupBy("customer_id", to_date("posted_at").alias("day"))
        .agg(
            F.sum(_clamp_non_negative(charge_amount())).alias("charged"),
            F.sum("amount").alias("paid"),
        )
        .join(shop.rental_customers, "customer_id", "left_semi")
    )
    running_window = Window.partitionBy("customer_id").orderBy("day")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_paid = _clamp_non_negative(F.sum("paid").over(unbounded_window))
    cumulative_unpaid = F.sum("charged").over(running_window) - total_paid
    unpaid = daily_totals.withColumn(
        "unpaid", least("charged", cumulative_unpaid)
    ).where(col("unpaid") > 0)

    age = datediff(lit(as_of), "day")
    aging_buckets = {
        "due_0_30": age <= 30,
        "due_31_90": age.between(31, 90),
        "due_over_90": age > 90,
    }
    return unpaid.groupBy("customer_id").agg(
        *(
            cast_to_total(F.sum(when(in_bucket, col("unpaid")))).alias(name)
            for name, in_bucket in aging_buckets.items()
        ),
        cast_to_total(F.sum("unpaid")).alias("total_due"),
        F.min("day").alias("oldest_unpaid"),
    )


def overdue_rentals(shop: Shop, as_of: date) -> DataFrame:
    """Return the rentals overdue at the end of `as_of`, with their accrued charges.

    The film's replacement cost is due once a rental is overdue by more than twice its
    `rental_duration`.
    """
    next_day = timestamp_ntz_literal(as_of + timedelta(days=1))
    is_open = col("return_date").isNull() | (col("return_date") >= next_day)
    rental_duration = col("rental_duration").cast("long")
    days_overdue = col("days_overdue")
    replacement_due = when(
        days_overdue > 2 * rental_duration, col("replacement_cost")
    ).otherwise(0)
    return (
        film_rentals(shop, "rental_duration", "replacement_cost")
        .withColumn(
            "days_overdue", datediff(lit(as_of), "rental_date") - rental_duration
        )
        .where(is_open & (days_overdue > 0))
        .join(
            shop.rental_customers.select("customer_id", "email"), "customer_id", "left"
        )
        .select(
            "rental_id",
            "customer_id",
            "email",
            "film_id",
            "store_id",
            "days_overdue",
            cast_to_total(days_overdue * LATE_FEE_PER_DAY).alias("late_fee"),
            replacement_due.cast(MONEY).alias("replacement_due"),
        )
    )


def _balance_aggregates() -> list[Column]:
    return [
        cast_to_total(F.sum("rental_rate")).alias("rental_fees"),
        cast_to_total(F.sum("late_days") * LATE_FEE_PER_DAY).alias("late_fees"),
        cast_to_total(F.sum("amount")).alias("paid"),
    ]


def _net_balance() -> Column:
    return col("rental_fees") + col("late_fees") - col("paid")


def _clamp_non_negative(amount: Column) -> Column:
    return greatest(amount, lit(0))
