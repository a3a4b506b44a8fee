"""Account, rewards and stock jobs."""

import logging
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelmart.routines import accounts, rewards, stock
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop

log = logging.getLogger(__name__)


def rewards_report(
    spark: SparkSession,
    source_dir: str,
    as_of: date = date(2024, 7, 15),
    min_purchases: int = 4,
    min_amount: Decimal = Decimal("12.00"),
) -> DataFrame:
    """Return customers above both reward thresholds in the previous month, and log their count."""
    shop = Shop.from_folder(spark, source_dir)
    eligible_customers = rewards.rewarded_customers(
        shop, as_of, min_purchases, min_amount
    )
    eligible_customers = materialize(eligible_customers, "rewards")
    log.info("%d customers earn a reward as of %s", eligible_customers.count(), as_of)
    return eligible_customers


def customer_balance(
    spark: SparkSession,
    source_dir: str,
    effective_at: datetime = datetime(2024, 6, 30, 23, 59, 59),
) -> DataFrame:
    """Return customer balances as of `effective_at`: rental fees plus late fees minus payments."""
    return accounts.balances(Shop.from_folder(spark, source_dir), effective_at)


def customer_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's monthly fees, payments and running balance."""
    return accounts.monthly_statements(Shop.from_folder(spark, source_dir))


def receivables_aging(
    spark: SparkSession, source_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Return unpaid charges per customer in aging buckets of 0-30, 31-90 and over 90 days."""
    return accounts.receivables_aging(Shop.from_folder(spark, source_dir), as_of)


def overdue_rentals(
    spark: SparkSession, source_dir: str, as_of: date = date(2024, 11, 30)
) -> DataFrame:
    """Return the rentals overdue on `as_of`, with accrued late fees and any replacement charge."""
    return accounts.overdue_rentals(Shop.from_folder(spark, source_dir), as_of)


def inventory_in_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each copy is in stock."""
    return stock.copy_status(Shop.from_folder(spark, source_dir)).select(
        "inventory_id", "in_stock"
    )


def inventory_held_by_customer(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Return each copy's current renter. With `strict`, fail if a copy has multiple open rentals."""
    return stock.held_by_customer(Shop.from_folder(spark, source_dir), strict)


def film_in_stock(
    spark: SparkSession,
    source_dir: str,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return the available copies, optionally filtered by film and store."""
    return stock.film_copies(
        Shop.from_folder(spark, source_dir), True, film_id, store_id
    )


def film_not_in_stock(
    spark: SparkSession,
    source_dir: str,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return the rented-out copies, optionally filtered by film and store."""
    return stock.film_copies(
        Shop.from_folder(spark, source_dir), False, film_id, store_id
    )
