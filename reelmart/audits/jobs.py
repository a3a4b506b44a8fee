"""Audit jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reelmart.audits import anomalies, constraints
from reelmart.audits.reconciliation import reconcile_revenue
from reelmart.model.shop import SHOP_TABLES, SOURCE_TABLES
from reelmart.model.star import STAR_TABLES
from reelmart.plans.refresh import open_or_build_star
from reelmart.sources.shop import Shop


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find primary and unique key violations in the source tables and feeds."""
    return constraints.find_duplicate_keys(
        Shop.from_folder(spark, source_dir), SHOP_TABLES
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key in the source tables."""
    return constraints.count_orphans(Shop.from_folder(spark, source_dir), SOURCE_TABLES)


def check_star_foreign_keys(
    spark: SparkSession, source_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Audit the foreign keys of the star schema in `star_dir`, or of one built from `source_dir`.

    Fact rows dated outside the date dimension are reported as orphans.
    """
    star = open_or_build_star(Shop.from_folder(spark, source_dir), star_dir)
    return constraints.count_orphans(star, STAR_TABLES).select(
        "table_name", "column_name", "orphan_rows"
    )


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count values that are missing, too long, out of range or not allowed in each column."""
    return constraints.count_domain_violations(
        Shop.from_folder(spark, source_dir), SOURCE_TABLES
    )


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source payments with reported revenue by month."""
    return reconcile_revenue(Shop.from_folder(spark, source_dir))


def overlapping_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rentals that started while the same copy was still recorded as rented."""
    return anomalies.overlapping_rentals(Shop.from_folder(spark, source_dir).rentals)


def duplicate_payments(
    spark: SparkSession, source_dir: str, within_seconds: int = 120
) -> DataFrame:
    """Find likely duplicate charges: same customer, rental and amount within a short interval."""
    payments = Shop.from_folder(spark, source_dir).payments
    return anomalies.duplicate_payments(payments, timedelta(seconds=within_seconds))


def unlinked_payment_match(
    spark: SparkSession, source_dir: str, within_hours: int = 720
) -> DataFrame:
    """Suggest a matching rental for each payment with a null or unknown rental ID."""
    shop = Shop.from_folder(spark, source_dir)
    tolerance = timedelta(hours=within_hours)
    return anomalies.match_unlinked_payments(shop.payments, shop.rentals, tolerance)
