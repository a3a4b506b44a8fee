"""Jobs that load source tables, refresh the star schema, publish reports and expose them to SQL.

Each writes to `target_dir`, or to a new scratch directory if none is given.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.catalog_publishing import catalog_rows, publish_catalog
from reelmart.plans.normalized_load import load_normalized, build_load_report
from reelmart.plans.refresh import StarRefresh, open_or_build_star
from reelmart.plans.report_publishing import control_totals, publish_reports
from reelmart.plans.source_load import summarize_load, load_source
from reelmart.plans.sql_interface import register_count_functions, register_sql
from reelmart.reports.star_reports import (
    category_performance,
    customer_activity,
    row_counts,
)
from reelmart.sources.normalized import NormalizedFolder
from reelmart.sources.releases import Release
from reelmart.sources.shop import Shop
from reelmart.warehouse.star import LiveStar

# Grouping by the balance first prevents Spark from inlining the function at every reference.
BALANCES_BY_COUNTRY = """
WITH balances AS (
    SELECT country, notes, get_customer_balance(id, CAST(:effective_at AS TIMESTAMP_NTZ)) AS balance
    FROM customer_list
)
SELECT country, notes,
       sum(accounts) AS customers,
       sum(if(balance > 0, accounts, 0)) AS debtors,
       CAST(sum(balance * accounts) AS DECIMAL(22, 2)) AS total_balance
FROM (SELECT country, notes, balance, count(*) AS accounts FROM balances GROUP BY ALL)
GROUP BY country, notes
"""

ROUTINE_COUNTS = """
WITH shelves AS (
    SELECT film_id, store_id,
           film_in_stock_count(film_id, store_id) AS film_in_stock,
           film_not_in_stock_count(film_id, store_id) AS film_not_in_stock
    FROM (SELECT DISTINCT film_id, store_id FROM reelmart_copies)
)
SELECT routine, film_id, store_id, CAST(NULL AS INT) AS year_month, result_count
FROM shelves UNPIVOT INCLUDE NULLS (result_count FOR routine IN (film_in_stock, film_not_in_stock))
UNION ALL
SELECT 'rewards_report', NULL, NULL, year(month_start) * 100 + month(month_start),
       rewards_report_count(:min_purchases, :min_amount, add_months(month_start, 1))
FROM (SELECT DISTINCT month_start FROM reelmart_monthly_spending)
"""


def source_load_validated(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the source tables, quarantine invalid rows, and return loaded and rejected counts."""
    return summarize_load(
        load_source(Shop.from_folder(spark, source_dir, verify=True), target_dir)
    )


def source_load_normalized(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the sixteen normalized tables and denormalize their lookups into addresses and films."""
    tables = NormalizedFolder(spark, source_dir, verify=True)
    return build_load_report(load_normalized(spark, tables, target_dir))


def star_full_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Rebuild and publish all eleven star schema tables, and return their row counts."""
    return row_counts(
        StarRefresh(Shop.from_folder(spark, source_dir), target_dir, corrected).run()
    )


def star_from_normalized(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the star schema from the normalized tables and report performance by category."""
    tables = NormalizedFolder(spark, source_dir)
    star = StarRefresh(Shop.from_normalized(spark, tables), target_dir).run()
    return category_performance(star, tables["film_categories"])


def star_refresh_restart(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Test failure recovery by aborting a refresh after the rental fact load and rerunning it.

    Returns each customer's activity by the published surrogate keys, which would expose duplicate
    facts or inconsistent keys between the two runs.
    """
    shop = Shop.from_folder(spark, source_dir)
    aborted_refresh = StarRefresh(shop, target_dir)
    initial_version = Release(spark, aborted_refresh.target_dir).number
    aborted_refresh.load_dimensions()
    aborted_refresh.load_rentals_and_casts()
    if Release(spark, aborted_refresh.target_dir).number != initial_version:
        raise RuntimeError(
            "the published star changed while the refresh was unfinished"
        )
    return customer_activity(StarRefresh(shop, aborted_refresh.target_dir).run())


def star_reports_publish(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    star_dir: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Publish the five reports from the star schema in `star_dir` and return their control totals.

    If `star_dir` is omitted, the star schema is built from `source_dir` first.
    """
    star = open_or_build_star(Shop.from_folder(spark, source_dir), star_dir, corrected)
    return control_totals(publish_reports(star, target_dir, corrected))


def catalog_publish_collated(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Publish the catalog, filmographies and film text mirror using the source collation.

    Comparisons are case- and accent-insensitive unless `exact` is set.
    """
    shop = Shop.from_folder(spark, source_dir)
    return catalog_rows(publish_catalog(shop, target_dir, case_blind=not exact))


def sql_views_and_routines(
    spark: SparkSession,
    source_dir: str,
    effective_at: datetime = datetime(2024, 6, 30, 23, 59, 59),
) -> DataFrame:
    """Register the SQL views and routines, and use them to aggregate balances by country."""
    shop = Shop.from_folder(spark, source_dir)
    register_sql(shop, LiveStar(shop))
    return spark.sql(
        BALANCES_BY_COUNTRY, args={"effective_at": effective_at.isoformat()}
    )


def sql_routine_counts(
    spark: SparkSession,
    source_dir: str,
    min_purchases: int = 4,
    min_amount: Decimal = Decimal("12.00"),
) -> DataFrame:
    """Call the three SQL count functions for every film and store pair and for every month."""
    register_count_functions(Shop.from_folder(spark, source_dir))
    return spark.sql(
        ROUTINE_COUNTS, {"min_purchases": min_purchases, "min_amount": min_amount}
    )
