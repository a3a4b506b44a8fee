"""Publish the five star schema reports for reporting tools."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from reelmart.operators.parallel import run_concurrently
from reelmart.operators.rowsets import union_all
from reelmart.reports import star_reports
from reelmart.sources.releases import Draft, Release
from reelmart.sources.scratch import materialize
from reelmart.warehouse.aggregates import get_rentals_with_revenue
from reelmart.warehouse.star import Star, StoredStar

# The column summed for each report's control total, which consumers use to verify completeness.
CONTROL_COLUMNS = {
    "rental_summary": "rental_rate",
    "payment_summary": "amount",
    "film_performance": "total_revenue",
    "customer_lifetime_value": "lifetime_value",
    "store_performance": "total_revenue",
}


def build_reports(
    star: Star, corrected: bool = False, rentals_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the five reports by name. The two summaries cover only dates in the date dimension."""
    return {
        "rental_summary": star_reports.rental_summary(star),
        "payment_summary": star_reports.payment_summary(star),
        "film_performance": star_reports.film_performance(star, corrected, rentals_df),
        "customer_lifetime_value": star_reports.customer_lifetime_value(
            star, corrected
        ),
        "store_performance": star_reports.store_performance(star, rentals_df),
    }


def publish_reports(
    star: StoredStar, target_dir: str | None = None, corrected: bool = False
) -> Release:
    """Write each report to its own directory and atomically replace the previous release."""
    draft = Draft(star.release.spark, target_dir)
    # The film and store reports reuse the one join that shuffles both fact tables.
    shared_cols = (
        "film_key",
        "store_key",
        "customer_key",
        "days_rented",
        "payments",
        "paid",
    )
    rentals_df = materialize(
        get_rentals_with_revenue(star).select(*shared_cols), "rental-revenue"
    )
    reports = build_reports(star, corrected, rentals_df)
    run_concurrently(
        draft.spark, *(partial(draft.write, *report) for report in reports.items())
    )
    draft.marks["star_release"] = star.release.number
    return draft.publish()


def control_totals(release: Release) -> DataFrame:
    """Return the row count and control total of each published report."""
    return union_all(
        release[name].agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(column)).cast("decimal(38,2)").alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )
