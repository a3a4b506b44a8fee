"""Streaming jobs that incrementally update a table and return it.

With `landing_dir`, a job processes the files added to `landing_dir/TABLE` since its last run, at
most `max_files` per micro-batch. Otherwise, it backfills the table by replaying the shop's
historical rows. In both modes, rerunning with the same `target_dir` resumes from the checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelmart.maintenance.film_text import read_mirror
from reelmart.model.shop import CUSTOMERS, FILM_TEXT, SHOP_TABLES
from reelmart.sources.releases import Release
from reelmart.sources.shop import Shop
from reelmart.streaming import facts, feeds, totals
from reelmart.streaming.replay import (
    FILES_PER_BATCH,
    WriterFactory,
    ReplaySource,
    process_available_files,
    replay,
)

# The source tables for each streaming table, and the arrival time expression for each source.
_INPUT_TABLES = {
    FILM_TEXT.name: ["film_changes"],
    CUSTOMERS.name: ["customer_updates"],
    facts.RENTAL_SUMMARY: ["rentals"],
    facts.LINKED_PAYMENTS: ["payments", "rentals"],
    totals.PAYMENT_MONTHS: ["payments"],
    totals.STORE_REVENUE: ["payments"],
}
_ARRIVAL_TIME_EXPRS = {
    "film_changes": "changed_at",
    "customer_updates": "changed_at",
    "rentals": "last_update",
    "payments": "coalesce(last_update, payment_date)",
}


def sync_film_text_stream(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    landing_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sync the film text mirror from a stream of film changes."""
    shop = Shop.from_folder(spark, source_dir)
    writer_factory = partial(feeds.keep_film_text, films=shop.films)
    release = _run_stream(
        shop, FILM_TEXT.name, writer_factory, target_dir, landing_dir, max_files
    )
    return read_mirror(release)


def stream_customer_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    landing_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert customers from a stream that may contain duplicate and out-of-order updates."""
    shop = Shop.from_folder(spark, source_dir)
    writer_factory = partial(feeds.keep_customers, customers=shop.rental_customers)
    release = _run_stream(
        shop, CUSTOMERS.name, writer_factory, target_dir, landing_dir, max_files
    )
    return release[CUSTOMERS.name].drop("last_update")


def stream_rental_summary(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    landing_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich rentals with customer, film and store details as they arrive."""
    shop = Shop.from_folder(spark, source_dir)
    writer_factory = partial(facts.keep_rental_summary, shop=shop)
    release = _run_stream(
        shop, facts.RENTAL_SUMMARY, writer_factory, target_dir, landing_dir, max_files
    )
    return release[facts.RENTAL_SUMMARY]


def stream_fact_payment(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    landing_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the payment and rental streams and join them regardless of arrival order."""
    shop = Shop.from_folder(spark, source_dir)
    writer_factory = partial(facts.keep_linked_payments, shop=shop)
    release = _run_stream(
        shop, facts.LINKED_PAYMENTS, writer_factory, target_dir, landing_dir, max_files
    )
    return release[facts.LINKED_PAYMENTS]


def stream_payment_months(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    landing_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update monthly payment aggregates per customer, including late-arriving payments."""
    shop = Shop.from_folder(spark, source_dir)
    writer_factory = partial(
        totals.keep_payment_months, customers=shop.rental_customers
    )
    release = _run_stream(
        shop, totals.PAYMENT_MONTHS, writer_factory, target_dir, landing_dir, max_files
    )
    return release[totals.PAYMENT_MONTHS]


def stream_store_takings(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    landing_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update hourly revenue and refunds per store from the payment stream."""
    shop = Shop.from_folder(spark, source_dir)
    writer_factory = partial(totals.keep_store_takings, staff=shop.staff)
    release = _run_stream(
        shop, totals.STORE_REVENUE, writer_factory, target_dir, landing_dir, max_files
    )
    return release[totals.STORE_REVENUE]


def _run_stream(
    shop: Shop,
    stream_name: str,
    writer_factory: WriterFactory,
    target_dir: str | None,
    landing_dir: str | None,
    max_files: int,
) -> Release:
    if landing_dir is None:
        sources = [
            ReplaySource(shop[table], expr(_ARRIVAL_TIME_EXPRS[table]))
            for table in _INPUT_TABLES[stream_name]
        ]
        return replay(stream_name, sources, writer_factory, target_dir, max_files)
    if target_dir is None:
        raise ValueError(
            "a stream from a landing folder needs a target_dir to keep its progress"
        )
    tables = [SHOP_TABLES[table] for table in _INPUT_TABLES[stream_name]]
    return process_available_files(
        shop.spark, landing_dir, tables, writer_factory, target_dir, max_files
    )
