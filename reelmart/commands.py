"""Commands that take a SQL statement, target or landing directory in addition to the source."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.maintenance.incremental import get_changes_since
from reelmart.plans.sql_interface import register_sql
from reelmart.plans.star_merge import merge_into_star
from reelmart.sources.releases import Draft, NotPublishedError, Release
from reelmart.sources.retention import compact_all, expire_releases
from reelmart.sources.shop import Shop
from reelmart.streaming.replay import FILES_PER_BATCH, process_available_files
from reelmart.streaming.stock import STOCK_EVENTS, keep_stock_status, read_stock_status
from reelmart.warehouse.star import LiveStar, StoredStar


def sql(
    spark: SparkSession, source_dir: str, statement: str, star_dir: str | None = None
) -> DataFrame:
    """Run SQL against the views and routines, using the star schema in `star_dir` if given."""
    shop = Shop.from_folder(spark, source_dir)
    register_sql(
        shop, StoredStar(Release(spark, star_dir)) if star_dir else LiveStar(shop)
    )
    return spark.sql(statement)


def star_merge(
    spark: SparkSession,
    source_dir: str,
    star_dir: str,
    written_since: datetime,
    find_deletions: bool = False,
) -> DataFrame:
    """Merge rentals and payments changed since `written_since` into a stored star schema.

    With `find_deletions`, also compare all stored IDs with the source and remove deleted rows.
    """
    shop = Shop.from_folder(spark, source_dir)
    changes = get_changes_since(shop, timestamp_ntz_literal(written_since))
    if find_deletions:
        release = Release(spark, star_dir)
        changes = changes._replace(
            deleted_rentals=release["fact_rental"].join(
                shop.rentals, "rental_id", "left_anti"
            ),
            deleted_payments=release["fact_payment"].join(
                shop.payments, "payment_id", "left_anti"
            ),
        )
    return merge_into_star(shop, star_dir, changes)


def stream_stock_events(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    target_dir: str,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each inventory item's stock status from the files in `landing_dir/stock_events`."""
    writer = partial(
        keep_stock_status, inventory=Shop.from_folder(spark, source_dir).inventory
    )
    release = process_available_files(
        spark, landing_dir, [STOCK_EVENTS], writer, target_dir, max_files
    )
    return read_stock_status(release)


def compact_and_expire(
    spark: SparkSession, target_dir: str, keep: int = 2
) -> DataFrame:
    """Compact a stored target, expire all but `keep` releases, and return the unused directories.

    The returned directories are safe to delete. Deletion is left to the storage owner.
    """
    draft = Draft(spark, target_dir)
    if not draft.number:
        raise NotPublishedError(f"{target_dir} holds no release")
    compact_all(draft)
    unused_paths = lit(expire_releases(draft, keep)).cast("array<string>")
    return spark.range(1).select(explode(unused_paths).alias("unused_path"))
