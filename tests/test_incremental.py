"""Test that fact and aggregate merges match a full refresh and rewrite only affected months."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from reelmart import commands
from reelmart.maintenance import incremental, jobs
from reelmart.maintenance.incremental import CONTROL_COLUMNS, ChangeBatch
from reelmart.plans.refresh import StarRefresh
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import Shop
from reelmart.warehouse.star import StoredStar
from tests import shops
from tests.comparison import format_rows, collect_sorted_rows
from tests.shops import rows

MERGED_TABLES = ["dim_date", *(table.name for table in CONTROL_COLUMNS)]
TODAY = datetime(2030, 1, 1)


@pytest.fixture(scope="module")
def star(spark, corner_shop) -> StoredStar:
    return StarRefresh(Shop.from_folder(spark, corner_shop)).run()


@pytest.fixture
def merge_twice(spark, star, corner_shop, make_shop):
    """Return a function that merges rentals into a star schema draft twice, to test idempotency."""

    def merge(*changed_rows: tuple) -> Draft:
        rentals = rows(
            "rental_id rental_date inventory_id customer_id return_date", *changed_rows
        )
        rentals = Shop.from_folder(spark, make_shop(rentals=rentals)).rentals
        shop = Shop.from_folder(spark, corner_shop)
        draft = Draft(spark, star.release.target_dir)
        for _ in range(2):
            incremental.merge_change_batch(
                draft, shop, ChangeBatch(rentals), star.rental_dimensions()
            )
        return draft

    return merge


def test_rental_merge_preserves_keys_and_unaffected_partitions(star, merge_twice):
    draft = merge_twice(
        (2, "2005-05-30 10:00", 2, 1, "2005-06-09"), (5, "2005-08-01", 5, 3, None)
    )
    merged_df = incremental.with_merge_action(
        star.rentals(), draft["fact_rental"], ["rental_key"]
    )
    assert format_rows(merged_df, "rental_id", "days_rented", "action") == [
        "1 | 5 | kept",
        "2 | 10 | updated",
        "3 | 3 | kept",
        "4 | None | kept",
        "5 | None | inserted",
    ]
    unaffected_months = {200506, 200507}
    assert draft.paths("fact_rental", unaffected_months) == star.release.paths(
        "fact_rental", unaffected_months
    )


def test_corrected_rentals_move_partition_or_are_deleted_from_fact_table(merge_twice):
    draft = merge_twice((2, "2005-09-30", 2, 1, None), (3, "2005-06-01", 99, 2, None))
    assert collect_sorted_rows(draft["fact_rental"], "rental_id", "rental_date_id") == [
        (1, 20050528),
        (2, 20050930),
        (4, 20050710),
    ]


def test_monthly_aggregate_merge_is_idempotent(spark, awkward_shop, target):
    first_run_df = jobs.agg_rental_month_merge(spark, awkward_shop, target)
    rerun_df = jobs.agg_rental_month_merge(spark, awkward_shop, target)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        first_run_df.withColumn("action", lit("kept"))
    )


def test_rental_that_changes_month_is_removed_from_old_aggregate(
    spark, make_shop, target
):
    parent_tables = {
        name: [{}] for name in ("rental_customers", "inventory", "films", "stores")
    }
    for rental_date, last_update in (
        ("2024-10-31", "2024-10-31"),
        ("2024-11-01", "2024-12-05"),
    ):
        rental = {"rental_date": rental_date, "last_update": last_update}
        source_dir = make_shop(
            rentals=[rental], payments=[{"rental_id": 1}], **parent_tables
        )
        monthly_df = jobs.agg_rental_month_merge(spark, source_dir, target, resume=True)
    assert format_rows(monthly_df) == ["202411 | 1 | 1 | 1 | 1.00 | inserted"]
    assert (
        Release(spark, target).marks[jobs.MERGED_THROUGH]
        == datetime(2024, 12, 5).toordinal()
    )


@pytest.mark.parametrize("corrected", [False, True])
def test_incremental_merge_matches_full_refresh(
    spark, awkward_shop, make_shop, target, corrected
):
    rng = random.Random(5)
    tables = shops.awkward_shop(seed=1)
    # Drop the oldest rentals and add a late return to shift both bounds of the date dimension.
    rentals = sorted(tables["rentals"], key=lambda row: row["rental_date"])[30:]
    rentals.append(
        rentals[-1] | {"rental_id": -8, "return_date": TODAY, "last_update": TODAY}
    )
    tables |= {"rentals": rentals, "payments": tables["payments"][40:]}
    for name, date_column, mutable_columns in (
        ("rentals", "rental_date", ("inventory_id", "customer_id")),
        ("payments", "payment_date", ("rental_id", "customer_id", "amount")),
    ):
        for row in rng.sample(tables[name], 60):
            column = rng.choice(mutable_columns)
            row[date_column] += timedelta(days=rng.choice((0, 40)))
            row |= {column: rng.choice(tables[name])[column], "last_update": TODAY}
    updated_dir = make_shop(**tables)

    StarRefresh(Shop.from_folder(spark, awkward_shop), target, corrected).run()
    commands.star_merge(spark, updated_dir, target, TODAY, find_deletions=True)
    merged = Release(spark, target)
    rebuilt = StarRefresh(
        Shop.from_folder(spark, updated_dir), corrected=corrected
    ).run()
    assert merged.number == 2
    for name in MERGED_TABLES:
        assert collect_sorted_rows(merged[name]) == collect_sorted_rows(
            rebuilt[name]
        ), name


def test_daily_merge_rewrites_one_month_and_rerun_is_noop(
    spark, corner_shop, make_shop, target
):
    tables = shops.make_minimal_shop()
    new_record = {"customer_id": 9, "rental_id": 9, "last_update": TODAY}
    tables["rental_customers"].append(new_record)
    tables["rentals"].append(new_record | {"rental_date": "2005-06-03"})
    tables["payments"].append(
        new_record | {"payment_id": 9, "payment_date": "2005-06-03"}
    )
    updated_dir = make_shop(**tables)
    before = StarRefresh(Shop.from_folder(spark, corner_shop), target).run().release

    report_df = commands.star_merge(spark, updated_dir, target, TODAY)
    changes_df = report_df.select("year_month", "inserted", "updated", "deleted")
    assert (
        collect_sorted_rows(changes_df.where("inserted + updated + deleted > 0"))
        == [(200506, 1, 0, 0)] * 4
    )
    after = Release(spark, target)
    commands.star_merge(spark, updated_dir, target, TODAY)
    for name in MERGED_TABLES:
        assert after.paths(name, {200505, 200507}) == before.paths(
            name, {200505, 200507}
        )
        assert Release(spark, target).paths(name) == after.paths(name)
