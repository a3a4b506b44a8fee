"""Physical plan properties that query results on small datasets would not reveal."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from reelmart.analytics import jobs as analytics
from reelmart.catalog import discover_jobs
from reelmart.operators.hot_keys import MAX_GROUP_ROWS, join_salted
from reelmart.operators.joins import lookup_join
from reelmart.operators.parallel import run_concurrently
from reelmart.plans import jobs as plans
from reelmart.plans.refresh import StarRefresh
from reelmart.plans.sql_interface import register_sql
from reelmart.reference_sql import reference_sql
from reelmart.reports import jobs as reports
from reelmart.reports.star_reports import payment_summary
from reelmart.routines.rewards import rewarded_customers
from reelmart.sources.scratch import scratch_scope
from reelmart.sources.shop import Shop
from reelmart.warehouse.facts import with_rental_key
from reelmart.warehouse.star import LiveStar
from tests.comparison import assert_matches_sql, get_physical_plan, collect_sorted_rows

# Make Spark plan a few thousand rows as if the tables were too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_scanned_tables(df: DataFrame) -> list[str]:
    return sorted(re.findall(r"(\w+)\.parquet\]", get_physical_plan(df)))


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark, configure):
    configure(LARGE_DATA_CONF)
    skewed_df = spark.range(60_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    counts_df = skewed_df.groupBy("key").count()
    checksum = F.sum(col("id") * col("count"))
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(counts_df, "key").agg(checksum)
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_df, counts_df, ["key"]).agg(checksum)
    )


def test_salting_distributes_hot_key_evenly_without_aqe(spark, configure):
    configure(
        LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false", MAX_GROUP_ROWS: "100"}
    )
    skewed_df = spark.range(60_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    joined_df = join_salted(
        skewed_df, spark.range(60_000).toDF("key"), "key", source=skewed_df
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 2 * 60_000 / 64


@pytest.mark.parametrize(
    "name",
    [
        "overlapping_rentals",
        "duplicate_payments",
        "unlinked_payment_match",
        "customer_upsert_stamped",
        "dim_customer_history",
        "cascade_film_ids",
        "payment_summary",
        "star_reports_publish",
    ],
)
def test_jobs_match_reference_sql_when_groups_are_split(
    spark, awkward_shop, configure, name
):
    configure({MAX_GROUP_ROWS: "4"})
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, awkward_shop), reference_sql(job), awkward_shop)


def test_top_customers_scans_each_table_once_without_global_sort(spark, corner_shop):
    top_customers_df = reports.top_customers(spark, corner_shop)
    expected_tables = [
        "films",
        "inventory",
        "payments",
        "rental_customers",
        "rentals",
        "stores",
    ]
    assert get_scanned_tables(top_customers_df) == expected_tables
    assert "struct<customer_id:bigint,amount:decimal(12,2)>" in get_physical_plan(
        top_customers_df
    )
    assert "TakeOrderedAndProject(limit=5" in get_physical_plan(top_customers_df)
    assert "rangepartitioning" not in get_physical_plan(top_customers_df)


def test_rewards_month_filter_is_pushed_down(spark, corner_shop):
    shop = Shop.from_folder(spark, corner_shop)
    rewarded_df = rewarded_customers(shop, date(2005, 1, 9), 1, Decimal(1))
    assert "GreaterThanOrEqual(payment_date,2004-12-01T00:00)" in get_physical_plan(
        rewarded_df
    )
    assert "LessThan(payment_date,2005-01-01T00:00)" in get_physical_plan(rewarded_df)


def test_calendar_range_uses_predicate_pushdown_instead_of_join(spark, corner_shop):
    live_plan = get_physical_plan(reports.rental_summary(spark, corner_shop))
    assert "GreaterThanOrEqual(rental_date,2005-05-28T00:00)" in live_plan
    assert "LessThan(rental_date,2005-06-05T00:00)" in live_plan
    star = StarRefresh(Shop.from_folder(spark, corner_shop)).run()
    stored_plan = get_physical_plan(payment_summary(star))
    assert "LessThanOrEqual(payment_date_id,20050604)" in stored_plan
    assert "Range (" not in live_plan and "dim_date" not in stored_plan


def test_null_rental_ids_do_not_cause_partition_skew(spark, configure):
    configure(LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"})
    payments_df = spark.range(6400).selectExpr(
        "id AS payment_id", "if(id < 0, id, NULL) AS rental_id"
    )
    joined_df = with_rental_key(payments_df, spark.range(6400).toDF("rental_key"))
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.count("rental_key")
    )
    assert all(
        row_count < 200 and match_count == 0
        for _, row_count, match_count in partition_counts_df.collect()
    )


def test_registering_sql_runs_no_job_and_needs_no_scratch_data(spark, corner_shop):
    shop = Shop.from_folder(spark, corner_shop)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "registering")
    try:
        with scratch_scope(spark):
            register_sql(shop, LiveStar(shop))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    for name in ("rental_summary", "customer_lifetime_value"):
        report_df = getattr(reports, name)(spark, corner_shop)
        assert collect_sorted_rows(spark.table(f"vw_{name}")) == collect_sorted_rows(
            report_df
        )
    assert sc.statusTracker().getJobIdsForGroup("registering") == []


def test_balance_function_scans_ledger_tables_once(spark, corner_shop):
    tables = get_scanned_tables(plans.sql_views_and_routines(spark, corner_shop))
    assert (tables.count("payments"), tables.count("rentals")) == (1, 1)


def test_top_films_per_category_are_limited_before_shuffle(spark, corner_shop):
    plan = get_physical_plan(analytics.top_films_by_category_month(spark, corner_shop))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]
