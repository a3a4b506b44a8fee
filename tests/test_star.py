"""Tests for star schema loads and reports, using hand-calculated expected values."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from reelmart.audits import constraints
from reelmart.maintenance.film_text import read_mirror
from reelmart.model.shop import SOURCE_TABLES
from reelmart.model.star import STAR_TABLES
from reelmart.plans import jobs as plan_jobs
from reelmart.plans.refresh import StarRefresh
from reelmart.plans.report_publishing import CONTROL_COLUMNS, publish_reports
from reelmart.reference_sql import reference_sql
from reelmart.reports import jobs as report_jobs
from reelmart.reports import star_reports
from reelmart.sources.releases import Release
from reelmart.sources.shop import Shop
from reelmart.warehouse import jobs as table_jobs
from reelmart.warehouse.calendar import trading_calendar
from reelmart.warehouse.star import StoredStar
from tests import shops
from tests.comparison import assert_matches_sql, format_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def star(spark, corner_shop) -> StoredStar:
    return StarRefresh(Shop.from_folder(spark, corner_shop)).run()


@pytest.fixture(scope="module")
def awkward_star(spark, awkward_shop) -> StoredStar:
    return StarRefresh(Shop.from_folder(spark, awkward_shop)).run()


def format_monthly_rentals(star: StoredStar) -> list[str]:
    monthly_df = star["agg_rental_by_film_store_month"]
    monthly_df = monthly_df.join(star.films(), "film_key").join(
        star.stores(), "store_key"
    )
    return format_rows(
        monthly_df,
        "year_month",
        "film_id",
        "store_id",
        "rental_count",
        "revenue",
        "avg_rental_days",
    )


def test_calendar_spans_first_rental_to_last_return(star):
    days = format_rows(star.calendar)
    assert len(days) == 8
    assert (
        days[0] == "20050528 | 2005-05-28 | 28 | 5 | 2 | 2005 | Saturday | May | True"
    )
    assert (
        days[4] == "20050601 | 2005-06-01 | 1 | 6 | 2 | 2005 | Wednesday | June | False"
    )


@pytest.mark.parametrize(
    ("returned", "days"), [(None, 3), ("2024-02-28", 1), ("2024-02-01", 0)]
)
def test_calendar_ends_at_last_payment_only_without_returns(
    spark, make_shop, returned, days
):
    folder = make_shop(
        rentals=[{"rental_date": "2024-02-28 09:00", "return_date": returned}],
        payments=[{"payment_date": "2024-03-01"}],
    )
    assert trading_calendar(Shop.from_folder(spark, folder)).count() == days


def test_calendar_extension_is_idempotent(spark, corner_shop, target):
    assert (
        table_jobs.dim_date_extend(spark, corner_shop, target).where("added").count()
        == 36
    )
    rerun_df = table_jobs.dim_date_extend(spark, corner_shop, target)
    assert collect_sorted_rows(rerun_df.groupBy("added").count()) == [(False, 44)]


def test_monthly_mean_is_weighted_by_payments_and_counts_open_rentals_as_zero(star):
    assert format_monthly_rentals(star) == [
        "200505 | 1 | 1 | 2 | 7.98 | 3.33",
        "200506 | 1 | 2 | 1 | None | 3.00",
    ]


def test_corrected_star_preserves_all_fact_rows(spark, corner_shop):
    corrected_star = StarRefresh(
        Shop.from_folder(spark, corner_shop), corrected=True
    ).run()
    assert format_monthly_rentals(corrected_star) == [
        "200505 | 1 | 1 | 2 | 7.98 | 5.00",
        "200506 | 1 | 2 | 1 | None | 3.00",
        "200507 | 2 | 1 | 1 | 0.99 | None",
    ]
    assert star_reports.payment_summary(corrected_star).count() == 5
    star_dir = corrected_star.release.target_dir
    totals = plan_jobs.star_reports_publish(
        spark, corner_shop, star_dir=star_dir, corrected=True
    )
    assert format_rows(totals) == [
        "customer_lifetime_value | 4 | 10.47",
        "film_performance | 4 | 8.97",
        "payment_summary | 5 | 10.47",
        "rental_summary | 4 | 9.96",
        "store_performance | 3 | 8.97",
    ]


def test_lifetime_value_duplicates_payments_per_rental_unless_corrected(star):
    columns = (
        "customer_id",
        "rental_count",
        "lifetime_value",
        "last_payment_date",
        "avg_payment",
    )
    assert format_rows(star_reports.customer_lifetime_value(star), *columns) == [
        "1 | 2 | 15.96 | 2005-06-02 | 2.660000",
        "2 | 2 | 1.98 | None | 0.990000",
        "3 | 0 | 1.50 | 2005-05-31 | 1.500000",
        "4 | 0 | None | None | None",
    ]
    assert format_rows(
        star_reports.customer_lifetime_value(star, corrected=True), *columns
    )[:2] == [
        "1 | 2 | 7.98 | 2005-06-02 | 2.660000",
        "2 | 2 | 0.99 | 2005-07-10 | 0.990000",
    ]


@pytest.mark.parametrize(("corrected", "second"), [(False, "BO KIM"), (True, "CY RAO")])
def test_corrected_mode_changes_top_customers(star, corrected, second):
    top_df = star_reports.top_customers(star, k=2, corrected=corrected)
    assert collect_sorted_rows(top_df, "position", "customer_name") == [
        (1, "ANN LEE"),
        (2, second),
    ]


def test_reports_include_films_and_stores_without_rentals(star):
    assert format_rows(star_reports.film_performance(star)) == [
        "ALPHA | Action, Drama | Aurora | Canada | 2 | 7.98 | 2.990000 | 5.0000",
        "ALPHA | Action, Drama | Bright | Australia | 1 | None | 2.990000 | 3.0000",
        "BETA | Drama | Aurora | Canada | 1 | 0.99 | 0.990000 | None",
        "GAMMA | None | None | None | 0 | None | None | None",
    ]
    assert format_rows(star_reports.store_performance(star)) == [
        "1 | Aurora | Canada | EVA ONE | 3 | 8.97 | 2 | 2.242500",
        "2 | Bright | Australia | IAN TWO | 1 | None | 1 | None",
        "3 | Bright | Australia | UMA THREE | 0 | None | 0 | None",
    ]


@pytest.mark.parametrize("entity", ["customer", "film", "actor", "store", "category"])
def test_surrogate_keys_are_contiguous_and_match_single_table_job(
    spark, awkward_shop, awkward_star, entity
):
    dimension = awkward_star[f"dim_{entity}"]
    keys = [key for (key,) in collect_sorted_rows(dimension, f"{entity}_key")]
    assert keys == list(range(1, len(keys) + 1))
    assert collect_sorted_rows(
        getattr(table_jobs, f"dim_{entity}")(spark, awkward_shop)
    ) == collect_sorted_rows(dimension)


def test_dimension_rebuild_preserves_surrogate_keys_referenced_by_facts(
    spark, corner_shop, make_shop, target
):
    facts = collect_sorted_rows(table_jobs.fact_film_actor(spark, corner_shop, target))
    tables = shops.make_minimal_shop()
    tables["actors"] += [{"actor_id": new_id} for new_id in range(4, 30)]
    expanded_dir = make_shop(**tables)
    keys = collect_sorted_rows(
        table_jobs.dim_actor(spark, expanded_dir, target), "actor_key", "actor_id"
    )
    assert [key for key, _ in keys] == list(range(1, 30))
    assert {(actor_key, actor_id) for _, actor_key, _, actor_id in facts} <= set(keys)
    assert (
        collect_sorted_rows(table_jobs.fact_film_actor(spark, expanded_dir, target))
        == facts
    )


def test_stored_star_satisfies_unique_and_not_null_constraints(awkward_star):
    assert constraints.find_duplicate_keys(awkward_star, STAR_TABLES).collect() == []
    assert (
        constraints.count_domain_violations(awkward_star, STAR_TABLES).collect() == []
    )


def test_publish_reports_overwrites_previous_reports(
    star, awkward_star, awkward_shop, target
):
    publish_reports(star, target)
    reports = publish_reports(awkward_star, target)
    for name in CONTROL_COLUMNS:
        assert_matches_sql(
            reports[name], reference_sql(getattr(report_jobs, name)), awkward_shop
        )


def test_failed_refresh_preserves_previous_release_and_restart_replaces_it(
    spark, corner_shop, awkward_shop, awkward_star, target
):
    StarRefresh(Shop.from_folder(spark, corner_shop), target).run()
    shop = Shop.from_folder(spark, awkward_shop)
    error_expr = raise_error("payments are unreadable").cast("decimal(12,2)")
    failing_payments = shop.payments.withColumn("amount", error_expr)
    failing_refresh = StarRefresh(shop.replacing(payments=failing_payments), target)
    with pytest.raises(PySparkException, match="payments are unreadable"):
        failing_refresh.run()
    with pytest.raises(RuntimeError, match="fact_payment"):
        failing_refresh.publish()
    release = Release(spark, target)
    assert (release["dim_customer"].count(), release["fact_rental"].count()) == (4, 4)

    refreshed_star = StarRefresh(shop, target).run()
    for name in STAR_TABLES:
        assert collect_sorted_rows(refreshed_star[name]) == collect_sorted_rows(
            awkward_star[name]
        )


def test_source_load_quarantines_with_reasons_and_overwrites_previous_load(
    spark, awkward_shop, make_shop, target
):
    films = [
        {"film_id": 1, "title": "FINE"},
        {"film_id": 2, "rating": "X", "length": -1},
    ]
    plan_jobs.source_load_validated(spark, awkward_shop, target)
    loaded_shop = Shop.from_folder(spark, target)
    assert (
        constraints.count_domain_violations(loaded_shop, SOURCE_TABLES).collect() == []
    )

    counts = plan_jobs.source_load_validated(spark, make_shop(films=films), target)
    assert collect_sorted_rows(counts.where("rows_read > 0")) == [("films", 2, 1, 1)]
    release = Release(spark, target)
    assert collect_sorted_rows(read_mirror(release)) == [(1, "FINE", None)]
    assert collect_sorted_rows(
        release["films_rejected"], "film_id", "broken_rules"
    ) == [(2, ["length:range", "rating:member"])]
