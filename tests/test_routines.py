"""Balance, reward and inventory routines, tested as jobs and as SQL functions."""

import logging
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col

from reelmart.operators.hot_keys import MAX_GROUP_ROWS
from reelmart.plans.sql_interface import register_sql
from reelmart.routines import accounts, jobs, loans
from reelmart.sources.shop import Shop
from reelmart.warehouse.star import LiveStar
from tests.comparison import format_rows, collect_sorted_rows

REWARD_CASES = [(1, "5.00", [(1,)]), (2, "5.00", []), (1, "5.98", [])]


@pytest.fixture(scope="module")
def sql(spark, corner_shop):
    shop = Shop.from_folder(spark, corner_shop)
    register_sql(shop, LiveStar(shop))
    return spark.sql


def test_balance_is_fees_minus_payments(spark, corner_shop):
    assert format_rows(
        jobs.customer_balance(spark, corner_shop, datetime(2005, 12, 31))
    ) == [
        "1 | 5.98 | 2.00 | 7.98 | 0.00",
        "2 | 3.98 | 0.00 | 0.99 | 2.99",
        "3 | 0.00 | 0.00 | 1.50 | -1.50",
        "4 | 0.00 | 0.00 | 0.00 | 0.00",
    ]


def test_late_fee_is_posted_at_checkout_even_if_returned_later(spark, corner_shop):
    balances_df = jobs.customer_balance(
        spark, corner_shop, datetime(2005, 5, 28, 23, 50)
    )
    assert format_rows(balances_df)[0] == "1 | 2.99 | 2.00 | 2.99 | 2.00"


def test_sql_balances_change_exactly_when_an_entry_is_posted(spark, sql, corner_shop):
    signed_amount = coalesce(accounts.charge_amount(), -col("amount"))
    ledger_df = accounts.ledger(Shop.from_folder(spark, corner_shop))
    entries = ledger_df.select("customer_id", "posted_at", signed_amount).collect()
    call_args = {
        (customer_id, boundary - timedelta(microseconds=offset_us))
        for customer_id, posted_at, _ in entries
        for boundary in (posted_at, datetime.fromordinal(posted_at.toordinal() + 1))
        for offset_us in (0, 1)
    }
    calls_df = spark.createDataFrame(
        sorted(call_args), "account long, moment timestamp_ntz"
    )
    balances_df = sql(
        "SELECT *, get_customer_balance(account, moment) FROM {calls}", calls=calls_df
    )
    assert {
        (customer_id, as_of): balance
        for customer_id, as_of, balance in balances_df.collect()
    } == {
        (customer_id, as_of): sum(
            amount
            for entry_customer_id, posted_at, amount in entries
            if entry_customer_id == customer_id and posted_at <= as_of
        )
        for customer_id, as_of in call_args
    }


@pytest.mark.parametrize(
    "build", [loans.copy_rentals, loans.film_rentals, accounts.ledger]
)
def test_salting_hot_inventory_and_film_keys_preserves_rows(
    spark, awkward_shop, configure, build
):
    shop = Shop.from_folder(spark, awkward_shop)
    unsalted_df = build(shop)
    configure({MAX_GROUP_ROWS: "1"})
    salted_df = build(shop)
    assert not salted_df.sameSemantics(unsalted_df)
    assert (salted_df.columns, collect_sorted_rows(salted_df)) == (
        unsalted_df.columns,
        collect_sorted_rows(unsalted_df),
    )


@pytest.mark.parametrize(("purchases", "amount", "rewarded"), REWARD_CASES)
def test_rewards_require_exceeding_both_thresholds(
    spark, sql, corner_shop, caplog, purchases, amount, rewarded
):
    caplog.set_level(logging.INFO, "reelmart")
    report_df = jobs.rewards_report(
        spark, corner_shop, date(2005, 6, 15), purchases, Decimal(amount)
    )
    assert collect_sorted_rows(report_df, "customer_id") == rewarded
    assert f"{len(rewarded)} customers earn a reward" in caplog.text
    sql_report_df = sql(
        f"SELECT * FROM rewards_report({purchases}, {amount}, DATE '2005-06-15')"
    )
    assert collect_sorted_rows(sql_report_df) == collect_sorted_rows(report_df)
    count_df = sql(
        f"SELECT rewards_report_count({purchases}, {amount}, DATE '2005-06-15')"
    )
    assert count_df.first()[0] == len(rewarded)


@pytest.mark.parametrize(("purchases", "amount"), [(0, "5.00"), (1, "0.00")])
def test_rewards_reject_zero_threshold(spark, sql, corner_shop, purchases, amount):
    with pytest.raises(ValueError, match="must not be zero"):
        jobs.rewards_report(
            spark, corner_shop, min_purchases=purchases, min_amount=Decimal(amount)
        )
    with pytest.raises(PySparkException, match="must not be zero"):
        sql(f"SELECT * FROM rewards_report({purchases}, {amount})").collect()
    with pytest.raises(PySparkException, match="must not be zero"):
        sql(f"SELECT rewards_report_count({purchases}, {amount})").collect()


def test_strict_mode_fails_only_on_copy_with_multiple_open_rentals(
    spark, corner_shop, make_shop
):
    holders_df = jobs.inventory_held_by_customer(spark, corner_shop, strict=True)
    assert collect_sorted_rows(holders_df.where("open_rentals > 0")) == [
        (2, 1, 1),
        (4, 2, 1),
    ]
    source_dir = make_shop(inventory=[{}], rentals=[{"rental_id": 1}, {"rental_id": 2}])
    assert collect_sorted_rows(jobs.inventory_held_by_customer(spark, source_dir)) == [
        (1, None, 2)
    ]
    with pytest.raises(PySparkException, match="copy 1 has 2 open rentals"):
        jobs.inventory_held_by_customer(spark, source_dir, strict=True).count()


def test_stock_routines_filter_by_film_and_store(spark, sql, corner_shop):
    assert collect_sorted_rows(jobs.film_in_stock(spark, corner_shop, 1, 1)) == [
        (1, 1, 1, 1)
    ]
    assert collect_sorted_rows(jobs.film_not_in_stock(spark, corner_shop, 1, 1)) == [
        (1, 1, 2, 1)
    ]
    assert collect_sorted_rows(sql("SELECT * FROM film_in_stock(1, 1)")) == [(1,)]
    assert collect_sorted_rows(sql("SELECT * FROM film_not_in_stock(1, 1)")) == [(2,)]
    select_clause = "SELECT id, film_in_stock_count(id, 1) AS here, film_not_in_stock_count(id, 1) AS lent"
    assert collect_sorted_rows(sql(f"{select_clause} FROM range(1, 4)")) == [
        (1, 1, 1),
        (2, 0, 1),
        (3, 0, 0),
    ]


def test_sql_functions_handle_known_and_unknown_ids(sql):
    result_df = sql("""
        SELECT id, get_customer_balance(id, TIMESTAMP_NTZ '2005-12-31'),
               inventory_in_stock(id), inventory_held_by_customer(id)
        FROM VALUES (2), (3), (99), (NULL) AS asked (id)
        """).toDF("id", "balance", "in_stock", "holder")
    assert format_rows(result_df) == [
        "None | 0.00 | True | None",
        "2 | 2.99 | False | 1",
        "3 | -1.50 | True | None",
        "99 | 0.00 | True | None",
    ]


def test_all_views_are_queryable_by_name(sql):
    expected_counts = {
        "customer_list": 4,
        "staff_list": 3,
        "film_list": 4,
        "nicer_but_slower_film_list": 4,
        "actor_info": 3,
        "sales_by_store": 1,
        "sales_by_film_category": 2,
        "vw_rental_summary": 3,
        "vw_payment_summary": 4,
        "vw_film_performance": 4,
        "vw_customer_lifetime_value": 4,
        "vw_store_performance": 3,
    }
    assert {
        name: len(sql(f"SELECT * FROM {name}").collect()) for name in expected_counts
    } == expected_counts
