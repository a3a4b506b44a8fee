"""Test analytics and audit jobs with non-default parameters against hand-computed results."""

from datetime import date

import pytest

from reelmart.analytics import jobs as analytics
from reelmart.audits import jobs as audits
from reelmart.routines import jobs as routines
from tests.comparison import format_rows, collect_sorted_rows
from tests.shops import rows


def test_daily_stock_counts_copy_as_available_on_return_date(spark, corner_shop):
    stock_df = analytics.store_daily_stock(
        spark, corner_shop, date(2005, 6, 1), date(2005, 6, 2)
    )
    assert format_rows(stock_df) == [
        "1 | 2005-06-01 | 2 | 1",
        "1 | 2005-06-02 | 1 | 2",
        "2 | 2005-06-01 | 1 | 1",
        "2 | 2005-06-02 | 1 | 1",
        "3 | 2005-06-01 | 0 | 0",
        "3 | 2005-06-02 | 0 | 0",
    ]


def test_utilization_counts_stockout_only_when_all_copies_are_rented(
    spark, corner_shop
):
    period = date(2005, 4, 5), date(2005, 7, 13)
    assert format_rows(
        analytics.film_store_utilization(spark, corner_shop, *period)
    ) == [
        "1 | 1 | 2 | 50 | 3 | 0.25",
        "1 | 2 | 1 | 3 | 3 | 0.03",
        "2 | 1 | 1 | 4 | 4 | 0.04",
        "3 | 2 | 1 | 0 | 0 | 0.0",
    ]
    with pytest.raises(ValueError, match="before it starts"):
        analytics.film_store_utilization(spark, corner_shop, *reversed(period))


def test_payments_settle_the_oldest_charge_first(spark, corner_shop):
    aging_df = routines.receivables_aging(spark, corner_shop, date(2005, 8, 9))
    assert format_rows(aging_df) == ["2 | 0.99 | 2.00 | 0.00 | 2.99 | 2005-06-01"]


@pytest.mark.parametrize(
    ("day", "owed"), [(8, "6 | 6.00 | 0.00"), (9, "7 | 7.00 | 1.00")]
)
def test_replacement_is_due_when_overdue_beyond_twice_rental_duration(
    spark, corner_shop, day, owed
):
    overdue_df = routines.overdue_rentals(spark, corner_shop, date(2005, 6, day))
    assert format_rows(overdue_df, "days_overdue", "late_fee", "replacement_due") == [
        owed
    ]


def test_duplicate_payment_window_uses_wall_clock_time(spark, make_shop):
    payment_times = enumerate(
        ["2024-03-10 01:59:30", "2024-03-10 02:00:30", "2024-03-10 03:00:40"]
    )
    payments = rows(
        "rental_id payment_id payment_date", *((1, *entry) for entry in payment_times)
    )
    duplicates_df = audits.duplicate_payments(
        spark, make_shop(payments=payments), within_seconds=60
    )
    assert collect_sorted_rows(duplicates_df, "payment_id", "previous_payment_id") == [
        (1, 0)
    ]


def test_detects_nulls_in_required_columns_and_duplicate_primary_keys(spark, make_shop):
    source_dir = make_shop(films=[{"film_id": 1, "title": None}, {"film_id": 1}])
    assert format_rows(audits.check_domains(spark, source_dir)) == [
        "films | title | required | 1"
    ]
    assert format_rows(audits.check_unique_keys(spark, source_dir)) == [
        "films | film_id | 1 | 2"
    ]
