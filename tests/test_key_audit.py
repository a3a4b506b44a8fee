"""Test the unique key audit on tables above the size threshold, using synthetic duplicate keys."""

import pytest
from pyspark.sql.functions import spark_partition_id

from reelmart.audits import constraints
from reelmart.model.shop import SHOP_TABLES
from reelmart.operators.hot_keys import MAX_GROUP_ROWS
from reelmart.sources.shop import Shop
from tests.comparison import format_rows, count_shuffled_rows, collect_sorted_rows


@pytest.fixture
def audit(spark, make_shop, configure):
    configure({MAX_GROUP_ROWS: "20"})

    def find_duplicates(**tables):
        shop = Shop.from_folder(spark, make_shop(**tables))
        return constraints.find_duplicate_keys(
            shop, {name: SHOP_TABLES[name] for name in tables}
        )

    return find_duplicates


@pytest.mark.parametrize("keys", [500, 2000])
def test_keys_per_partition_stay_bounded_as_table_grows(audit, keys):
    duplicates_df = audit(payments=[{"payment_id": key} for key in range(keys)] * 2)
    assert collect_sorted_rows(duplicates_df, "key_value", "n_rows") == sorted(
        (str(key), 2) for key in range(keys)
    )
    partition_counts_df = duplicates_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) <= 100


def test_hot_rare_and_null_keys_are_counted_exactly(audit):
    hot_rows = [{"rental_id": 0, "inventory_id": 0}] * 300
    rare_rows = [{"rental_id": key, "inventory_id": key} for key in [*range(1, 500), 7]]
    null_rows = [{"rental_id": None, "inventory_id": None}] * 50
    assert format_rows(
        audit(rentals=hot_rows + rare_rows + null_rows),
        "key_columns",
        "key_value",
        "n_rows",
    ) == [
        "rental_date,inventory_id,customer_id | 2005-01-01 00:00:00.000000|0|1 | 300",
        "rental_date,inventory_id,customer_id | 2005-01-01 00:00:00.000000|7|1 | 2",
        "rental_id | 0 | 300",
        "rental_id | 7 | 2",
    ]


def test_hot_key_is_partially_aggregated_before_shuffle(audit, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = audit(
        payments=[{"payment_id": max(key, 0)} for key in range(-2999, 500)]
    )
    assert count_shuffled_rows(duplicates_df) == 500
    assert format_rows(duplicates_df) == ["payments | payment_id | 0 | 3000"]
