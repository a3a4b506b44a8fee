"""Generic DataFrame operators, checked against plain Python reference implementations."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from reelmart.model.shop import FILMS, PAYMENTS
from reelmart.operators.asof import asof_join
from reelmart.operators.baskets import frequent_pairs
from reelmart.operators.conform import MissingColumnsError, conform, with_defaults
from reelmart.operators.hot_keys import MAX_GROUP_ROWS
from reelmart.operators.joins import filter_by_ids
from reelmart.operators.numbering import (
    assign_surrogate_keys,
    count_smaller,
    number_rows,
)
from reelmart.operators.running import (
    earlier_max,
    earlier_min,
    preceding_sum,
    with_running_aggregates,
)
from tests.comparison import format_rows, collect_sorted_rows

EDGE_CASE_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1, *range(100, 9000, 3)]


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    ids_df = spark.createDataFrame([(n,) for n in EDGE_CASE_IDS], "id long")
    keyed_rows = collect_sorted_rows(
        assign_surrogate_keys(ids_df.coalesce(1), "id", "key", after=10)
    )
    assert [key for key, _ in keyed_rows] == list(range(11, len(EDGE_CASE_IDS) + 11))
    assert (
        collect_sorted_rows(
            assign_surrogate_keys(ids_df.repartition(7), "id", "key", after=10)
        )
        == keyed_rows
    )


def test_rows_are_numbered_in_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids_df = spark.createDataFrame([(n,) for n in EDGE_CASE_IDS], "id long")
    numbered_df = number_rows(ids_df, [desc("id")], "position")
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(sorted(EDGE_CASE_IDS, reverse=True), start=1)
    )


def test_count_smaller_handles_ties_nulls_and_extremes(spark):
    rng = random.Random(0)
    large_value = Decimal("99999999999999999999.98")
    values = [
        None,
        None,
        large_value,
        large_value + Decimal("0.01"),
        -large_value,
        *[Decimal(0)] * 100,
    ]
    values += [Decimal(rng.randint(-900, 900)) / 100 for _ in range(200)]
    df = spark.createDataFrame(enumerate(values), "id int, value decimal(22,2)")
    non_null_values = [value for value in values if value is not None]
    assert collect_sorted_rows(
        count_smaller(df, {"below": col("value")}), "id", "below"
    ) == [
        (n, None if value is None else sum(other < value for other in non_null_values))
        for n, value in enumerate(values)
    ]


@pytest.mark.parametrize("max_group_rows", ["1000000", "50"])
def test_running_aggregates_are_independent_of_group_splitting(
    spark, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS: max_group_rows})
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice([7, 7, None, rng.randrange(30)]),
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for n in range(400)
    ]
    value = col("value")
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "id int, owner int, value int"),
        ["owner"],
        [desc("id")],
        total=preceding_sum(value),
        low=earlier_min(value),
        high=earlier_max(value),
    )
    expected = []
    for row_id, key, _ in rows:
        preceding = [v for n, k, v in rows if k == key and n > row_id and v is not None]
        expected.append(
            (
                row_id,
                *(agg(preceding) if preceding else None for agg in (sum, min, max)),
            )
        )
    assert collect_sorted_rows(result_df, "id", "total", "low", "high") == expected
    assert any("blocks" in file for file in result_df.inputFiles()) == (
        max_group_rows == "50"
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row_with_skewed_keys(spark, configure, forward):
    configure({MAX_GROUP_ROWS: "40"})
    rng = random.Random(0)
    left, right = (
        [(n, rng.choice([0, rng.randrange(20)]), rng.randrange(40)) for n in range(150)]
        for _ in range(2)
    )
    joined_df = asof_join(
        spark.createDataFrame([*left, (999, 0, None)], "id int, owner int, asked int"),
        spark.createDataFrame(
            [*right, (999, 0, None)], "offer int, owner int, offered int"
        ),
        ["owner"],
        "asked",
        "offered",
        forward,
    )
    expected = []
    for left_id, join_key, left_time in left:
        candidates = [
            (right_time, right_id)
            for right_id, key, right_time in right
            if key == join_key
        ]
        if forward:
            nearest = min(
                (row for row in candidates if row[0] >= left_time), default=(None, None)
            )
        else:
            nearest = max(
                (row for row in candidates if row[0] <= left_time), default=(None, None)
            )
        expected.append((left_id, *nearest))
    assert collect_sorted_rows(joined_df, "id", "offered", "offer") == [
        *expected,
        (999, None, None),
    ]


@pytest.mark.parametrize(
    ("sizes", "block_items"),
    [
        ([1, 2, 3, 4] * 20 + [12, 15, 20, 60, 70, 90], 4),
        ([3] * 30 + [500], 100),
        ([65] * 400, 30),
    ],
)
def test_frequent_pairs_are_exact_with_oversized_baskets(spark, sizes, block_items):
    rng = random.Random(0)
    baskets = [rng.choices(range(80), k=size) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    basket_items_df = spark.createDataFrame(rows, "basket int, item int")
    pairs_df = frequent_pairs(basket_items_df, block_items=block_items)
    assert collect_sorted_rows(pairs_df, "item_a", "item_b", "together") == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    # Full enumeration would yield five billion pairs. Every item is frequent, so none can be pruned.
    large_basket_df = spark.range(100_000).selectExpr("-1 AS basket", "id AS item")
    pairs_df = frequent_pairs(
        large_basket_df.union(large_basket_df.selectExpr("item div 2", "item"))
    )
    assert collect_sorted_rows(
        pairs_df.groupBy(expr("item_b - item_a AS gap"), "together").count()
    ) == [(1, 2, 50_000)]


def test_filter_by_ids_handles_sparse_ids(spark):
    requested_ids = [-(2**63), -5, 0, *(3**power for power in range(39)), 2**63 - 1]
    ids_df = spark.createDataFrame(
        [(row_id,) for row_id in (*requested_ids, None, 0)], "id long"
    )
    df = ids_df.distinct().union(spark.range(10, 20))
    assert collect_sorted_rows(filter_by_ids(df, ids_df)) == [
        (row_id,) for row_id in requested_ids
    ]
    assert filter_by_ids(df, ids_df.limit(0)).collect() == []


def test_defaults_fill_missing_columns_and_preserve_explicit_nulls(spark):
    schema = "film_id long, title string, rating string"
    input_df = spark.createDataFrame([(1, "ALPHA", None)], schema)
    load_time = datetime(2024, 3, 10, 2, 30)
    columns = "rating", "rental_duration", "rental_rate", "length", "last_update"
    assert format_rows(with_defaults(input_df, FILMS, load_time), *columns) == [
        "None | 3 | 4.99 | None | 2024-03-10 02:30:00"
    ]
    assert format_rows(with_defaults(input_df.drop("rating"), FILMS), "rating") == ["G"]
    with pytest.raises(MissingColumnsError, match="title"):
        with_defaults(input_df.drop("title"), FILMS)


def test_invalid_rows_are_rejected_with_original_values(spark):
    # The malformed amounts are synthetic test data.
    amounts = enumerate(["2.50", "two", "1000.00", None])
    input_df = spark.createDataFrame(
        amounts, "payment_id int, amount string"
    ).withColumns(
        {"payment_date": lit("2024-01-01"), "staff_id": lit(1), "customer_id": lit("7")}
    )
    accepted_df, rejected_df = conform(input_df, PAYMENTS)
    assert accepted_df.schema.toNullable() == PAYMENTS.schema
    assert format_rows(accepted_df, "payment_id", "customer_id", "amount") == [
        "0 | 7 | 2.50"
    ]
    assert collect_sorted_rows(rejected_df, "payment_id", "amount", "broken_rules") == [
        (1, "two", ["amount:type"]),
        (2, "1000.00", ["amount:range"]),
        (3, None, ["amount:required"]),
    ]
