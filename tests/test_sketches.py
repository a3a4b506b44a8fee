"""Check that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from reelmart.analytics import jobs, sketches
from reelmart.sources.shop import Shop
from tests.comparison import query_duckdb, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def source_dir(request, samples, awkward_shop, make_shop) -> str:
    source_dirs = {
        "sample": str(samples / "sf0.1"),
        "awkward": awkward_shop,
        "empty": make_shop(),
    }
    return source_dirs[request.param]


def test_approx_distinct_customers_are_within_tolerance_at_every_cube_level(
    spark, source_dir
):
    exact = query_duckdb(
        source_dir,
        """
        SELECT coalesce(period, 'all'), coalesce(store_id::VARCHAR, 'all'),
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(rental_date, '%Y-%m') AS period FROM loaded_rentals)
        GROUP BY CUBE (period, store_id) HAVING count(*) > 0
        """,
    )
    assert collect_sorted_rows(jobs.approx_unique_customers(spark, source_dir)) == [
        (*exact_fields, pytest.approx(customer_count, rel=0.05, abs=2))
        for *exact_fields, customer_count in sorted(exact)
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    exact = query_duckdb(
        source_dir,
        """
        SELECT store_id, rental_duration,
               list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) // 1000000))
        FROM film_rentals WHERE return_date >= rental_date GROUP BY ALL
        """,
    )
    estimates = collect_sorted_rows(
        jobs.approx_rental_time_quantiles(spark, source_dir)
    )
    for (*group_key, durations), row in zip(sorted(exact), estimates, strict=True):
        assert row[:3] == (*group_key, len(durations))
        tolerance = 0.002 * len(durations) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(durations)
                <= max_rank + tolerance
            )


def test_all_popular_films_are_found_with_counts_within_tolerance(spark, source_dir):
    exact = query_duckdb(
        source_dir,
        """
        SELECT strftime(rental_date, '%Y%m')::INT AS year_month, film_id, count(*),
               sum(count(*)) OVER (PARTITION BY year_month)
        FROM rentals JOIN inventory USING (inventory_id) GROUP BY year_month, film_id
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.approx_popular_films(spark, source_dir))
    }
    for month, film_id, rental_count, monthly_total in exact:
        estimate = estimates.pop((month, film_id), None)
        if estimate is None:
            assert rental_count < 0.005 * monthly_total
        else:
            assert rental_count >= 0.004 * monthly_total
            assert estimate == (
                pytest.approx(rental_count, abs=0.001 * monthly_total),
                monthly_total,
            )
    assert estimates == {}


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    inventory_df = spark.range(60_000).selectExpr("id AS inventory_id", "id AS film_id")
    inventory_id_expr = "CASE WHEN id % 1000 < 5 THEN 0 WHEN id % 1000 < 8 THEN 1 ELSE 2 + id % 59998 END"
    rentals_df = spark.range(200_000, numPartitions=5).selectExpr(
        f"{inventory_id_expr} AS inventory_id",
        "TIMESTAMP_NTZ '2024-05-01' AS rental_date",
    )
    shop = Shop.from_frames(spark, {}).replacing(
        inventory=inventory_df, rentals=rentals_df
    )
    heavy_hitters = collect_sorted_rows(
        sketches.find_popular_films(shop, min_share=0.005)
    )
    assert heavy_hitters == [(202405, 0, pytest.approx(1000, abs=60), 200_000)]
