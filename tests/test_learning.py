"""Test that models beat simple baselines on held-out data and have no temporal data leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from reelmart.learning import jobs
from tests import shops
from tests.comparison import query_duckdb, collect_sorted_rows

RENTAL_HISTORY_SQL = """
SELECT DISTINCT customer_id, film_id FROM film_rentals
SEMI JOIN rental_customers USING (customer_id)
WHERE rental_date < '2024-10-01'
"""
CATEGORY_PREFERENCES_SQL = """
SELECT customer_id, name, count(*) FROM film_rentals
SEMI JOIN rental_customers USING (customer_id)
JOIN (SELECT DISTINCT film_id, name FROM category_entries) USING (film_id)
GROUP BY ALL
"""
MODEL_JOBS = [
    jobs.film_recommendations,
    jobs.late_return_model,
    jobs.customer_churn_model,
    jobs.store_demand_forecast,
    jobs.customer_taste_segments,
    jobs.film_category_suggestion,
]


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.1")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def query_films_by_customer(source_dir: str, query: str) -> dict[int, set[int]]:
    films_by_customer = defaultdict(set)
    for customer, film in query_duckdb(source_dir, query):
        films_by_customer[customer].add(film)
    return films_by_customer


def make_edge_case_shop_until(make_shop, cutoff: datetime) -> str:
    """Write the edge-case shop; from the cutoff on, drop rentals and delay returns by 30 days."""
    tables = shops.awkward_shop(seed=1)
    tables["rentals"] = [
        row for row in tables["rentals"] if row["rental_date"] < cutoff
    ]
    for row in tables["rentals"]:
        if row["return_date"] and row["return_date"] >= cutoff:
            row["return_date"] += timedelta(days=30)
    return make_shop(**tables)


def test_recommendations_beat_popularity_baseline(spark, sample):
    seen = query_films_by_customer(sample, RENTAL_HISTORY_SQL)
    holdout = query_films_by_customer(sample, RENTAL_HISTORY_SQL.replace("<", ">="))
    renter_counts = Counter(film for films in seen.values() for film in films)
    popular_films = sorted(renter_counts, key=lambda film: (-renter_counts[film], film))
    baseline_hits = 0
    for customer, films in seen.items():
        unseen = [
            film for film in popular_films[: len(films) + 10] if film not in films
        ]
        baseline_hits += len(holdout[customer].intersection(unseen[:10]))
    recommendations = collect_sorted_rows(
        jobs.film_recommendations(spark, sample), "customer_id", "film_id"
    )
    assert len(recommendations) == 10 * len(seen)
    assert (
        sum(film in holdout[customer] for customer, film in recommendations)
        >= 1.5 * baseline_hits
    )


def test_recommends_up_to_ten_unseen_films_per_customer(spark, awkward_shop):
    seen = query_films_by_customer(awkward_shop, RENTAL_HISTORY_SQL)
    recommendations = defaultdict(list)
    for customer, *entry in collect_sorted_rows(
        jobs.film_recommendations(spark, awkward_shop)
    ):
        recommendations[customer].append(entry)
    for customer, rented in seen.items():
        candidates = set().union(*seen.values()) - rented
        entries = recommendations.pop(customer, [])
        ranks, films, scores = (
            [entry[column] for entry in entries] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(films)) == len(films)
        assert scores == sorted(scores, reverse=True)
    assert not recommendations


def make_catalog_shop(
    make_shop, categories: list[str], rentals: list[tuple[int, int]]
) -> str:
    """Write a shop with a film and copy per category entry, and a rental per (customer, film)."""
    film_ids = range(len(categories))
    rental_rows = ((n, *rental) for n, rental in enumerate(rentals))
    return make_shop(
        films=[
            {"film_id": n, "categories": [{"name": categories[n]}]} for n in film_ids
        ],
        inventory=shops.rows("inventory_id film_id", *((n, n) for n in film_ids)),
        rental_customers=[{"customer_id": customer} for customer in dict(rentals)],
        rentals=shops.rows("rental_id customer_id inventory_id", *rental_rows),
    )


def test_recommends_long_tail_of_preferred_category_when_top_films_are_seen(
    spark, make_shop
):
    popular_rentals = [(customer, film) for customer in (1, 2, 3) for film in range(20)]
    tail_rentals = [(2, film) for film in range(20, 23)]
    farce_rentals = [(customer, film) for customer in (4, 5) for film in range(23, 30)]
    source_dir = make_catalog_shop(
        make_shop,
        ["Heist"] * 23 + ["Farce"] * 7,
        popular_rentals + tail_rentals + farce_rentals,
    )
    recommendations_df = jobs.film_recommendations(spark, source_dir, k=3).where(
        "customer_id = 1"
    )
    assert collect_sorted_rows(recommendations_df, "film_id") == [(20,), (21,), (22,)]


def test_late_return_model_meets_auc_threshold(spark, sample):
    scored_pdf = jobs.late_return_model(spark, sample).toPandas()
    assert (
        compute_roc_auc(scored_pdf["is_late"], scored_pdf["late_probability"]) >= 0.68
    )


def test_late_return_probabilities_ignore_later_events(spark, awkward_shop, make_shop):
    scored_df = jobs.late_return_model(spark, awkward_shop)
    assert collect_sorted_rows(scored_df, "rental_id", "is_late") == sorted(
        query_duckdb(
            awkward_shop,
            """
            SELECT rental_id, days_rented > rental_duration FROM film_rentals
            WHERE rental_date >= '2024-07-01' AND return_date IS NOT NULL
            """,
        )
    )
    full_scores = dict(collect_sorted_rows(scored_df, "rental_id", "late_probability"))
    assert all(0 <= probability <= 1 for probability in full_scores.values())
    truncated_scores = jobs.late_return_model(
        spark, make_edge_case_shop_until(make_shop, datetime(2024, 10, 15))
    )
    truncated_scores = dict(
        collect_sorted_rows(truncated_scores, "rental_id", "late_probability")
    )
    assert truncated_scores and truncated_scores == pytest.approx(
        {rental: full_scores[rental] for rental in truncated_scores}
    )


def test_churn_model_meets_auc_threshold(spark, sample):
    scored_pdf = jobs.customer_churn_model(spark, sample).toPandas()
    assert (
        compute_roc_auc(scored_pdf["churned"], scored_pdf["churn_probability"]) >= 0.8
    )


def test_churn_probabilities_ignore_activity_after_cutoff(
    spark, awkward_shop, make_shop
):
    scored_df = jobs.customer_churn_model(spark, awkward_shop)
    assert collect_sorted_rows(scored_df, "customer_id", "churned") == sorted(
        query_duckdb(
            awkward_shop,
            """
            SELECT customer_id, NOT bool_or(rental_date::DATE BETWEEN '2024-10-01' AND '2024-12-29')
            FROM rentals SEMI JOIN rental_customers USING (customer_id)
            GROUP BY ALL HAVING min(rental_date) < '2024-10-01'
            """,
        )
    )
    truncated_df = jobs.customer_churn_model(
        spark, make_edge_case_shop_until(make_shop, datetime(2024, 10, 1))
    )
    columns = "customer_id", "churn_probability"
    assert dict(collect_sorted_rows(scored_df, *columns)) == pytest.approx(
        dict(collect_sorted_rows(truncated_df, *columns))
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    query = "SELECT store_id, rental_date::DATE FROM rentals JOIN inventory USING (inventory_id)"
    demand = Counter(query_duckdb(sample, query))
    forecasts = collect_sorted_rows(jobs.store_demand_forecast(spark, sample))
    assert len(forecasts) == 28 * len(shops.read_rows(sample, "stores"))
    error = naive_error = 0
    for store, day, actual, forecast in forecasts:
        assert actual == demand[store, day]
        error += abs(actual - forecast)
        naive_error += abs(
            actual - demand[store, day - timedelta(weeks=(day.day + 6) // 7)]
        )
    assert error <= 0.9 * naive_error


def test_forecast_ignores_actuals_in_forecast_horizon(spark, awkward_shop, make_shop):
    columns = "store_id", "forecast_date", "forecast_rentals"
    forecasts = collect_sorted_rows(
        jobs.store_demand_forecast(spark, awkward_shop), *columns
    )
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)
    truncated_df = jobs.store_demand_forecast(
        spark, make_edge_case_shop_until(make_shop, datetime(2024, 12, 1))
    )
    assert collect_sorted_rows(truncated_df, *columns) == forecasts


@pytest.mark.parametrize("shop", ["sample", "awkward_shop"])
def test_segments_explain_variance_and_centroid_distances_are_exact(
    request, spark, shop
):
    source_dir = request.getfixturevalue(shop)
    preferences_pdf = pd.DataFrame(
        query_duckdb(source_dir, CATEGORY_PREFERENCES_SQL),
        columns=["customer", "name", "count"],
    )
    counts = preferences_pdf.pivot(
        index="customer", columns="name", values="count"
    ).fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments_pdf = jobs.customer_taste_segments(spark, source_dir).toPandas()
    segments_pdf = segments_pdf.set_index("customer_id").sort_index()

    assert list(segments_pdf.index) == list(profiles.index)
    assert list(segments_pdf["top_category"]) == list(counts.idxmax(axis=1))
    assert set(segments_pdf["segment"]) <= set(range(8))
    assert (
        segments_pdf["segment"].groupby(profiles.apply(tuple, axis=1)).nunique().max()
        == 1
    )
    distances = (
        (profiles - profiles.groupby(segments_pdf["segment"]).transform("mean")) ** 2
    ).sum(axis=1)
    assert list(segments_pdf["squared_distance"]) == pytest.approx(
        list(distances), abs=1e-9
    )
    assert (
        distances.sum() <= 0.75 * ((profiles - profiles.mean()) ** 2).sum(axis=1).sum()
    )


def test_segments_avoid_feature_collisions_with_many_categories(spark, make_shop):
    # Eight customer clusters each share one category; all other categories have a single customer.
    rentals = [
        (customer, film)
        for customer in range(8, 300)
        for film in (customer, customer % 8)
    ]
    rentals += [(customer, customer % 8) for customer in range(8, 300)]
    source_dir = make_catalog_shop(
        make_shop, [f"name {n}" for n in range(300)], rentals
    )
    assignments = collect_sorted_rows(
        jobs.customer_taste_segments(spark, source_dir), "customer_id", "segment"
    )
    cluster_segments = {(customer % 8, segment) for customer, segment in assignments}
    assert (
        len(cluster_segments) == len({segment for _, segment in cluster_segments}) == 8
    )


def test_rare_token_predicts_category_among_many_labels(spark, make_shop):
    films = [
        {
            "film_id": n,
            "title": f"The Tale of w{n // 2}",
            "categories": [{"name": f"c{n // 2}"}],
        }
        for n in range(600)
    ]
    suggestions_df = jobs.film_category_suggestion(spark, make_shop(films=films))
    assert collect_sorted_rows(suggestions_df, "film_id", "suggested_category") == [
        (n, f"c{n // 2}") for n in range(600)
    ]


def test_category_suggestions_meet_held_out_accuracy_threshold(spark, sample):
    labels = set(query_duckdb(sample, "SELECT film_id, name FROM category_entries"))
    suggestions = collect_sorted_rows(jobs.film_category_suggestion(spark, sample))
    assert len(suggestions) == len(shops.read_rows(sample, "films"))
    assert all(0 <= confidence <= 1 for *_, confidence in suggestions)
    predictions = {
        (film, name) for film, has_category, name, _ in suggestions if has_category
    }
    assert {film for film, _ in predictions} == {film for film, _ in labels}
    assert len(predictions & labels) >= 0.6 * len(predictions)


def test_category_suggestion_does_not_leak_own_label(spark, make_shop):
    films = [
        {"film_id": n, "title": f"w{n}", "categories": [{"name": f"only {n}"}]}
        for n in range(12)
    ]
    suggestions = collect_sorted_rows(
        jobs.film_category_suggestion(spark, make_shop(films=films))
    )
    assert all(name not in (None, f"only {film}") for film, _, name, _ in suggestions)
    single_film_df = jobs.film_category_suggestion(spark, make_shop(films=films[:1]))
    assert collect_sorted_rows(single_film_df) == [(0, True, None, None)]


def test_models_without_training_examples_fall_back_to_uniform_prior(spark, make_shop):
    rentals = [{"rental_date": "2024-08-01", "return_date": "2024-08-09"}]
    source_dir = make_shop(
        rentals=rentals, inventory=[{}], films=[{}], rental_customers=[{}]
    )
    assert collect_sorted_rows(jobs.late_return_model(spark, source_dir)) == [
        (1, True, 0.5)
    ]
    assert collect_sorted_rows(jobs.customer_churn_model(spark, source_dir)) == [
        (1, True, 0.5)
    ]


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_input_returns_no_predictions(spark, make_shop, job):
    assert job(spark, make_shop()).collect() == []
