"""Listings, sales totals and search, checked against hand-computed results."""

from reelmart.reports import jobs
from reelmart.search import jobs as search
from tests.comparison import format_rows, collect_sorted_rows
from tests.shops import rows


def test_film_list_has_row_per_category_and_keeps_films_without_category_or_actors(
    spark, corner_shop
):
    assert format_rows(
        jobs.film_list_titlecase(spark, corner_shop), "title", "category", "actors"
    ) == [
        "ALPHA | Action | Jo Roe, Mary ann Doe",
        "ALPHA | Drama | Jo Roe, Mary ann Doe",
        "BETA | Drama | Mary ann Doe",
        "GAMMA | None | None",
    ]


def test_filmography_is_sorted_by_category_and_title(spark, corner_shop):
    assert collect_sorted_rows(
        jobs.actor_info(spark, corner_shop), "actor_id", "film_info"
    ) == [
        (1, "Action: ALPHA; Drama: ALPHA, BETA"),
        (2, "Action: ALPHA; Drama: ALPHA"),
        (3, None),
    ]


def test_sales_reports_are_sorted(spark, samples):
    source_dir = str(samples / "sf0.001")
    totals = [
        row.total_sales
        for row in jobs.sales_by_film_category(spark, source_dir).collect()
    ]
    assert totals == sorted(totals, reverse=True)
    locations = [
        row.store.split(",", 1)[::-1]
        for row in jobs.sales_by_store(spark, source_dir).collect()
    ]
    assert locations == sorted(locations)


def test_case_insensitive_grouping_ignores_accents_but_not_spaces(spark, make_shop):
    names = ["Été Noir", "ete noir", "ete  noir", "ete-noir", "Straße", "STRASSE"]
    source_dir = make_shop(
        films=[{"categories": [{"category_id": 1, "name": name} for name in names]}],
        inventory=[{}],
        rentals=[{}],
        payments=[{"rental_id": 1, "amount": "1.00"}],
    )
    assert format_rows(jobs.sales_by_category_case_blind(spark, source_dir)) == [
        "STRASSE | 2.00",
        "ete  noir | 1.00",
        "ete noir | 2.00",
        "ete-noir | 1.00",
    ]


def test_search_matches_whole_words_without_truncating_long_text(spark, make_shop):
    films = rows(
        "film_id title description",
        (1, "HARBORS", "harbör"),
        (2, "HAR", "BOR"),
        (3, "Harbor", "filler " * 9000 + "harbor's LANTERN"),
        (4, "lantern", None),
    )
    matches_df = search.search_film_text(
        spark, make_shop(films=films), terms=("HARBOR", "lantern")
    )
    assert collect_sorted_rows(matches_df) == [
        (1, 3, "Harbor", 3),
        (2, 4, "lantern", 1),
    ]


def test_search_returns_same_films_with_and_without_index(spark, awkward_shop, target):
    search.film_text_index(spark, awkward_shop, target)
    indexed_df = search.search_film_text(spark, awkward_shop, k=7, index_dir=target)
    assert collect_sorted_rows(indexed_df) == collect_sorted_rows(
        search.search_film_text(spark, awkward_shop, k=7)
    )
    assert indexed_df.count() == 7
