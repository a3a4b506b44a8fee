"""The normalized schema: denormalization into a Shop, audits and foreign key enforcement."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmart import cli
from reelmart.audits import constraints
from reelmart.maintenance import jobs, references
from reelmart.model.normalized import BASE_TABLES, LOOKUP_KINDS, NORMALIZED_TABLES
from reelmart.model.shop import SOURCE_TABLES
from reelmart.plans.jobs import source_load_normalized
from reelmart.reports import listings
from reelmart.sources.normalized import NormalizedFolder
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import NORMALIZED_SOURCE, Shop
from tests.comparison import format_rows, collect_sorted_rows
from tests.shops import read_rows, rows

LOOKUP_TABLE_SQL = {
    "countries": "VALUES (1, 'Canada') t(country_id, country)",
    "cities": "VALUES (1, 'Aurora', 1), (2, 'Bright', 9) t(city_id, city, country_id)",
    "languages": "VALUES (1, 'Faloric'), (2, 'Yarorish'), (4, 'Unused') t(language_id, name)",
    "categories": "VALUES (1, 'Action'), (2, 'Drama') t(category_id, name)",
    "film_categories": "VALUES (1, 1), (1, 2), (2, 2) t(film_id, category_id)",
}


@pytest.fixture(scope="module")
def tables(spark, corner_shop) -> dict[str, DataFrame]:
    """Normalize the minimal shop, with narrow types and orphaned country and original language IDs."""
    shop = Shop.from_folder(spark, corner_shop)
    normalized = {
        name: shop[name] for name in SOURCE_TABLES.keys() & NORMALIZED_TABLES.keys()
    }
    normalized |= {name: spark.sql(query) for name, query in LOOKUP_TABLE_SQL.items()}
    film_id = col("film_id").cast("short")
    films_df = shop.films.drop("categories", "language_name", "original_language_name")
    normalized["film_rows"] = films_df.withColumns(
        {"film_id": film_id, "language_id": lit(1), "original_language_id": film_id}
    )
    addresses_df = shop.addresses.drop("city", "country")
    normalized["address_rows"] = addresses_df.withColumn("city_id", col("address_id"))
    active_flag = col("active").cast("byte")
    normalized["rental_customers"] = shop.rental_customers.withColumn(
        "active", active_flag
    )
    return normalized


def test_lookups_are_denormalized_into_addresses_and_films(spark, tables, corner_shop):
    shop = Shop.from_normalized(spark, tables)
    expected = Shop.from_folder(spark, corner_shop)
    assert all(shop[name].dtypes == expected[name].dtypes for name in SOURCE_TABLES)
    assert collect_sorted_rows(shop.addresses, "city", "country") == [
        ("Aurora", "Canada"),
        ("Bright", None),
    ]
    assert format_rows(
        shop.films, "film_id", "language_name", "original_language_name"
    ) == [
        "1 | Faloric | Faloric",
        "2 | Faloric | Yarorish",
        "3 | Faloric | None",
    ]
    assert collect_sorted_rows(shop.rental_customers) == collect_sorted_rows(
        expected.rental_customers
    )
    assert collect_sorted_rows(listings.film_list(shop)) == collect_sorted_rows(
        listings.film_list(expected)
    )


def test_all_foreign_keys_are_audited(tables):
    findings = format_rows(constraints.count_orphans(tables, NORMALIZED_TABLES))
    assert (len(NORMALIZED_TABLES), len(findings)) == (16, 22)
    assert [finding for finding in findings if not finding.endswith("0 | 0")] == [
        "cities | country_id | countries | 1 | 1",
        "film_rows | original_language_id | languages | 1 | 1",
    ]


def test_language_id_update_cascades_to_both_film_foreign_keys(spark, tables):
    draft = Draft(spark)
    language_table = NORMALIZED_TABLES["languages"]
    id_map_df = spark.sql("VALUES (1, 10) t(old_id, new_id)")
    references.cascade_id_updates(
        draft, tables, language_table, id_map_df, NORMALIZED_TABLES
    )
    film_languages = collect_sorted_rows(
        draft["film_rows"], "film_id", "language_id", "original_language_id"
    )
    assert film_languages == [(1, 10, 10), (2, 10, 2), (3, 10, 3)]


def test_delete_removes_only_unreferenced_languages_and_all_bridge_rows(spark, tables):
    draft = Draft(spark)
    for name in ("languages", "film_categories"):
        table = NORMALIZED_TABLES[name]
        references.delete_rows(
            draft, tables, table, lit(True), declared=NORMALIZED_TABLES
        )
    assert collect_sorted_rows(draft["languages"], "language_id") == [(1,), (2,)]
    assert draft["film_categories"].isEmpty()


def test_every_sample_lookup_row_is_assigned_to_a_table(spark, samples):
    export = NormalizedFolder(spark, str(samples / "sf0.001"))
    row_counts = [export[name].count() for name in LOOKUP_KINDS]
    assert min(row_counts) > 0 and sum(row_counts) == len(
        read_rows(samples / "sf0.001", "lookups")
    )


def test_cli_reads_normalized_export_and_keeps_unused_category(
    spark, make_shop, target, configure
):
    configure({NORMALIZED_SOURCE: "false"})
    lookups = rows(
        "lookup_id kind name", (7, "categories", "Unused"), (8, "languages", "Faloric")
    )
    cli.main(
        [
            "--normalized",
            "dim_category",
            make_shop(lookups=lookups),
            "--target-dir",
            target,
        ]
    )
    assert collect_sorted_rows(Release(spark, target)["dim_category"]) == [
        (1, 7, "Unused")
    ]


def test_loaded_export_is_readable_as_normalized_or_denormalized(
    spark, awkward_shop, target
):
    report = collect_sorted_rows(source_load_normalized(spark, awkward_shop, target))
    assert collect_sorted_rows(source_load_normalized(spark, target)) == report
    assert Shop.from_folder(spark, target).films.count() == 25


def test_lookup_merge_is_idempotent(spark, awkward_shop, target):
    assert (
        jobs.lookup_merge_cascade(spark, awkward_shop, target).where("removed").count()
        > 0
    )
    merged = Release(spark, target)
    assert jobs.lookup_merge_cascade(spark, target, target).collect() == []
    for name in BASE_TABLES.keys() & merged.names:
        assert Release(spark, target)[name].count() == merged[name].count()


def test_quarantine_cascades_through_store_manager_chain_but_keeps_valid_cycle(
    spark, make_shop, target
):
    # Each store's manager works at the next store; the last manager references a missing store.
    chain_ids = range(1, 12)
    source_dir = make_shop(
        lookups=[{"kind": "cities"}],
        address_rows=[{}],
        stores=rows(
            "store_id manager_staff_id", (50, 50), *((n, n) for n in chain_ids)
        ),
        staff=rows("staff_id store_id", (50, 50), *((n, n + 1) for n in chain_ids)),
        rental_customers=rows("customer_id store_id", (1, 1), (2, 50)),
        payments=rows(
            "payment_id customer_id staff_id rental_id", (1, 1, 99, 7), (2, 2, 50, 7)
        ),
    )
    jobs.source_integrity_repair(spark, source_dir, target)
    release = Release(spark, target)
    assert (
        collect_sorted_rows(release["stores"], "store_id")
        == collect_sorted_rows(release["staff"], "staff_id")
        == [(50,)]
    )
    assert collect_sorted_rows(release["payments"], "payment_id", "rental_id") == [
        (2, None)
    ]
    assert collect_sorted_rows(
        release["payments_set_aside"], "rental_id", "broken_references"
    ) == [(7, ["customer_id:set_aside", "staff_id:missing"])]
    assert (
        constraints.count_orphans(release, BASE_TABLES)
        .where("orphan_rows > 0")
        .collect()
        == []
    )
