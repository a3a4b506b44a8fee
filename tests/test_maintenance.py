"""Table maintenance: replayed and partial feeds, quarantine, cascading updates and deletes."""

import random

import pytest

from reelmart.maintenance import jobs, references
from reelmart.maintenance.customers import REJECTED_UPDATES
from reelmart.model.shop import STAFF
from reelmart.plans.source_load import load_source
from reelmart.reference_sql import reference_sql
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import Shop
from tests import shops
from tests.comparison import assert_matches_sql, format_rows, collect_sorted_rows
from tests.shops import rows

FEED_JOBS = [
    jobs.sync_film_text,
    jobs.customer_insert_missing,
    jobs.customer_upsert_stamped,
    jobs.dim_customer_merge,
    jobs.dim_customer_history,
]


@pytest.fixture(scope="module")
def first_half(make_shop) -> str:
    """Build the edge-case dataset with only the older half of each change feed."""
    tables = shops.awkward_shop(seed=1)
    for name in ("film_changes", "customer_updates"):
        tables[name] = [row for row in tables[name] if row["seq"] < 500_000]
    return make_shop(**tables)


@pytest.mark.parametrize("job", FEED_JOBS)
def test_feed_supports_incremental_loads_and_replay(
    spark, first_half, awkward_shop, target, job
):
    job(spark, first_half, target)
    assert_matches_sql(
        job(spark, awkward_shop, target), reference_sql(job), awkward_shop
    )
    assert_matches_sql(job(spark, first_half, target), reference_sql(job), awkward_shop)


@pytest.mark.parametrize("job", FEED_JOBS[2:])
def test_customer_feed_supports_out_of_order_batches(
    spark, awkward_shop, make_shop, target, job
):
    tables = shops.awkward_shop(seed=1)
    random.Random(3).shuffle(tables["customer_updates"])
    for batch in range(3):
        batch_dir = make_shop(
            **tables | {"customer_updates": tables["customer_updates"][batch::3]}
        )
        result_df = job(spark, batch_dir, target)
    assert_matches_sql(result_df, reference_sql(job), awkward_shop)


def test_late_arriving_update_turns_noop_update_into_change(spark, make_shop, target):
    updates = rows(
        "seq changed_at last_name", (5, "2025-01-05", "LEE"), (3, "2025-01-03", "OLD")
    )
    for update in updates:
        source_dir = make_shop(
            rental_customers=[{"last_name": "LEE"}], customer_updates=[update]
        )
        customers_df = jobs.customer_upsert_stamped(spark, source_dir, target)
    assert format_rows(customers_df, "last_name", "last_update") == [
        "LEE | 2025-01-05 00:00:00"
    ]


def test_full_load_resets_feed_versions(spark, make_shop, target):
    for stored_name, seq, incoming_name in (("LEE", 9, "OLD"), ("KIM", 1, "KIM")):
        update = {"seq": seq, "last_name": incoming_name}
        source_dir = make_shop(
            rental_customers=[{"last_name": stored_name}], customer_updates=[update]
        )
        load_source(Shop.from_folder(spark, source_dir), target)
        customers_df = jobs.customer_upsert_stamped(spark, source_dir, target)
    assert collect_sorted_rows(customers_df, "last_name", "last_update") == [
        ("KIM", None)
    ]


def test_upserts_and_deletes_apply_after_validated_load(spark, make_shop, target):
    source_dir = make_shop(
        rental_customers=rows("customer_id", (1,), (2,)),
        customer_updates=[{"customer_id": 2, "active": False}],
    )
    load_source(Shop.from_folder(spark, source_dir), target)
    jobs.customer_upsert_stamped(spark, source_dir, target)
    jobs.delete_customers_restricted(spark, target, target)
    assert collect_sorted_rows(
        Shop.from_folder(spark, target).rental_customers, "customer_id"
    ) == [(1,)]


def test_triggers_miss_description_updated_from_null(spark, corner_shop):
    assert format_rows(jobs.sync_film_text(spark, corner_shop)) == [
        "1 | ALPHA II | a",
        "3 | GAMMA | None",
        "5 | DELTA | d",
    ]
    stale_df = jobs.sync_film_text_corrected(spark, corner_shop).where("was_stale")
    assert collect_sorted_rows(stale_df) == [(3, "GAMMA", "g", True)]


def test_last_update_advances_on_reverted_change_but_not_on_noop(spark, make_shop):
    source_dir = make_shop(
        rental_customers=rows("customer_id last_name", (1, "LEE"), (2, "KIM")),
        customer_updates=rows(
            "seq changed_at customer_id last_name",
            (1, "2025-01-01", 1, "LEE"),
            (2, "2025-01-02", 2, "RAO"),
            (3, "2025-01-03", 2, "KIM"),
            (4, "2025-01-04", 2, "KIM"),
        ),
    )
    assert format_rows(
        jobs.customer_upsert_stamped(spark, source_dir), "last_name", "last_update"
    ) == [
        "KIM | 2025-01-03 00:00:00",
        "LEE | None",
    ]


def test_rejected_updates_are_quarantined_once_with_their_reasons(
    spark, make_shop, target
):
    # The overlong email is synthetic test data.
    invalid_update = {"seq": 1, "store_id": None, "email": "e" * 51}
    source_dir = make_shop(
        customer_updates=[invalid_update, invalid_update, {"seq": 2, "email": "e" * 50}]
    )
    for _ in range(2):
        assert jobs.customer_insert_missing(spark, source_dir, target).count() == 1
    assert collect_sorted_rows(
        Release(spark, target)[REJECTED_UPDATES], "seq", "broken_rules"
    ) == [(1, ["store_id:required", "email:length"])]


def test_dimension_merge_preserves_surrogate_keys_and_appends_new_ones(
    spark, awkward_shop, target
):
    merged_df = jobs.dim_customer_merge(spark, awkward_shop, target)
    keys = collect_sorted_rows(merged_df, "customer_key", "previous_key")
    existing_count = len(shops.read_rows(awkward_shop, "rental_customers"))
    assert len(keys) > existing_count
    assert keys == [
        (n, n if n <= existing_count else None) for n in range(1, len(keys) + 1)
    ]
    assert collect_sorted_rows(
        jobs.dim_customer_merge(spark, awkward_shop, target)
    ) == collect_sorted_rows(merged_df)


def test_typed_write_rejects_out_of_range_amounts_and_is_idempotent(
    spark, make_shop, target
):
    payments = rows(
        "payment_id amount payment_date",
        (1, "999.99", "2023-12-31 23:59:59.999999"),
        (2, "1000.00", "2023-05-01"),
        (3, "-999.99", "2024-01-01"),
        (4, "-1000.00", "2024-05-01"),
    )
    source_dir = make_shop(payments=payments)
    for _ in range(2):
        written_df = jobs.payments_typed_write(spark, source_dir, target)
        assert format_rows(written_df, "year_month", "amount") == [
            "202312 | 999.99",
            "202401 | -999.99",
        ]
        rejected_df = Release(spark, target)["typed_payments_rejected"]
        assert format_rows(rejected_df, "payment_id", "amount") == [
            "2 | 1000.00",
            "4 | -1000.00",
        ]


def test_id_updates_follow_chains_but_not_reused_ids(spark, make_shop, target):
    id_changes = [(1, 1, 10), (2, 2, 1), (3, 10, 3), (3, 10, 3), (4, 3, 30)]
    source_dir = make_shop(
        films=rows("film_id", (1,), (2,), (3,), (4,)),
        inventory=rows("inventory_id film_id", (7, 1), (8, 2)),
        film_changes=rows(
            "op seq old_film_id new_film_id",
            *(("update", *change) for change in id_changes),
        ),
    )
    remapped_df = jobs.cascade_film_ids(spark, source_dir, target)
    assert format_rows(remapped_df, "table_name", "row_id", "film_id") == [
        "films | 1 | 30",
        "films | 2 | 1",
        "films | 3 | 30",
        "films | 4 | 4",
        "inventory | 7 | 30",
        "inventory | 8 | 1",
    ]
    assert collect_sorted_rows(Release(spark, target)["films_collisions"]) == [
        (30, 1, 2),
        (30, 3, 2),
    ]


def test_id_updates_cascade_from_any_declared_parent_table(spark, corner_shop):
    draft = Draft(spark)
    id_map_df = spark.sql("VALUES (1L, 100L) t(old_id, new_id)")
    references.cascade_id_updates(
        draft, Shop.from_folder(spark, corner_shop), STAFF, id_map_df
    )
    assert draft.names == ["payments", "rentals", "staff", "staff_collisions", "stores"]
    assert collect_sorted_rows(draft["stores"], "store_id", "manager_staff_id") == [
        (1, 100),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted_rows(draft["payments"], "staff_id") == [(100,)] * 5


def test_restricted_delete_skips_referenced_customers_or_aborts(
    spark, make_shop, target
):
    source_dir = make_shop(
        rental_customers=rows("customer_id active", (1, True), (2, False), (3, False)),
        payments=[{"customer_id": 2}],
    )
    with pytest.raises(
        references.DeleteRestrictedError, match="customer_id 2 .* payments"
    ):
        jobs.delete_customers_restricted(spark, source_dir, target, all_or_nothing=True)
    assert Release(spark, target).names == []

    jobs.delete_customers_restricted(spark, source_dir, target)
    release = Release(spark, target)
    assert collect_sorted_rows(release["rental_customers"], "customer_id") == [
        (1,),
        (2,),
    ]
    delete_requests_df = release["rental_customers_delete_requests"]
    assert collect_sorted_rows(delete_requests_df, "customer_id", "blocked_by") == [
        (2, ["payments"]),
        (3, []),
    ]


def test_purge_keeps_open_rentals_and_all_payments(spark, corner_shop, target):
    payments_df = jobs.purge_rentals_detach_payments(spark, corner_shop, target)
    assert collect_sorted_rows(payments_df, "payment_id", "rental_id", "detached") == [
        (1, None, True),
        (2, None, True),
        (3, 2, False),
        (4, 4, False),
        (5, None, False),
    ]
    assert collect_sorted_rows(Release(spark, target)["rentals"], "rental_id") == [
        (2,),
        (4,),
    ]
