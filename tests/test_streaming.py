"""Tests for streaming jobs with late data, duplicate delivery and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from reelmart import cli
from reelmart.maintenance.customers import REJECTED_UPDATES
from reelmart.maintenance.film_text import read_mirror
from reelmart.model.shop import CUSTOMER_UPDATES, FILM_CHANGES, PAYMENTS, RENTALS
from reelmart.model.tables import Table
from reelmart.operators.joins import filter_by_ids
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import Shop
from reelmart.streaming import facts, feeds, jobs, sink, stock, totals
from reelmart.streaming.sink import read_landing_stream
from tests import shops
from tests.comparison import format_rows, count_scanned_rows, collect_sorted_rows
from tests.shops import rows


class StreamHarness:
    """A landing directory for test files and the streaming DataFrame that reads it."""

    def __init__(self, spark: SparkSession, parent: Path, table: Table) -> None:
        self._folder = parent / table.name
        self._table = table
        self._folder.mkdir()
        self.stream = read_landing_stream(
            spark, str(self._folder), table.schema, max_files=1
        )

    def deliver(self, *records: dict) -> None:
        file_index = len(list(self._folder.iterdir()))
        shops.write_rows(self._folder / f"{file_index}.parquet", self._table, records)


@pytest.fixture
def shop(spark, corner_shop) -> Shop:
    return Shop.from_folder(spark, corner_shop)


@pytest.fixture
def catch_up(spark, target):
    """Provide a function that processes all available input, stops, and returns the release."""

    def run_stream(writer: DataStreamWriter) -> Release:
        writer.trigger(availableNow=True).start().awaitTermination()
        return Release(spark, target)

    return run_stream


@pytest.mark.parametrize(("corrected", "gamma"), [(False, None), (True, "g")])
def test_late_film_changes_do_not_overwrite_newer_changes_or_restore_deleted_ids(
    spark, shop, tmp_path, target, catch_up, corrected, gamma
):
    changes = StreamHarness(spark, tmp_path, FILM_CHANGES)
    insert, *later_changes = shops.make_minimal_shop()["film_changes"]
    stale_change = {
        "seq": 0,
        "op": "insert",
        "new_film_id": 1,
        "new_title": "OLD ALPHA",
    }
    for batch in (later_changes, [insert, stale_change, later_changes[0]]):
        changes.deliver(*batch)
        release = catch_up(
            feeds.keep_film_text(changes.stream, shop.films, target, corrected)
        )
        mirror = format_rows(read_mirror(release))
        assert mirror == ["1 | ALPHA II | a", f"3 | GAMMA | {gamma}", "5 | DELTA | d"]


def test_late_customer_update_never_overwrites_a_newer_one(
    spark, shop, tmp_path, target, catch_up
):
    updates = StreamHarness(spark, tmp_path, CUSTOMER_UPDATES)
    newer, invalid, older = rows("seq last_name", (5, "NEW"), (6, None), (4, "OLD"))
    for batch in ([newer, invalid], [older, invalid]):
        updates.deliver(*batch)
        release = catch_up(
            feeds.keep_customers(updates.stream, shop.rental_customers, target)
        )
    updated_df = release["rental_customers"].where("last_seq IS NOT NULL")
    assert collect_sorted_rows(updated_df, "customer_id", "last_name", "last_seq") == [
        (1, "NEW", 5)
    ]
    assert collect_sorted_rows(release[REJECTED_UPDATES], "seq", "broken_rules") == [
        (6, ["last_name:required"])
    ]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_publish(
    spark, shop, tmp_path, target, catch_up, monkeypatch, published
):
    payments = StreamHarness(spark, tmp_path, PAYMENTS)
    payments.deliver(
        *rows("amount payment_date", ("5.00", "2024-03-10 02:59:59.999999"))
    )
    payments.deliver(*rows("amount payment_date", ("-2.00", "2024-03-10 02:00")))
    original_publish = Draft.publish

    def failing_publish(draft: Draft) -> None:
        if published:
            original_publish(draft)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        catch_up(totals.keep_store_takings(payments.stream, shop.staff, target))
    release = catch_up(totals.keep_store_takings(payments.stream, shop.staff, target))
    assert format_rows(release[totals.STORE_REVENUE]) == [
        "1 | 2024-03-10 02:00:00 | 2 | 3.00 | 2.00"
    ]


def test_late_payment_updates_only_its_month_partition(
    spark, shop, tmp_path, target, catch_up
):
    payments = StreamHarness(spark, tmp_path, PAYMENTS)
    writer = totals.keep_payment_months(payments.stream, shop.rental_customers, target)
    payments.deliver(
        *rows("amount payment_date", ("0.01", "2020-01-31"), ("9.00", "2024-12-01"))
    )
    before = catch_up(writer)
    payments.deliver(*rows("amount payment_date", ("0.02", "2020-01-01")))
    after = catch_up(writer)
    name = totals.PAYMENT_MONTHS
    assert format_rows(after[name]) == [
        "202001 | 1 | 2 | 0.03 | 0.02",
        "202412 | 1 | 1 | 9.00 | 9.00",
    ]
    assert after.paths(name, {202412}) == before.paths(name, {202412})


def test_micro_batches_clean_up_scratch_data(spark, shop, tmp_path, target, catch_up):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("reelmart/*"))
    payments = StreamHarness(spark, tmp_path, PAYMENTS)
    payments.deliver({})
    release = catch_up(totals.keep_store_takings(payments.stream, shop.staff, target))
    assert release[totals.STORE_REVENUE].count() == 1
    assert set(scratch_dir.glob("reelmart/*")) == paths_before


def test_payment_joins_to_rental_regardless_of_arrival_order(
    spark, shop, tmp_path, target, catch_up
):
    payments = StreamHarness(spark, tmp_path, PAYMENTS)
    rentals = StreamHarness(spark, tmp_path, RENTALS)
    writer = facts.keep_linked_payments(payments.stream, rentals.stream, shop, target)
    columns = "payment_id", "rental_id", "film_id", "payment_type"
    payments.deliver({"payment_id": 1, "rental_id": 20})
    rentals.deliver({"rental_id": 10, "inventory_id": 1})
    assert format_rows(catch_up(writer)[facts.LINKED_PAYMENTS], *columns) == [
        "1 | None | None | Other"
    ]

    payments.deliver(*rows("payment_id rental_id", (2, 10), (3, 30)))
    rentals.deliver(*rows("rental_id inventory_id", (20, 4), (30, 99)))
    assert format_rows(catch_up(writer)[facts.LINKED_PAYMENTS], *columns) == [
        "1 | 20 | 2 | Rental",
        "2 | 10 | 1 | Rental",
        "3 | None | None | Other",
    ]


def test_rentals_with_failed_lookups_are_quarantined(
    spark, shop, tmp_path, target, catch_up
):
    rentals = StreamHarness(spark, tmp_path, RENTALS)
    rentals.deliver(
        *rows("rental_id inventory_id customer_id", (1, 1, 1), (2, 99, 99), (3, 5, 1))
    )
    shop = shop.replacing(
        films=shop.films.where("film_id < 3"), stores=shop.stores.where("store_id = 1")
    )
    release = catch_up(facts.keep_rental_summary(rentals.stream, shop, target))
    assert collect_sorted_rows(
        release[facts.RENTAL_SUMMARY], "rental_id", "film_title"
    ) == [(1, "ALPHA")]
    assert collect_sorted_rows(
        release[facts.REJECTED_RENTALS], "rental_id", "broken_rules"
    ) == [
        (2, ["customer_id:unknown", "inventory_id:unknown"]),
        (3, ["film_id:unknown", "store_id:unknown"]),
    ]


def test_out_of_order_return_does_not_close_another_rental(
    spark, shop, tmp_path, target, catch_up
):
    events = StreamHarness(spark, tmp_path, stock.STOCK_EVENTS)
    columns = "rental_id kind customer_id event_at"

    def refresh_stock_status() -> list[str]:
        release = catch_up(
            stock.keep_stock_status(events.stream, shop.inventory, target)
        )
        return format_rows(
            stock.read_stock_status(release).where("inventory_id IN (1, 2, 99)")
        )

    never_rented = "2 | 0 | 0 | True | None | None"
    events.deliver(
        *rows(columns, (1, "return", 7, "2024-01-02"), (2, "checkout", 8, "2024-01-03"))
    )
    assert refresh_stock_status() == [
        "1 | 1 | 1 | False | 8 | 2024-01-03 00:00:00",
        never_rented,
    ]
    events.deliver(
        *rows(
            columns, (1, "checkout", 7, "2024-01-01"), (2, "return", 8, "2024-01-04")
        ),
        {"rental_id": 3, "kind": "checkout", "inventory_id": 99},
    )
    assert refresh_stock_status() == [
        "1 | 2 | 0 | True | None | 2024-01-04 00:00:00",
        never_rented,
    ]


def test_cli_reads_landing_dir_with_bounded_batch_size_and_output_folder_count(
    spark, corner_shop, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(sink, "MAX_FOLDERS", 2)
    payments = StreamHarness(spark, tmp_path, PAYMENTS)
    options = [
        "--target-dir",
        target,
        "--landing-dir",
        str(tmp_path),
        "--max-files",
        "1",
    ]
    for file_count in (3, 2):
        for _ in range(file_count):
            payments.deliver({})
        cli.main(["stream_store_takings", corner_shop, *options])
    release = Release(spark, target)
    name = totals.STORE_REVENUE
    assert (release.marks[name], release[name].first().payment_count) == (4, 5)
    assert len(release.paths(name)) <= 2
    with pytest.raises(ValueError, match="twice"):
        jobs.stream_store_takings(spark, corner_shop, target)


@pytest.mark.parametrize(
    ("keep", "table", "start", "row", "written"),
    [
        (feeds.keep_customers, CUSTOMER_UPDATES, "rental_customers", {}, 1),
        (
            feeds.keep_film_text,
            FILM_CHANGES,
            "films",
            {"op": "delete", "old_film_id": 1},
            1,
        ),
        (
            stock.keep_stock_status,
            stock.STOCK_EVENTS,
            "inventory",
            {"kind": "checkout"},
            2,
        ),
    ],
)
@pytest.mark.parametrize("stored", [1000, 10_000])
def test_rows_written_per_batch_are_independent_of_table_size(
    spark, shop, tmp_path, target, catch_up, keep, table, start, row, written, stored
):
    ids = explode(sequence(lit(1).cast("long"), lit(stored)))
    harness = StreamHarness(spark, tmp_path, table)
    harness.deliver(row)
    snapshot = shop[start].limit(1).withColumn(shop[start].columns[0], ids)
    catch_up(keep(harness.stream, snapshot, target))
    files = Path(target).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == stored + written


def test_rental_lookup_skips_files_with_non_matching_id_ranges(
    spark, shop, tmp_path, target, catch_up, configure
):
    payments = StreamHarness(spark, tmp_path, PAYMENTS)
    rentals = StreamHarness(spark, tmp_path, RENTALS)
    for start_id in (1000, 2000, 3000):
        rentals.deliver(*({"rental_id": start_id + offset} for offset in range(100)))
    release = catch_up(
        facts.keep_linked_payments(payments.stream, rentals.stream, shop, target)
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    ids = spark.sql("VALUES (1007L), (3007L) t(rental_id)")
    matched_df = filter_by_ids(release[facts.SEEN_RENTALS], ids)
    assert count_scanned_rows(matched_df) == 200
