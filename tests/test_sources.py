"""Tests for source table reads, release publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from reelmart import commands
from reelmart.model.tables import MergeOnRead, Partitioning
from reelmart.reports import listings
from reelmart.sources import releases
from reelmart.sources.releases import (
    Draft,
    NotPublishedError,
    PublishConflictError,
    Release,
)
from reelmart.sources.retention import compact_all, expire_releases
from reelmart.sources.scratch import (
    LoopMaterializer,
    materialize,
    scratch_folder,
    scratch_scope,
)
from reelmart.sources.shop import Shop
from reelmart.sources.tables import SchemaMismatchError
from tests.comparison import collect_sorted_rows

ID_RANGE_PARTITIONING = Partitioning("tens", "id", "{} div 10")


def test_schema_validation_reports_missing_and_mistyped_columns(
    spark, corner_shop, tmp_path
):
    actors = Shop.from_folder(spark, corner_shop).actors
    invalid_df = actors.drop("last_name").withColumn(
        "actor_id", col("actor_id").cast("string")
    )
    invalid_df.write.parquet(str(tmp_path / "actors.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="actor_id .* is string; last_name .* is missing"
    ):
        Shop.from_folder(spark, str(tmp_path), verify=True)["actors"]


def test_from_frames_validates_schema_and_drops_undeclared_columns(spark, corner_shop):
    stores = Shop.from_folder(spark, corner_shop).stores
    shop = Shop.from_frames(
        spark, {"stores": stores.withColumn("note", lit(1)), "staff": stores}
    )
    assert shop.stores.columns == stores.columns
    with pytest.raises(SchemaMismatchError, match="staff_id"):
        shop["staff"]


def test_shop_reads_catalog_tables_of_any_format(spark, corner_shop):
    file_shop = Shop.from_folder(spark, corner_shop)
    spark.sql("CREATE DATABASE corner")
    file_shop.staff.write.format("orc").saveAsTable("corner.staff")
    file_shop.addresses.write.format("json").saveAsTable("corner.addresses")
    catalog_df = listings.staff_list(Shop.from_catalog(spark, "corner"))
    assert collect_sorted_rows(catalog_df) == collect_sorted_rows(
        listings.staff_list(file_shop)
    )


def test_publish_is_atomic_and_readers_keep_their_snapshot(spark, target):
    draft = Draft(spark, target)
    draft.write("a", spark.range(1))
    draft.write("b", spark.range(2))
    with pytest.raises(NotPublishedError):
        Release(spark, target)["a"]
    first = draft.publish()

    draft = Draft(spark, target)
    draft.write("a", draft["a"].union(draft["b"]))
    assert Release(spark, target)["a"].count() == 1
    second = draft.publish()
    assert (second.number, second.names, second["a"].count()) == (2, ["a", "b"], 3)
    assert first["a"].count() == 1


def test_second_concurrent_draft_raises_publish_conflict(spark, target):
    first_draft = Draft(spark, target)
    second_draft = Draft(spark, target)
    first_draft.write("a", spark.range(1))
    second_draft.write("a", spark.range(2))
    first_draft.publish()
    with pytest.raises(PublishConflictError):
        second_draft.publish()
    assert Release(spark, target)["a"].count() == 1


def test_merge_rewrites_only_affected_partitions(spark, target):
    draft = Draft(spark, target)
    draft.write(
        "t", spark.range(30).withColumn("state", lit("old")), ID_RANGE_PARTITIONING
    )
    before = draft.publish()
    draft.merge(
        "t", spark.sql("VALUES (15L, 'new'), (42L, 'new') t(id, state)"), ["id"]
    )
    after = draft.publish()
    assert collect_sorted_rows(after["t"]) == [
        (n, "new" if n in (15, 42) else "old") for n in (*range(30), 42)
    ]
    assert after.paths("t", {0, 2}) == before.paths("t", {0, 2})
    assert after.paths("t", {1}) != before.paths("t", {1})


def test_merge_into_large_table_rewrites_only_affected_buckets(
    spark, target, monkeypatch
):
    monkeypatch.setattr(releases, "ROWS_PER_BUCKET", 25)
    df = spark.range(100).withColumn("state", lit("old"))
    draft = Draft(spark, target)
    draft.write("t", df, releases.choose_bucketing(df, "id"))
    paths_before = set(draft.paths("t"))
    draft.merge("t", spark.sql("VALUES (7L, 'new') t(id, state)"), ["id"])
    assert (len(paths_before), len(paths_before & set(draft.paths("t")))) == (4, 3)
    assert collect_sorted_rows(draft["t"]) == [
        (n, "new" if n == 7 else "old") for n in range(100)
    ]


@pytest.fixture
def appended(spark, target) -> Draft:
    """Return a draft that published two releases, both appending to the partition for IDs 10-19."""
    draft = Draft(spark, target)
    for batch_df in (spark.range(15), spark.range(15, 20)):
        draft.append("t", batch_df, ID_RANGE_PARTITIONING)
        draft.publish()
    return draft


def test_compaction_merges_appends_and_expiry_deletes_unreferenced_data(
    spark, appended, target
):
    before = Release(spark, target)
    after = compact_all(appended)
    assert (after.paths("t", {0}), len(after.paths("t", {1}))) == (
        before.paths("t", {0}),
        1,
    )
    assert expire_releases(appended, keep=2) == []
    assert collect_sorted_rows(Release(spark, target, 2)["t"]) == [
        (n,) for n in range(20)
    ]

    assert expire_releases(appended, keep=1) == []
    assert sorted(map(str, Path(target).glob("t/*/tens=*"))) == sorted(after.paths("t"))
    assert collect_sorted_rows(after["t"]) == [(n,) for n in range(20)]
    with pytest.raises(NotPublishedError):
        Release(spark, target, 2)


def test_unreferenced_data_from_previous_runs_is_listed_but_not_deleted(
    spark, appended, target
):
    first_path, second_path = appended.paths("t", {1})
    unused_paths = {
        path
        for (path,) in collect_sorted_rows(
            commands.compact_and_expire(spark, target, keep=1)
        )
    }
    assert unused_paths == {first_path, second_path.removesuffix("/tens=1")}
    assert all(Path(path).exists() for path in unused_paths)


def test_merge_on_read_compaction_limits_folders_without_rewriting_base_data(
    spark, target
):
    draft = Draft(spark, target)
    merge_on_read = MergeOnRead.balance(["id"], "amount")
    draft.append(
        "t", spark.range(50_000).withColumn("amount", lit(3)), fold=merge_on_read
    )
    (base_path,) = draft.paths("t")
    for i in range(7):
        changes = spark.sql(f"VALUES ({i % 2}L, -1), (-1L, 2) t(id, amount)")
        draft.append("t", changes)
        draft.compact("t", max_folders=3)
        assert len(draft.paths("t")) <= 3 and base_path in draft.paths("t")
    expected = [(-1, 14), (0, -1), (2, 3)]
    assert collect_sorted_rows(draft.publish()["t"].where("id < 3")) == expected
    assert collect_sorted_rows(compact_all(draft)["t"].where("id < 3")) == expected


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(5), "spent")
        files = [Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles()]
        assert scoped_df.count() == 5
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_loop_materializer_retains_only_latest_iteration(spark):
    materializer = LoopMaterializer(spark, "doubling")
    df, files = spark.range(3), []
    for _ in range(3):
        df = materializer.advance(df.selectExpr("2 * id AS id"))
        files.append(Path(df.inputFiles()[0].removeprefix("file://")))
    assert [file.exists() for file in files] == [False, False, True]
    assert collect_sorted_rows(df) == [(0,), (8,), (16,)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
