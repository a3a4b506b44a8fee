"""Atomic publishing of multiple Parquet tables.

Every write goes to a new directory, and a small JSON manifest lists the directories of each
table. Publishing commits the next manifest with a rename. As a result, readers never see a
partial load, a job can read the table it is replacing, and files from failed runs are never
visible. Existing files are never overwritten::

    target/_releases/0000000002.json
    target/fact_rental/<write id>/month=202401/part-....parquet
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from reelmart.model.tables import MergeOnRead, Partitioning, Table
from reelmart.sources.files import Folder
from reelmart.sources.scratch import materialize, scratch_folder

MANIFEST_DIR = "_releases"
OLDEST_MARKER = ".oldest"
ROWS_PER_BUCKET = 2_000_000

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class NotPublishedError(LookupError):
    """The requested release is unavailable or does not contain the requested table."""


class PublishConflictError(RuntimeError):
    """Another job published to the same target after this draft was created."""


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for a table. `folders` maps directories to partition values, if any."""

    schema: dict
    partitioning: Partitioning | None
    folders: dict[str, int | None]
    sorted_by: str | None = None
    fold: MergeOnRead | None = None

    @classmethod
    def from_json(cls, value: dict) -> Self:
        partitioning = value["partitioning"] and Partitioning(**value["partitioning"])
        fold = value.get("fold") and MergeOnRead(**value["fold"])
        return cls(
            value["schema"],
            partitioning,
            value["folders"],
            value.get("sorted_by"),
            fold,
        )

    def by_partition(
        self, partitions: Collection[int | None] | None = None
    ) -> list[list[str]]:
        """Group the table's directories by partition, oldest first within each group."""
        groups = defaultdict(list)
        for folder, partition in self.folders.items():
            if partitions is None or partition in partitions:
                groups[partition].append(folder)
        return list(groups.values())


class Release:
    """A snapshot of the tables published in a target directory, by default the latest.

    Access tables as `release[name]`. `number` is the release version, or 0 if nothing has been
    published. `marks` holds progress markers committed with the tables, such as a stream's last
    batch ID.
    """

    def __init__(
        self, spark: SparkSession, target_dir: str, number: int | None = None
    ) -> None:
        self.spark = spark
        self.target_dir = target_dir
        self.folder = Folder(spark, target_dir)
        manifest = {"number": 0, "marks": {}, "tables": {}}
        pattern = "*" if number is None else f"{number:010d}"
        if manifest_file := self.folder.last_match(f"{MANIFEST_DIR}/{pattern}.json"):
            manifest = json.loads(
                self.folder.read_text(f"{MANIFEST_DIR}/{manifest_file}")
            )
        if number is not None and not (
            manifest_file and number >= self.oldest_retained()
        ):
            raise NotPublishedError(f"{target_dir} does not retain a release {number}")
        self.number: int = manifest["number"]
        self.marks: dict[str, int] = manifest["marks"]
        self._entries = {
            name: _ManifestEntry.from_json(e) for name, e in manifest["tables"].items()
        }

    @property
    def names(self) -> list[str]:
        return sorted(self._entries)

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(
        self, name: str, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read a table using its stored schema, optionally pruned to the given partitions."""
        entry = self._entry(name)
        groups = entry.by_partition(partitions)
        base_dirs = [g[0] for g in groups]
        delta_dirs = [folder for g in groups for folder in g[1:]]
        if entry.fold is None or not delta_dirs:
            return self._scan(entry, base_dirs + delta_dirs)
        # Keys are unique within each directory, so unchanged base rows can skip the aggregation.
        base_df = self._scan(entry, base_dirs)
        delta_df = self._scan(entry, delta_dirs)
        key = [*entry.fold.key]
        changed_df = base_df.join(delta_df, key, "left_semi").unionByName(delta_df)
        merged_df = base_df.join(delta_df, key, "left_anti").unionByName(
            _merge_on_read(changed_df, entry.fold)
        )
        return merged_df.select(*base_df.columns)

    def paths(
        self, name: str, partitions: Collection[int | None] | None = None
    ) -> list[str]:
        """Return a table's Parquet paths. Compact merge-on-read tables before external reads."""
        groups = self._entry(name).by_partition(partitions)
        return [self.folder.locate(folder) for group in groups for folder in group]

    def partitions(self, name: str) -> set[int | None]:
        return set(self._entry(name).folders.values())

    def partitions_of(self, name: str, rows: DataFrame) -> set[int | None]:
        """Return the partition values of `rows`, or `{None}` if the table is unpartitioned."""
        partitioning = self._entry(name).partitioning
        if partitioning is None:
            return {None}
        return {
            value
            for (value,) in rows.selectExpr(partitioning.expression)
            .distinct()
            .collect()
        }

    def oldest_retained(self) -> int:
        """Return the number of the oldest release that has not expired."""
        marker = self.folder.last_match(f"{MANIFEST_DIR}/*{OLDEST_MARKER}")
        return int(marker.removesuffix(OLDEST_MARKER)) if marker else 1

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self._entries:
            raise NotPublishedError(
                f"{self.target_dir} has no published table {name!r}"
            )
        return self._entries[name]

    def _scan(self, entry: _ManifestEntry, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        if folders:
            return self.spark.read.schema(schema).parquet(
                *map(self.folder.locate, folders)
            )
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)


class Draft(Release):
    """An uncommitted release based on the latest one. Changes are isolated until published.

    `target_dir` defaults to a new scratch directory. Threads may share a draft as long as they
    modify different tables.
    """

    def __init__(self, spark: SparkSession, target_dir: str | None = None) -> None:
        super().__init__(spark, target_dir or scratch_folder(spark, "target"))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        sorted_by: str | None = None,
    ) -> DataFrame:
        """Create or replace a table and return a DataFrame backed by the written files.

        Files are sorted by `sorted_by` so that lookups can skip data using Parquet statistics.
        """
        entry = _ManifestEntry(
            rows.schema.toNullable().jsonValue(), partitioning, {}, sorted_by
        )
        self._entries[name] = replace(
            entry, folders=self._write_files(name, rows, entry)
        )
        return self[name]

    def write_table(self, table: Table, rows: DataFrame) -> DataFrame:
        """Call `write` with the name, schema and layout declared by `table`."""
        typed_df = rows.select(*table.columns).to(table.schema)
        return self.write(table.name, typed_df, table.partitioning, table.sorted_by)

    def drop(self, name: str) -> None:
        """Drop a table from the next release if it exists, without deleting its files."""
        self._entries.pop(name, None)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        sorted_by: str | None = None,
        fold: MergeOnRead | None = None,
    ) -> None:
        """Append rows without reading or modifying existing files.

        `partitioning` and `sorted_by` apply only when creating the table. `fold` enables
        merge-on-read: subsequent reads merge appended rows with existing rows of the same key.
        """
        new_entry = _ManifestEntry(
            rows.schema.toNullable().jsonValue(), partitioning, {}, sorted_by
        )
        entry = self._entries.get(name, new_entry)
        self._swap(name, replace(entry, fold=fold or entry.fold), (), rows)

    def replace_partitions(
        self, name: str, partitions: Collection[int | None], rows: DataFrame
    ) -> None:
        """Drop the given partitions and append `rows`, which may belong to any partition."""
        entry = self._entry(name)
        dropped_dirs = {
            folder for group in entry.by_partition(partitions) for folder in group
        }
        self._swap(name, entry, dropped_dirs, rows)

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        key: Sequence[str],
        combine: Combine | None = None,
    ) -> None:
        """Upsert `changes_df` by `key`, rewriting only the affected partitions.

        `key` must include the partition column, if any. Matching rows are replaced by
        `combine(matching rows, changes_df)`, or by `changes_df` if `combine` is not given.
        """
        partitioning = self._entry(name).partitioning
        if partitioning is not None and partitioning.column not in key:
            raise ValueError(
                f"the key must include {partitioning.column}, which partitions {name}"
            )
        changes_df = materialize(changes_df, "changes")
        affected_partitions = self.partitions_of(name, changes_df)
        existing_df = self.read(name, affected_partitions)
        keys_df = changes_df.select(*key)
        if combine is not None:
            keys_df = keys_df.distinct()
            changes_df = combine(
                existing_df.join(keys_df, list(key), "left_semi"), changes_df
            )
        unchanged_df = existing_df.join(keys_df, list(key), "left_anti")
        self.replace_partitions(
            name, affected_partitions, unchanged_df.unionByName(changes_df)
        )

    def compact(self, name: str, max_folders: int = 1) -> None:
        """Compact the smallest directories of each partition that has more than `max_folders`.

        Beyond those needed to meet the limit, a directory is included only if it is at most twice
        the combined size of the smaller ones. This limits write amplification over many appends.
        """
        entry, dirs_to_compact = self._entry(name), []
        for group in entry.by_partition():
            if len(group) > max_folders:
                sizes, folders = zip(
                    *sorted((self.folder.size(f), f) for f in group), strict=True
                )
                num_selected = len(group) - max_folders + 1
                while num_selected < len(group) and sizes[num_selected] <= 2 * sum(
                    sizes[:num_selected]
                ):
                    num_selected += 1
                dirs_to_compact += folders[:num_selected]
        if dirs_to_compact:
            self._swap(
                name,
                entry,
                set(dirs_to_compact),
                self._scan(entry, dirs_to_compact).hint("rebalance"),
            )

    def publish(self) -> Release:
        """Atomically commit all changes as a new release."""
        number = self.number + 1
        tables = {name: asdict(entry) for name, entry in self._entries.items()}
        manifest = {"number": number, "marks": self.marks, "tables": tables}
        try:
            self.folder.publish_text(
                f"{MANIFEST_DIR}/{number:010d}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise PublishConflictError(
                f"{self.target_dir} already has release {number}"
            ) from error
        self.number = number
        return Release(self.spark, self.target_dir)

    def _swap(
        self,
        name: str,
        entry: _ManifestEntry,
        dropped_dirs: Collection[str],
        rows: DataFrame,
    ) -> None:
        schema = StructType.fromJson(entry.schema)
        if entry.fold is not None:
            rows = _merge_on_read(rows, entry.fold)
        added_dirs = self._write_files(
            name, rows.select(*schema.names).to(schema), entry
        )
        retained_dirs = {
            folder: value
            for folder, value in entry.folders.items()
            if folder not in dropped_dirs
        }
        self._entries[name] = replace(entry, folders=retained_dirs | added_dirs)

    def _write_files(
        self, name: str, rows: DataFrame, entry: _ManifestEntry
    ) -> dict[str, int | None]:
        write_dir = self.folder.new_name(f"{name}/")
        if entry.partitioning is None:
            output_df = rows.sort(entry.sorted_by) if entry.sorted_by else rows
            output_df.write.parquet(self.folder.locate(write_dir))
            return {write_dir: None}
        partition_col = entry.partitioning.label
        partition_expr = expr(entry.partitioning.expression)
        # Rebalancing splits a large partition over many tasks and keeps a small one in one file.
        partitioned_df = rows.withColumn(partition_col, partition_expr).hint(
            "rebalance", partition_col
        )
        if entry.sorted_by:
            partitioned_df = partitioned_df.sortWithinPartitions(
                partition_col, entry.sorted_by
            )
        partitioned_df.write.partitionBy(partition_col).parquet(
            self.folder.locate(write_dir)
        )
        return {
            f"{write_dir}/{partition_dir}": int(
                partition_dir.removeprefix(f"{partition_col}=")
            )
            for partition_dir in self.folder.matches(f"{write_dir}/{partition_col}=*")
        }


def _merge_on_read(rows: DataFrame, fold: MergeOnRead) -> DataFrame:
    dtypes = dict(rows.dtypes)
    agg_exprs = (
        expr(sql).cast(dtypes[name]).alias(name)
        for name, sql in fold.aggregates.items()
    )
    return rows.groupBy(*fold.key).agg(*agg_exprs).where(fold.keep)


def choose_bucketing(rows: DataFrame, key: str) -> Partitioning | None:
    """Choose hash bucketing by row count so that merges rewrite only the affected buckets."""
    num_buckets = math.ceil(rows.count() / ROWS_PER_BUCKET)
    return (
        Partitioning("bucket", key, f"pmod(xxhash64({{}}), {num_buckets})")
        if num_buckets > 1
        else None
    )
