"""Inserts and timestamped upserts for any declared table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from reelmart.model.tables import MergeOnRead, Table
from reelmart.operators.conform import conform
from reelmart.operators.joins import filter_by_ids
from reelmart.operators.rowsets import latest, missing_rows
from reelmart.operators.running import Scan, earlier_max, scan_groups
from reelmart.sources.releases import Draft, choose_bucketing


def insert(
    draft: Draft,
    table: Table,
    df: DataFrame,
    overwrite: bool = False,
    load_time: datetime | None = None,
    check_limits: bool = True,
) -> None:
    """Append to or overwrite a table, applying its declared columns, types and defaults.

    Rows that fail validation are written to `NAME_rejected` with their original values.
    """
    accepted, rejected = conform(df, table, load_time, check_limits)
    write_fn = draft.write if overwrite else draft.append
    write_fn(table.name, accepted, table.partitioning)
    write_fn(f"{table.name}_rejected", rejected)


def prepare_for_feed(draft: Draft, table: Table, snapshot: DataFrame) -> None:
    """Ensure the table exists with `last_seq`, the feed sequence number that wrote each row.

    A table missing from the target is initialized from `snapshot`. If the table has been fully
    reloaded, the version history from earlier feeds is dropped.
    """
    df = draft[table.name] if table.name in draft else snapshot.select(*table.columns)
    if "last_seq" not in df.columns:
        baseline = df.select(*table.columns, lit(None).cast("long").alias("last_seq"))
        draft.write(table.name, baseline, choose_bucketing(df, table.id_column))
        draft.drop(_versions_table_name(table))


def insert_missing(draft: Draft, table: Table, feed: DataFrame) -> None:
    """Append the first feed row for each key that is not yet in the table."""
    incoming = _to_stored_schema(table, feed)
    draft.append(
        table.name,
        missing_rows(draft[table.name], incoming, table.primary_key, "last_seq"),
    )


def upsert_latest(draft: Draft, table: Table, feed: DataFrame) -> None:
    """Upsert by highest `seq` per key, regardless of arrival order, without reading the table."""
    df = _to_stored_schema(table, feed)
    draft.append(
        table.name,
        df,
        fold=MergeOnRead.latest(df.columns, table.primary_key, "last_seq"),
    )


def upsert_with_timestamps(draft: Draft, table: Table, feed: DataFrame) -> None:
    """Upsert a feed in `seq` order, setting `last_update` only for new or changed rows.

    Each key resolves to the latest version that differs from its predecessor. A late-arriving row
    can turn a no-op update into a real change, so `NAME_versions` retains every version of each
    key seen in the feed. Batches can therefore arrive in any order.
    """
    key = table.id_column
    versions_table = _versions_table_name(table)
    content = struct(
        *(name for name in table.columns if name not in (key, "last_update"))
    )
    previous_version = earlier_max(struct("last_seq", content.alias("content")))

    def get_latest_change(versions: DataFrame, scan: Scan) -> DataFrame:
        changes = scan(versions, ["last_seq"], previous=previous_version).where(
            ~col("previous.content").eqNullSafe(content)
        )
        return latest(changes.drop("previous"), [key], "last_seq")

    def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        # Wrap `last_seq` in a struct so the snapshot row's null can be used as a regular key.
        versions = existing.unionByName(incoming).withColumn(
            "position", struct("last_seq")
        )
        merge_on_read = MergeOnRead.latest(
            versions.columns, [key, "position"], "last_seq"
        )
        draft.append(versions_table, versions, sorted_by=key, fold=merge_on_read)
        affected = filter_by_ids(draft[versions_table], incoming.select(key)).drop(
            "position"
        )
        return scan_groups(affected, [key], get_latest_change)

    draft.merge(table.name, _to_stored_schema(table, feed), [key], merge_versions)


def _versions_table_name(table: Table) -> str:
    return f"{table.name}_versions"


def _to_stored_schema(table: Table, feed: DataFrame) -> DataFrame:
    renamed = feed.withColumnsRenamed({"changed_at": "last_update", "seq": "last_seq"})
    return renamed.select(*table.columns, "last_seq")
