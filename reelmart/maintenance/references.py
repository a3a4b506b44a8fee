"""Apply the shop's referential actions: ON UPDATE CASCADE and ON DELETE RESTRICT or SET NULL."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    size,
    when,
    xxhash64,
)

from reelmart.model.shop import SOURCE_TABLES
from reelmart.model.tables import OnDelete, Table
from reelmart.operators.asof import asof_join
from reelmart.operators.graphs import resolve_terminal_values
from reelmart.operators.joins import join_nullable_key, lookup_join
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.rowsets import union_all
from reelmart.sources.releases import Draft
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import TableProvider


class DeleteRestrictedError(RuntimeError):
    """Raised when an all-or-nothing delete targets a row that is still referenced."""


def resolve_final_ids(id_updates: DataFrame) -> DataFrame:
    """Map each `old_id` to its final id, given a log of `seq`, `old_id` and `new_id`.

    Rows assigned an id are affected by the next update of that id, never an earlier one. Each log
    entry therefore links to at most one later entry, and each chain is followed to its end.
    """
    changes = id_updates.where(col("old_id") != col("new_id"))
    changes = materialize(
        changes.select("seq", "old_id", "new_id").distinct(), "renumberings"
    )
    new_ids = changes.select(col("seq").alias("node"), col("new_id").alias("value"))
    old_ids = changes.select(col("seq").alias("next"), col("old_id").alias("value"))
    final_ids = resolve_terminal_values(
        asof_join(new_ids, old_ids, ["value"], "node", "next", forward=True)
    )
    first_changes = changes.groupBy("old_id").agg(F.min("seq").alias("node"))
    return first_changes.join(final_ids, "node").select(
        "old_id", col("value").alias("new_id")
    )


def cascade_id_updates(
    draft: Draft,
    tables: TableProvider,
    parent: Table,
    id_map: DataFrame,
    declared: Mapping[str, Table] = SOURCE_TABLES,
) -> None:
    """Apply an `old_id` to `new_id` mapping to `parent` and every foreign key that references it.

    Each rewritten table keeps the original value as `old_COLUMN`. Parent rows whose ids collide
    are all kept and listed in `PARENT_collisions`.
    """
    id_map = materialize(id_map, "id-map")
    key = parent.id_column

    def remap_ids(table_name: str, columns: list[str]) -> None:
        df = tables[table_name]
        for column in columns:
            joined = df.join(id_map, col(column) == col("old_id"), "left")
            values = {column: coalesce("new_id", column), f"old_{column}": col(column)}
            df = joined.withColumns(values).drop("old_id", "new_id")
        draft.write(table_name, df)

    columns_by_table = {parent.name: [key]} | _referencing_columns(
        parent, declared, *OnDelete
    )
    run_concurrently(
        draft.spark, *(partial(remap_ids, *entry) for entry in columns_by_table.items())
    )

    ids = draft[parent.name].select(key, f"old_{key}")
    duplicate_ids = (
        ids.groupBy(key).agg(count("*").alias("n_rows")).where(col("n_rows") > 1)
    )
    draft.write(f"{parent.name}_collisions", lookup_join(ids, duplicate_ids, [key]))


def delete_rows(
    draft: Draft,
    tables: TableProvider,
    table: Table,
    condition: Column,
    all_or_nothing: bool = False,
    declared: Mapping[str, Table] = SOURCE_TABLES,
) -> None:
    """Delete the rows of `table` that match `condition`, subject to foreign key constraints.

    Rows referenced by a RESTRICT key are kept; with `all_or_nothing` they abort the whole delete.
    If any RESTRICT key targets the table, `TABLE_delete_requests` records each requested row's
    outcome. SET NULL keys are nullified, and their table gains a `detached` flag.
    """
    df = tables[table.name]
    remaining = df.where(~condition.eqNullSafe(True))
    deleted_ids = df.where(condition).select(*table.primary_key)

    if restrict_columns := _referencing_columns(table, declared, OnDelete.RESTRICT):
        key = table.id_column
        results = _check_delete_restrictions(tables, deleted_ids, restrict_columns)
        results = draft.write(f"{table.name}_delete_requests", results)
        blocked = results.where(~col("deleted"))
        if all_or_nothing and (example := blocked.first()):
            blocking_tables = ", ".join(example["blocked_by"])
            raise DeleteRestrictedError(
                f"{key} {example[key]} is still referred to by {blocking_tables}"
            )
        remaining = remaining.unionByName(
            df.where(condition).join(blocked, key, "left_semi")
        )
        deleted_ids = results.where("deleted").select(key)

    updated_tables = {table.name: remaining} | {
        name: _nullify_references(tables[name], declared[name], columns, deleted_ids)
        for name, columns in _referencing_columns(
            table, declared, OnDelete.SET_NULL
        ).items()
    }
    run_concurrently(
        draft.spark, *(partial(draft.write, *entry) for entry in updated_tables.items())
    )


def _referencing_columns(
    parent: Table, declared: Mapping[str, Table], *actions: OnDelete
) -> dict[str, list[str]]:
    """Return, per table, the columns referencing `parent` with an ON DELETE action in `actions`."""
    columns = defaultdict(list)
    for table in declared.values():
        for key in table.foreign_keys:
            if key.parent == parent.name and key.on_delete in actions:
                columns[table.name].append(key.column)
    return dict(columns)


def _check_delete_restrictions(
    tables: TableProvider, requests: DataFrame, restrict_columns: dict[str, list[str]]
) -> DataFrame:
    """Add `refs_in_TABLE` counts, `blocked_by` tables and a `deleted` flag per requested key."""
    (key,) = requests.columns
    blocking_tables = []
    for name, columns in restrict_columns.items():
        refs = union_all(
            tables[name].select(col(column).alias(key)) for column in columns
        )
        counts = refs.groupBy(key).agg(count("*").alias(f"refs_in_{name}"))
        requests = requests.join(counts, key, "left")
        blocking_tables.append(when(col(f"refs_in_{name}") > 0, name))
    blocked_by = array_compact(array(*blocking_tables))
    return requests.fillna(0).withColumns(
        {"blocked_by": blocked_by, "deleted": size(blocked_by) == 0}
    )


def _nullify_references(
    df: DataFrame, table: Table, columns: list[str], deleted_ids: DataFrame
) -> DataFrame:
    is_deleted = col("_deleted").isNotNull()
    salt = xxhash64(*table.primary_key)
    df = df.withColumn("detached", lit(False))
    for column in columns:
        joined = join_nullable_key(
            df, column, deleted_ids.toDF("_deleted"), "_deleted", salt
        )
        values = {
            column: when(~is_deleted, col(column)),
            "detached": col("detached") | is_deleted,
        }
        df = joined.withColumns(values).drop("_deleted")
    return df
