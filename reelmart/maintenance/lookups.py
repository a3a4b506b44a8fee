"""Deduplicate the country, city, language and category lookup tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelmart.functions.text import apply_collation
from reelmart.model import normalized as model
from reelmart.model.tables import Table
from reelmart.operators.joins import broadcast_if_small, join_nullable_key, lookup_join
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.rowsets import union_all
from reelmart.sources.releases import Draft
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import TableProvider

CHANGES = "lookup_merge_changes"

# Each stage depends on the surviving lookup ids from earlier stages.
_STAGES = (
    (model.COUNTRIES, model.LANGUAGES, model.CATEGORIES),
    (model.CITIES, model.FILM_ROWS, model.FILM_CATEGORIES),
    (model.ADDRESS_ROWS,),
)


def merge_lookups(draft: Draft, tables: TableProvider) -> None:
    """Write deduplicated lookup tables and remap the foreign keys that reference them.

    Names that differ only in case or accents merge into the smallest id; cities merge only within
    a country. Null and unmatched foreign keys are preserved, and film-category pairs are
    deduplicated. `CHANGES` lists every remapped foreign key and whether its row was `removed`.
    """
    id_maps: dict[str, DataFrame] = {}

    def merge_table(table: Table) -> list[DataFrame]:
        fk_maps = {
            k.column: id_maps[k.parent]
            for k in table.foreign_keys
            if k.parent in id_maps
        }
        df = _remap_foreign_keys(tables[table.name], table, fk_maps)
        df = materialize(_mark_duplicates(df, table), table.name)
        draft.write_table(table, df.where(~col("removed")))
        if table.name in model.LOOKUP_KINDS:
            id_map = df.where("removed").select(table.id_column, "survivor")
            id_maps[table.name] = broadcast_if_small(
                id_map.toDF("moved_id", "surviving_id")
            )
        return [_column_changes(df, table, column) for column in fk_maps]

    changes = []
    for stage in _STAGES:
        for table_changes in run_concurrently(
            draft.spark, *(partial(merge_table, table) for table in stage)
        ):
            changes += table_changes
    draft.write(CHANGES, union_all(changes))


def _remap_foreign_keys(
    df: DataFrame, table: Table, fk_maps: dict[str, DataFrame]
) -> DataFrame:
    """Remap each foreign key to its surviving id, keeping the original value as `old_COLUMN`."""
    for column, id_map in fk_maps.items():
        values = {
            column: coalesce("surviving_id", column),
            f"old_{column}": col(column),
        }
        joined = join_nullable_key(
            df, column, id_map, "moved_id", spread=col(table.columns[0])
        )
        df = joined.withColumns(values).drop(*id_map.columns)
    return df


def _mark_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Flag all rows in each duplicate group as `removed`, except the `survivor`."""
    if table is model.FILM_CATEGORIES:
        dedup_keys = list(table.primary_key)
        order_column = "old_category_id"
    elif table.name in model.LOOKUP_KINDS:
        df = df.withColumn("spelling", apply_collation(col(table.columns[1])))
        dedup_keys = ["spelling", *(key.column for key in table.foreign_keys)]
        order_column = table.id_column
    else:
        return df.withColumn("removed", lit(False))
    survivors = df.groupBy(*dedup_keys).agg(F.min(order_column).alias("survivor"))
    is_duplicate = col(order_column) != col("survivor")
    return lookup_join(df, survivors, dedup_keys).withColumn("removed", is_duplicate)


def _column_changes(df: DataFrame, table: Table, column: str) -> DataFrame:
    old, new = col(f"old_{column}"), col(column)
    return df.where(old != new).select(
        lit(table.name).alias("table_name"),
        lit(column).alias("column_name"),
        col(table.columns[0]).alias("row_id"),
        old.alias("old_id"),
        new.alias("new_id"),
        "removed",
    )
