"""Key and domain constraint audits. Keys are not enforced on load, so they are checked here."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from reelmart.functions.dates import format_timestamp
from reelmart.functions.rules import build_validation_rules
from reelmart.model.tables import TIMESTAMP_NTZ, ForeignKey, Table
from reelmart.operators.hot_keys import count_by_key
from reelmart.operators.rowsets import union_all
from reelmart.sources.tables import TableProvider


def find_duplicate_keys(
    tables: TableProvider, table_specs: Mapping[str, Table]
) -> DataFrame:
    """Return duplicated primary and unique key values with their row counts."""
    return union_all(
        _find_duplicates_for_key(tables[table.name], table, key_columns)
        for table in table_specs.values()
        for key_columns in (table.primary_key, *table.unique_keys)
    )


def count_orphans(tables: TableProvider, table_specs: Mapping[str, Table]) -> DataFrame:
    """Count orphan rows and distinct orphan values for each foreign key."""
    return union_all(
        _count_orphans_for_key(
            tables, table, foreign_key, table_specs[foreign_key.parent]
        )
        for table in table_specs.values()
        for foreign_key in table.foreign_keys
    )


def count_domain_violations(
    tables: TableProvider, table_specs: Mapping[str, Table]
) -> DataFrame:
    """Count invalid rows per column and violated rule, scanning each table once."""
    counts = union_all(
        _count_table_violations(tables[table.name], table)
        for table in table_specs.values()
    )
    return counts.where(col("bad_rows") > 0)


def _find_duplicates_for_key(
    df: DataFrame, table: Table, key_columns: tuple[str, ...]
) -> DataFrame:
    def format_as_string(column: str) -> Column:
        is_timestamp = table.schema[column].dataType == TIMESTAMP_NTZ
        return (
            format_timestamp(col(column))
            if is_timestamp
            else col(column).cast("string")
        )

    counts = count_by_key(
        df.dropna(subset=list(key_columns)), key_columns
    ).withColumnRenamed("count", "n_rows")
    return counts.where(col("n_rows") > 1).select(
        lit(table.name).alias("table_name"),
        lit(",".join(key_columns)).alias("key_columns"),
        concat_ws("|", *map(format_as_string, key_columns)).alias("key_value"),
        "n_rows",
    )


def _count_orphans_for_key(
    tables: TableProvider, table: Table, foreign_key: ForeignKey, parent: Table
) -> DataFrame:
    # Pre-aggregate to one row per key value; the anti join reuses the same shuffle.
    key = col(foreign_key.column)
    child_key_counts = (
        tables[table.name].where(key.isNotNull()).groupBy(key.alias("value")).count()
    )
    parent_keys = tables[parent.name].select(col(parent.id_column).alias("value"))
    return child_key_counts.join(parent_keys, "value", "left_anti").agg(
        lit(table.name).alias("table_name"),
        lit(foreign_key.column).alias("column_name"),
        lit(parent.name).alias("parent_table"),
        zeroifnull(F.sum("count")).alias("orphan_rows"),
        count("*").alias("orphan_keys"),
    )


def _count_table_violations(df: DataFrame, table: Table) -> DataFrame:
    violation_structs = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.kind).alias("rule"),
            count_if(rule.broken).alias("bad_rows"),
        )
        for rule in build_validation_rules(table.fields)
    ]
    counts = df.agg(array(*violation_structs).alias("findings"))
    return counts.select(lit(table.name).alias("table_name"), inline("findings"))
