"""Enforce referential integrity by quarantining orphan rows and their dependents."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    struct,
    when,
)

from reelmart.model.tables import ForeignKey, OnDelete, Table
from reelmart.operators.graphs import find_nodes_reaching
from reelmart.operators.joins import join_nullable_key
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.rowsets import union_all
from reelmart.sources.releases import Draft
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import TableProvider

FINDINGS = "reference_findings"
MISSING, SET_ASIDE = "missing", "set_aside"


def repair_references(
    draft: Draft, tables: TableProvider, table_defs: Mapping[str, Table]
) -> None:
    """Write each table, quarantining rows whose parent is missing or itself quarantined.

    Quarantined rows go to `NAME_set_aside` with their `broken_references`. ON DELETE SET NULL keys
    are nullified instead. Rows in a reference cycle, such as a store and its manager, are kept
    unless a violation propagates to them. `FINDINGS` counts the violations per foreign key.

    Parents are validated before their children, so large tables are read and joined only once.
    """
    key_validity: dict[str, DataFrame] = {}

    def repair_table(table: Table) -> list[DataFrame]:
        df = materialize(
            _with_violations(tables[table.name], table, key_validity), table.name
        )
        valid_keys = {
            k.column: when(_fault(k).isNull(), col(k.column))
            for k in table.foreign_keys
        }
        draft.write_table(table, df.where("kept").withColumns(valid_keys))
        if table.foreign_keys:
            quarantined = df.where("NOT kept").select(
                *table.columns, "broken_references"
            )
            draft.write(f"{table.name}_set_aside", quarantined)
        key_validity.setdefault(table.name, df.select(table.columns[0], "kept"))
        return [_reference_findings(df, table, key) for key in table.foreign_keys]

    findings = []
    for level, cyclic_tables in _dependency_levels(table_defs):
        if cyclic_tables:
            key_validity |= _validate_cyclic_tables(tables, cyclic_tables, key_validity)
        for table_findings in run_concurrently(
            draft.spark, *(partial(repair_table, table) for table in level)
        ):
            findings += table_findings
    draft.write(FINDINGS, _summarize_findings(union_all(findings)))


def _dependency_levels(
    table_defs: Mapping[str, Table],
) -> Iterator[tuple[list[Table], list[Table]]]:
    """Yield levels of tables in dependency order, each with the subset that is in a cycle."""
    ancestors = {
        name: {key.parent for key in table.foreign_keys}
        for name, table in table_defs.items()
    }
    for _ in table_defs:
        ancestors = {
            name: known.union(*(ancestors[p] for p in known))
            for name, known in ancestors.items()
        }
    pending = list(table_defs)
    while pending:
        ready = [
            n
            for n in pending
            if all(n in ancestors[p] for p in ancestors[n] if p in pending)
        ]
        yield [table_defs[n] for n in ready], [
            table_defs[n] for n in ready if n in ancestors[n]
        ]
        pending = [name for name in pending if name not in ready]


def _validate_cyclic_tables(
    tables: TableProvider,
    cyclic_tables: Sequence[Table],
    key_validity: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Return each cyclic table's keys and validity flags, propagating violations transitively."""

    def build_node(table_name: str, key: str) -> Column:
        return struct(lit(table_name).alias("table"), col(key).cast("long").alias("id"))

    assumed_valid = {
        t.name: tables[t.name].select(t.id_column, lit(True)) for t in cyclic_tables
    }
    direct_violations = union_all(
        _with_violations(tables[t.name], t, {**key_validity, **assumed_valid})
        .where("NOT kept")
        .select(build_node(t.name, t.id_column).alias("node"))
        for t in cyclic_tables
    )
    edges = union_all(
        tables[t.name].select(
            build_node(t.name, t.id_column).alias("node"),
            build_node(key.parent, key.column).alias("next"),
        )
        for t in cyclic_tables
        for key in _restricting_foreign_keys(t)
        if key.parent in assumed_valid
    )
    invalid_nodes = find_nodes_reaching(direct_violations, edges)
    return {
        t.name: tables[t.name]
        .join(invalid_nodes, build_node(t.name, t.id_column) == col("node"), "left")
        .select(t.id_column, col("node").isNull())
        for t in cyclic_tables
    }


def _with_violations(
    df: DataFrame, table: Table, key_validity: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a violation column per foreign key, `broken_references` (RESTRICT only) and `kept`."""
    for key in table.foreign_keys:
        parents = key_validity[key.parent].toDF("parent_id", "parent_kept")
        violation = when(col("parent_id").isNull(), MISSING).when(
            ~col("parent_kept"), SET_ASIDE
        )
        df = (
            join_nullable_key(
                df, key.column, parents, "parent_id", spread=col(table.columns[0])
            )
            .withColumn(
                f"{key.column}_fault", when(col(key.column).isNotNull(), violation)
            )
            .drop(*parents.columns)
        )
    labels = (
        concat(lit(f"{key.column}:"), _fault(key))
        for key in _restricting_foreign_keys(table)
    )
    broken_refs = array_compact(array(*labels).cast("array<string>"))
    return df.withColumns(
        {"broken_references": broken_refs, "kept": size(broken_refs) == 0}
    )


def _restricting_foreign_keys(table: Table) -> list[ForeignKey]:
    return [key for key in table.foreign_keys if key.on_delete is OnDelete.RESTRICT]


def _fault(key: ForeignKey) -> Column:
    return col(f"{key.column}_fault")


def _reference_findings(df: DataFrame, table: Table, key: ForeignKey) -> DataFrame:
    """Return per-row findings for a foreign key, plus a placeholder so empty tables are listed."""
    orphan = when(_fault(key) == MISSING, col(key.column).cast("long")).alias("orphan")
    findings = df.select(orphan, (_fault(key) == SET_ASIDE).alias("dependent"), "kept")
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("kept")
    )
    names = {
        "table_name": table.name,
        "column_name": key.column,
        "parent_table": key.parent,
    }
    labels = {column: lit(name) for column, name in names.items()}
    return findings.unionByName(placeholder, allowMissingColumns=True).withColumns(
        labels
    )


def _summarize_findings(findings: DataFrame) -> DataFrame:
    return findings.groupBy("table_name", "column_name", "parent_table").agg(
        count("orphan").alias("orphan_rows"),
        count_distinct("orphan").alias("orphan_keys"),
        count_if("dependent").alias("dependent_rows"),
        count_if("kept").alias("rows_kept"),
    )
