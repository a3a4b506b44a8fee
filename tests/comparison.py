"""Reading results, and comparing them with those of a DuckDB statement."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.reference_sql import with_shared_ctes
from tests.shops import ALL_FILES


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some columns of them, sorted with nulls first."""
    found = map(tuple, result.select(*(columns or result.columns)).collect())
    return sorted(found, key=lambda row: [(value is not None, value) for value in row])


def format_rows(result: DataFrame, *columns: str) -> list[str]:
    """`tuples` as text, such as '1 | 2.99 | None'."""
    return [" | ".join(map(str, row)) for row in collect_sorted_rows(result, *columns)]


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(result: DataFrame) -> int:
    """How many rows the first scan of a plan without adaptive execution reads from its files."""
    result.collect()
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(result: DataFrame) -> int:
    """How many rows the shuffles of a plan without adaptive execution write."""
    result.collect()
    pending = [result._jdf.queryExecution().executedPlan()]
    total = 0
    while pending:
        node = pending.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        pending += map(node.children().apply, range(node.children().size()))
    return total


def query_duckdb(source_dir: str, statement: str) -> list[tuple]:
    with open_duckdb(source_dir) as connection:
        return connection.sql(with_shared_ctes(statement)).fetchall()


def open_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory connection with a view over each of the shop's tables."""
    connection = duckdb.connect()
    for name in ALL_FILES:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, statement: str, source_dir: str) -> None:
    """Same columns, types and rows in any order. Only surrogate keys may be left out of the SQL."""
    with open_duckdb(source_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    compared = [
        c
        for c in result.columns
        if c in expected.column_names or not c.endswith("_key")
    ]
    assert compared == expected.column_names
    actual = result.toArrow().select(compared)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    exact = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    ordered = table.sort_by([(name, "ascending") for name in exact])
    return list(zip(*(column.to_pylist() for column in ordered.columns), strict=True))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
