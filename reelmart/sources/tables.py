"""Read stored tables using their declared schemas."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reelmart.model.tables import Table
from reelmart.sources.releases import Release


class SchemaMismatchError(ValueError):
    """A declared column is missing or has the wrong data type."""


class TableProvider(Protocol):
    """Provides DataFrames by table name, such as a `Shop`, a stored star schema or a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


class TableDirectory:
    """Reads tables published in `path` by an earlier job, falling back to `path/NAME.parquet`.

    Parquet files are read using the declared schema, so missing columns are filled with nulls.
    With `verify`, the file schema is validated first, at the cost of one footer read per table.
    """

    def __init__(self, spark: SparkSession, path: str, verify: bool = False) -> None:
        self._spark = spark
        self._path = path
        self._verify = verify
        self._published = Release(spark, path)

    def open(self, table: Table) -> DataFrame:
        if table.name in self._published:
            return require_schema(self._published[table.name], table)
        path = f"{self._path}/{table.name}.parquet"
        if self._verify:
            require_schema(self._spark.read.parquet(path), table)
        return self._spark.read.schema(table.schema).parquet(path)


def require_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns, or raise `SchemaMismatchError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dtype.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.dtype.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
    return df.select(*table.columns)
