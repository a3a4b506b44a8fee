"""Types for declaring table schemas, shared by readers, writers and audits."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from enum import Enum
from typing import Self

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(12, 2)
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
TOTAL = DecimalType(22, 2)


class ComputedDefault(Enum):
    """Column defaults that are computed at load time."""

    LOAD_TIME = "load time"


class OnDelete(Enum):
    """The referential action to take when a referenced parent row is deleted."""

    RESTRICT = "restrict"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` counts code points and `bounds` are inclusive."""

    name: str
    dtype: DataType
    nullable: bool = False
    default: object = None
    max_length: int | None = None
    bounds: tuple[int | Decimal, int | Decimal] | None = None
    allowed: tuple[str, ...] | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values should reference the primary key of the `parent` table."""

    column: str
    parent: str
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class Partitioning:
    """A spec for partitioning a stored table into `label=value` directories.

    The partition value comes from `formula`, an integer SQL expression in which `{}` is a
    placeholder for `column`.
    """

    label: str
    column: str
    formula: str = "{}"

    @property
    def expression(self) -> str:
        return self.formula.replace("{}", self.column)


@dataclass(frozen=True)
class MergeOnRead:
    """A spec for merging rows with the same `key` at read time, so writes can be append-only.

    `aggregates` maps each non-key column to a SQL aggregate, whose result must not depend on row
    order or on earlier partial merges. Rows that fail the `keep` predicate are dropped.
    """

    key: Sequence[str]
    aggregates: Mapping[str, str]
    keep: str = "true"

    @classmethod
    def latest(cls, columns: Iterable[str], key: Sequence[str], order_by: str) -> Self:
        """Keep the row with the highest `order_by` value per key. Nulls sort lowest."""
        return cls(
            key,
            {c: f"max_by({c}, struct({order_by}))" for c in columns if c not in key},
        )

    @classmethod
    def balance(cls, key: Sequence[str], column: str) -> Self:
        """Sum `column` per key and drop rows whose total is zero."""
        return cls(key, {column: f"sum({column})"}, f"{column} != 0")


@dataclass(frozen=True)
class Table:
    """A table definition, including its constraints, storage partitioning and sort order."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partitioning: Partitioning | None = None
    sorted_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable because files do not enforce constraints."""
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    @property
    def id_column(self) -> str:
        """The primary key column. Raises `ValueError` if the key is composite."""
        if len(self.primary_key) != 1:
            raise ValueError(f"{self.name} has the composite key {self.primary_key}")
        return self.primary_key[0]


def partition_by_month(column: str, formula: str = "{}") -> Partitioning:
    """Partition by the yyyymm integer that `formula` derives from `column`."""
    return Partitioning("month", column, formula)


def index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}
