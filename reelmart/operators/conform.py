"""Conform input rows to a table definition: apply defaults, cast types and validate limits."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.functions.rules import (
    Rule,
    violates_any_rule,
    broken_rules,
    build_validation_rules,
)
from reelmart.model.tables import ComputedDefault, Field, Table


class MissingColumnsError(ValueError):
    """Raised when the input is missing a required column that has no default."""


class ValidationResult(NamedTuple):
    """Each input row is either accepted or rejected. Rejected rows include `broken_rules`."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Split rows into those that pass all `rules` and those that violate at least one."""
    is_invalid = violates_any_rule(rules)
    return ValidationResult(
        accepted=df.where(~is_invalid.eqNullSafe(True)),
        rejected=df.where(is_invalid).withColumn("broken_rules", broken_rules(rules)),
    )


def with_defaults(
    df: DataFrame, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Select the columns of `table`, using defaults for missing ones. Explicit nulls are kept."""
    missing = [field for field in table.fields if field.name not in df.columns]
    missing_required = [
        field.name for field in missing if field.default is None and not field.nullable
    ]
    if missing_required:
        raise MissingColumnsError(
            f"{table.name} has no default for {', '.join(missing_required)}"
        )
    load_time = load_time or datetime.now()
    filled = df.withColumns(
        {field.name: _default_value(field, load_time) for field in missing}
    )
    return filled.select(*table.columns)


def conform(
    df: DataFrame,
    table: Table,
    load_time: datetime | None = None,
    check_limits: bool = True,
) -> ValidationResult:
    """Match columns by name, apply defaults and cast to the declared types.

    A row is rejected, with its original values, if a cast fails, a required value is null or,
    with `check_limits`, a value violates a length, range or allowed-values constraint. Invalid
    values are never truncated, clamped or replaced with null.
    """
    typed = with_defaults(df, table, load_time).select(
        *(
            col(field.name).try_cast(field.dtype).alias(field.name)
            for field in table.fields
        ),
        struct(*table.columns).alias("_delivered"),
    )
    cast_failed = {
        name: col(name).isNull() & col("_delivered")[name].isNotNull()
        for name in table.columns
    }
    rules = [
        Rule(name, "type", condition) for name, condition in cast_failed.items()
    ] + [
        rule._replace(broken=rule.broken & ~cast_failed[rule.column])
        for rule in build_validation_rules(table.fields)
        if check_limits or rule.kind == "required"
    ]
    accepted, rejected = validate_rows(typed, rules)
    return ValidationResult(
        accepted.drop("_delivered"), rejected.select("_delivered.*", "broken_rules")
    )


def _default_value(field: Field, load_time: datetime) -> Column:
    if field.default is ComputedDefault.LOAD_TIME:
        return timestamp_ntz_literal(load_time)
    return lit(field.default).cast(field.dtype)
