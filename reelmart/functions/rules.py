"""Validation predicates built from declared column constraints."""

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, exists, length, lit, when
from pyspark.sql.types import ArrayType

from reelmart.model.tables import Field


class Rule(NamedTuple):
    """A column constraint. `broken` is true for rows that violate it, otherwise false or null."""

    column: str
    kind: str
    broken: Column


def build_validation_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build the 'required', 'length', 'range' and 'member' rules for `fields`.

    Null values violate only 'required'. Null array elements violate no rule.
    """
    return [rule for field in fields for rule in _build_field_rules(field)]


def violates_any_rule(rules: Iterable[Rule]) -> Column:
    """Return a predicate that is true if the row violates any rule, otherwise false or null."""
    return reduce(or_, (rule.broken for rule in rules), lit(False))


def broken_rules(rules: Iterable[Rule]) -> Column:
    """Return the row's rule violations as an array of 'column:kind' labels."""
    labels = [when(rule.broken, f"{rule.column}:{rule.kind}") for rule in rules]
    return array_compact(array(*labels)).cast("array<string>")


def _build_field_rules(field: Field) -> Iterator[Rule]:
    value = col(field.name)
    if not field.nullable:
        yield Rule(field.name, "required", value.isNull())
    if field.max_length is not None:
        yield Rule(field.name, "length", length(value) > field.max_length)
    if field.bounds is not None:
        yield Rule(field.name, "range", ~value.between(*field.bounds))
    if field.allowed is not None:
        if isinstance(field.dtype, ArrayType):
            is_disallowed = exists(value, lambda element: ~element.isin(*field.allowed))
        else:
            is_disallowed = ~value.isin(*field.allowed)
        yield Rule(field.name, "member", is_disallowed)
