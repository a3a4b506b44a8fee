"""String expressions for collation, name formatting, category lists and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    collate,
    concat,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    substring,
    transform,
    upper,
    when,
)

# A word is a maximal sequence of Unicode letters and numbers.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# The Unicode root collation at primary strength, which ignores case and accents.
CASE_INSENSITIVE_COLLATION = "UNICODE_CI_AI"


def apply_collation(text: Column, case_insensitive: bool = True) -> Column:
    """Apply the source database's collation if `case_insensitive`, else keep code-point order."""
    return collate(text, CASE_INSENSITIVE_COLLATION) if case_insensitive else text


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Join the first and last name with a space. Return null if either is null."""
    return concat(first, lit(" "), last)


def capitalize_name(name: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest: 'ULA MIR' becomes 'Ula mir'."""
    return concat(upper(substring(name, 1, 1)), lower(substr(name, lit(2))))


def join_sorted(items: Column) -> Column:
    """Sort a string array by code point and join it with ', '. Return null if it is empty."""
    return when(size(items) > 0, array_join(sort_array(items), ", "))


def category_entry_names() -> Column:
    """Return the non-null names in a film's `categories`, including duplicates."""
    return array_compact("categories.name")


def distinct_category_names() -> Column:
    """Return the distinct names in a film's `categories`."""
    return array_distinct(category_entry_names())


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order. Null yields an empty array."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)
    return transform(tokens, lambda token: lower(token))
