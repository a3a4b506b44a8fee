"""Exact decimal totals and averages. Monetary values are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, zeroifnull
from pyspark.sql.types import DecimalType

from reelmart.model.tables import TOTAL

MEAN_MONEY_TYPE = DecimalType(16, 6)
MEAN_DAYS_TYPE = DecimalType(14, 4)


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to the `TOTAL` type, replacing null with 0."""
    return zeroifnull(amount).cast(TOTAL)


def exact_mean(total: Column, count: Column, dtype: DecimalType) -> Column:
    """Return `total / count` rounded half away from zero to `dtype`, or null if `count` is 0.

    The built-in `avg` returns a double for integer input, and a value already rounded to six
    places for decimal input.
    """
    return try_divide(total.cast(TOTAL), count).cast(dtype)
