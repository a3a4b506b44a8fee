"""Decode 2D points from well-known binary (WKB)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    greatest,
    least,
    length,
    lit,
    shiftright,
    substring,
    when,
)

# A WKB point is a byte-order flag, a four-byte geometry type (1), and two IEEE 754 doubles.
POINT_BYTES = 21
BIG_ENDIAN_POINT = b"\0\0\0\0\1"
LITTLE_ENDIAN_POINT = b"\1\1\0\0\0"

_NON_FINITE_EXPONENT = 0x7FF


def wkb_coordinate(wkb: Column, axis: int) -> Column:
    """Extract x (axis 0) or y (axis 1). Non-point values and non-finite coordinates yield null."""
    header = substring(wkb, 1, 5)
    start = 6 + 8 * axis
    reversed_bytes = concat(*(substring(wkb, start + i, 1) for i in reversed(range(8))))
    big_endian = when(header == lit(BIG_ENDIAN_POINT), substring(wkb, start, 8)).when(
        header == lit(LITTLE_ENDIAN_POINT), reversed_bytes
    )
    return _hex_to_double(F.hex(when(length(wkb) == POINT_BYTES, big_endian)))


def _hex_to_double(hex_digits: Column) -> Column:
    """Decode 16 hex digits as an IEEE 754 double, or null if non-finite. Every step is exact."""
    high_bits, fraction = (
        conv(substring(hex_digits, *span), 16, 10).cast("long")
        for span in ((1, 3), (4, 13))
    )
    sign = 1 - 2 * shiftright(high_bits, 11)
    exponent = high_bits.bitwiseAND(_NON_FINITE_EXPONENT)
    significand = fraction + least(exponent, lit(1)) * 2**52
    value = sign * significand * F.pow(2.0, greatest(exponent, lit(1)) - 1075)
    return when(exponent != _NON_FINITE_EXPONENT, value)
