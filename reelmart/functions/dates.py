"""Date keys and time-zone-independent timestamp arithmetic.

Shop timestamps are `timestamp_ntz`. Several built-ins (`date_trunc`, `date_format`,
`timestampdiff`) first convert them to the session time zone, which shifts timestamps that fall in
a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    format_string,
    hour,
    lit,
    make_date,
    make_dt_interval,
    make_timestamp_ntz,
    month,
    struct,
    to_csv,
    year,
)

from reelmart.model.tables import TIMESTAMP_NTZ


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is treated as midnight on that day."""
    return lit(value.isoformat()).cast(TIMESTAMP_NTZ)


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal for comparison with a timestamp difference."""
    seconds = lit(duration.seconds + duration.microseconds / 1e6)
    return make_dt_interval(days=lit(duration.days), secs=seconds)


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return month_key(timestamp) * 100 + dayofmonth(timestamp)


def month_key(timestamp: Column | str) -> Column:
    """Return the month as a yyyymm integer key."""
    return year(timestamp) * 100 + month(timestamp)


def date_key_to_date(column: str) -> Column:
    """Convert a yyyymmdd key to a date."""
    key = col(column)
    return make_date(
        (key / 10000).cast("int"), date_key_to_month_key(column) % 100, key % 100
    )


def date_key_to_month_key(column: str) -> Column:
    """Convert a yyyymmdd key to a yyyymm key."""
    return (col(column) / 100).cast("int")


def month_key_to_index(column: str) -> Column:
    """Convert a yyyymm key to an index in which consecutive months differ by one."""
    return (col(column) / 100).cast("int") * 12 + col(column) % 100 - 1


def format_month_key(column: str) -> Column:
    """Format a yyyymm key as a string such as '2024-03'."""
    return format_string(
        "%04d-%02d", (col(column) / 100).cast("int"), col(column) % 100
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    date_parts = year(timestamp), month(timestamp), dayofmonth(timestamp)
    return make_timestamp_ntz(*date_parts, hour(timestamp), lit(0), lit(0))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp with microsecond precision, such as '2024-03-09 18:05:00.000000'."""
    return to_csv(
        struct(timestamp), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )


def days_rented() -> Column:
    """Count the calendar days between checkout and return. Open rentals yield null."""
    return datediff("return_date", "rental_date")
