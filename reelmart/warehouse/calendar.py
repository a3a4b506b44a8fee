"""The daily calendar dimension."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    get,
    greatest,
    least,
    lit,
    month,
    quarter,
    trunc,
    unix_date,
    year,
)

from reelmart.functions.dates import date_key
from reelmart.model.star import DIM_DATE
from reelmart.model.tables import TIMESTAMP_NTZ
from reelmart.operators.rowsets import missing_rows
from reelmart.sources.releases import Draft
from reelmart.sources.shop import Shop

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAYS_PER_TASK = 100_000


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`, in days since 1970-01-01.

    The calendar has no gaps, so facts can be matched to it with a scan filter instead of a join.
    """

    first: int = 0
    last: int = -1

    def holds_key(self, date_key_col: str) -> Column:
        return col(date_key_col).between(
            *(date_key(_from_epoch_day(lit(day))) for day in self)
        )

    def holds_time(self, timestamp_col: str) -> Column:
        return _in_date_range(timestamp_col, *map(lit, self))


def get_trading_date_range(shop: Shop) -> DateRange:
    """Return the range from the first rental to the last return (last payment if no returns).

    Facts outside this range are still loaded, but are excluded from reports that need a date.
    """
    first, last = shop.rentals.agg(
        _to_epoch_day(F.min("rental_date")), _to_epoch_day(F.max("return_date"))
    ).first()
    if last is None:
        last = shop.payments.agg(_to_epoch_day(F.max("payment_date"))).first()[0]
    return _span(first, last)


def in_trading_date_range(shop: Shop, timestamp_col: str) -> Column:
    """Return a predicate for `get_trading_date_range`, with bounds evaluated on each query run."""
    first_rental, last_return, last_payment = (
        df.agg(_to_epoch_day(bound)).scalar()
        for df, bound in (
            (shop.rentals, F.min("rental_date")),
            (shop.rentals, F.max("return_date")),
            (shop.payments, F.max("payment_date")),
        )
    )
    return _in_date_range(
        timestamp_col, first_rental, coalesce(last_return, last_payment)
    )


def get_full_date_range(shop: Shop) -> DateRange:
    """Return the date range covering all rentals, returns and payments."""
    rental_dates = shop.rentals.select(
        least("rental_date", "return_date").alias("first"),
        greatest("rental_date", "return_date").alias("last"),
    )
    payment_dates = shop.payments.selectExpr(
        "payment_date AS first", "payment_date AS last"
    )
    return _span(
        *rental_dates.unionByName(payment_dates)
        .agg(_to_epoch_day(F.min("first")), _to_epoch_day(F.max("last")))
        .first()
    )


def get_calendar_date_range(calendar: DataFrame) -> DateRange:
    return _span(
        *calendar.agg(
            _to_epoch_day(F.min("full_date")), _to_epoch_day(F.max("full_date"))
        ).first()
    )


def trading_calendar(shop: Shop) -> DataFrame:
    return build_date_dimension(shop.spark, get_trading_date_range(shop))


def full_calendar(shop: Shop) -> DataFrame:
    return build_date_dimension(shop.spark, get_full_date_range(shop))


def extend_calendar(draft: Draft, dates: DataFrame) -> None:
    """Append the `dates` that are missing from the stored date dimension."""
    draft.append(DIM_DATE.name, missing_rows(draft[DIM_DATE.name], dates, ["date_id"]))


def build_date_dimension(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build the date dimension with one row per day in `date_range`."""
    num_partitions = abs(date_range.last - date_range.first) // DAYS_PER_TASK + 1
    epoch_days = spark.range(
        date_range.first, date_range.last + 1, numPartitions=num_partitions
    )
    dates = epoch_days.select(_from_epoch_day(col("id")).alias("full_date"))
    weekday = F.weekday("full_date")
    return dates.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        dayofmonth("full_date").alias("date_day"),
        month("full_date").alias("date_month"),
        quarter("full_date").alias("date_quarter"),
        year("full_date").alias("date_year"),
        get(lit(list(DAY_NAMES)), weekday).alias("day_name"),
        date_format(trunc("full_date", "month"), "MMMM").alias("month_name"),
        (weekday >= DAY_NAMES.index("Saturday")).alias("is_weekend"),
    )


def _span(first: int | None, last: int | None) -> DateRange:
    return (
        DateRange()
        if first is None or last is None or last < first
        else DateRange(first, last)
    )


def _to_epoch_day(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))


def _from_epoch_day(epoch_day: Column) -> Column:
    return date_from_unix_date(epoch_day.cast("int"))


def _in_date_range(timestamp_col: str, first: Column, last: Column) -> Column:
    start, end = (_from_epoch_day(day).cast(TIMESTAMP_NTZ) for day in (first, last + 1))
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)
