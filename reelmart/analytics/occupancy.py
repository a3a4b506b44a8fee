"""Daily inventory occupancy over a date range.

Each copy's rented days are stored as a bitmap split across a few integer columns. A bitwise OR
merges overlapping rentals, and a bitwise AND across a store's copies of a film gives its
out-of-stock days. Both are plain aggregations, which avoids sorting or exploding rentals by day.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    get,
    getbit,
    least,
    lit,
    sequence,
    zeroifnull,
)

from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.sources.shop import Shop

DAYS_PER_WEEK = 7
DAYS_PER_WORD = 8 * DAYS_PER_WEEK


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def words(self) -> dict[str, int]:
        """Mapping from each bitmap column name to the day offset of its least significant bit."""
        return {
            f"days_from_{start}": start for start in range(0, self.days, DAYS_PER_WORD)
        }


def compute_daily_stock(shop: Shop, period: DateRange) -> DataFrame:
    """Count rented and in-stock copies per store at the end of each day."""
    # A week has only 128 possible bit patterns, so pre-aggregate by pattern before exploding to days.
    word = get(array(*period.words), (col("start") / DAYS_PER_WORD).cast("int"))
    pattern = _shift_right(word, col("start") % DAYS_PER_WORD).bitwiseAND(
        2**DAYS_PER_WEEK - 1
    )
    weekly_pattern_counts = (
        _build_occupancy_bitmaps(shop, period)
        .withColumn("start", _explode_offsets(period.days, DAYS_PER_WEEK))
        .select("store_id", "start", pattern.alias("pattern"))
        .where(col("pattern") != 0)
        .groupBy("store_id", "start", "pattern")
        .count()
    )
    daily_rented_counts = (
        weekly_pattern_counts.withColumn("weekday", _explode_offsets(DAYS_PER_WEEK))
        .where(getbit("pattern", "weekday") == 1)
        .groupBy("store_id", (col("start") + col("weekday")).alias("offset"))
        .agg(F.sum("count").alias("out"))
    )
    inventory_counts = shop.inventory.groupBy("store_id").agg(
        count("*").alias("copies")
    )
    return (
        shop.stores.join(inventory_counts, "store_id", "left")
        .withColumn("offset", _explode_offsets(period.days))
        .join(daily_rented_counts, ["store_id", "offset"], "left")
        .select(
            "store_id",
            date_add(lit(period.first), "offset").alias("stock_date"),
            zeroifnull("out").alias("copies_out"),
            (zeroifnull("copies") - zeroifnull("out")).alias("copies_in_stock"),
        )
    )


def utilization(shop: Shop, period: DateRange) -> DataFrame:
    """Compute rented copy-days, out-of-stock days and utilization per film and store."""
    rented_days = sum(bit_count(word) for word in period.words)
    sold_out_days = sum(bit_count(bit_and(word)) for word in period.words)
    by_film_store = _build_occupancy_bitmaps(shop, period).groupBy(
        "film_id", "store_id"
    )
    return by_film_store.agg(
        count("*").alias("copies"),
        F.sum(rented_days).alias("copy_days_out"),
        sold_out_days.cast("long").alias("sold_out_days"),
    ).withColumn("utilization", col("copy_days_out") / (col("copies") * period.days))


def _build_occupancy_bitmaps(shop: Shop, period: DateRange) -> DataFrame:
    """Build a bitmap of rented days per copy, including the rental day but not the return day."""
    return_date = col("return_date")
    overlaps_period = (
        col("rental_date") < timestamp_ntz_literal(period.last + timedelta(days=1))
    ) & (return_date.isNull() | (return_date >= timestamp_ntz_literal(period.first)))
    intervals = shop.rentals.where(overlaps_period).select(
        "inventory_id",
        datediff("rental_date", lit(period.first)).alias("left"),
        least(datediff(return_date, lit(period.first)), lit(period.days)).alias("back"),
    )
    bitmaps = intervals.groupBy("inventory_id").agg(
        *(
            bit_or(
                _mask_days_before("back", start).bitwiseAND(
                    bitwise_not(_mask_days_before("left", start))
                )
            ).alias(word)
            for word, start in period.words.items()
        )
    )
    return shop.inventory.join(bitmaps, "inventory_id", "left").fillna(
        0, list(period.words)
    )


def _mask_days_before(offset_column: str, word_start: int) -> Column:
    """Return a bitmask of the days in a bitmap word that precede the offset in `offset_column`."""
    return expr(
        f"(1L << least(greatest(`{offset_column}` - {word_start}, 0), {DAYS_PER_WORD})) - 1"
    )


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)


def _explode_offsets(stop: int, step: int = 1) -> Column:
    return explode(sequence(lit(0), lit(stop - 1), lit(step)))
