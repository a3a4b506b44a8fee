"""Forecast daily rentals for each store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    lit,
    posexplode,
    zeroifnull,
)

from reelmart.routines.loans import copy_rentals
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop

# Use whole weeks so that every window contains each weekday equally often.
LEVEL_DAYS = 4 * 7
SHARE_DAYS = 26 * 7
YEAR_DAYS = 52 * 7

# Pseudo-count added to both sides of the seasonal ratio to shrink it towards 1 when data is sparse.
SEASON_PRIOR = 50


def forecast_demand(shop: Shop, start_date: date, horizon_days: int) -> DataFrame:
    """Return each store's forecast and actual daily rentals for `horizon_days` from `start_date`.

    Store-level daily counts are too noisy to model, so the recent level, seasonal change over the
    same weeks last year, and weekday profile are estimated chain-wide. The forecast is then
    allocated to stores by their share of the chain's rentals.
    """
    if not 0 < horizon_days <= YEAR_DAYS:
        raise ValueError(f"a forecast covers 1 to {YEAR_DAYS} days")
    offset = col("offset")
    demand = materialize(
        copy_rentals(shop)
        .withColumn("offset", datediff("rental_date", lit(start_date)))
        .where(offset.between(-YEAR_DAYS - LEVEL_DAYS, horizon_days - 1))
        .groupBy("store_id", "offset")
        .agg(count("*").alias("rentals")),
        "demand",
    )
    recent_demand = demand.where(offset.between(-SHARE_DAYS, -1))
    store_totals = recent_demand.groupBy("store_id").agg(F.sum("rentals").alias("size"))
    daily_rates = posexplode(
        lit(_estimate_chain_seasonality(demand, horizon_days))
    ).alias("offset", "rate")
    return (
        shop.stores.join(store_totals, "store_id", "left")
        .select("store_id", "size", daily_rates)
        .join(demand, ["store_id", "offset"], "left")
        .select(
            "store_id",
            date_add(lit(start_date), offset).alias("forecast_date"),
            zeroifnull("rentals").alias("actual_rentals"),
            (zeroifnull("size") * col("rate")).alias("forecast_rentals"),
        )
    )


def _estimate_chain_seasonality(demand: DataFrame, horizon_days: int) -> list[float]:
    """Estimate each forecast day's rentals as a fraction of the trailing `SHARE_DAYS` total."""
    # Collect only one total per day for the last thirteen months to the driver.
    daily_totals = dict(
        demand.where(col("offset") < 0).groupBy("offset").sum("rentals").collect()
    )

    def sum_rentals(start: int, length: int, step: int = 1) -> int:
        return sum(
            daily_totals.get(offset, 0) for offset in range(start, start + length, step)
        )

    level = sum_rentals(-LEVEL_DAYS, LEVEL_DAYS) / LEVEL_DAYS
    seasonal_ratio = 1.0
    if sum_rentals(-YEAR_DAYS - LEVEL_DAYS, 7):
        last_year_horizon = (
            sum_rentals(-YEAR_DAYS, horizon_days) * LEVEL_DAYS / horizon_days
        )
        last_year_baseline = sum_rentals(-YEAR_DAYS - LEVEL_DAYS, LEVEL_DAYS)
        seasonal_ratio = (last_year_horizon + SEASON_PRIOR) / (
            last_year_baseline + SEASON_PRIOR
        )
    weekday_totals = [
        sum_rentals(weekday - YEAR_DAYS, YEAR_DAYS, step=7) + 1 for weekday in range(7)
    ]
    scale = (
        level
        * seasonal_ratio
        * 7
        / sum(weekday_totals)
        / max(sum_rentals(-SHARE_DAYS, SHARE_DAYS), 1)
    )
    return [scale * weekday_totals[offset % 7] for offset in range(horizon_days)]
