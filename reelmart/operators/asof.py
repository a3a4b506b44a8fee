"""An as-of join, which Spark's DataFrame API does not provide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_first, struct

from reelmart.operators.running import earlier_max, earlier_min, with_running_aggregates


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time with the same `by` keys.

    Ties on time are broken by the remaining right columns. With `forward`, match the earliest
    right row at or after the time instead. Unmatched rows get null right columns. Apart from `by`,
    the two sides must not share column names.

    Both sides are unioned and scanned once in time order, so no candidate pairs are generated.
    """
    right_cols = [right_time, *(c for c in right.columns if c not in (*by, right_time))]
    candidates = right.dropna(subset=[*by, right_time]).select(
        *by, col(right_time).alias(left_time), struct(*right_cols).alias("_offer")
    )
    combined = left.unionByName(candidates, allowMissingColumns=True)
    is_left = col("_offer").isNull()
    time_order = desc_nulls_first(left_time) if forward else asc_nulls_first(left_time)
    nearest_match = (earlier_min if forward else earlier_max)(col("_offer"))
    matched = with_running_aggregates(
        combined, by, [time_order, is_left], _match=nearest_match
    )
    return matched.where(is_left).select(*left.columns, "_match.*")
