"""Market basket analysis: exact co-occurrence counts for frequent item pairs.

Items below the minimum support are pruned first. Each basket's pairs are then enumerated in
blocks of bounded size, and each task pre-aggregates its counts before the shuffle.

An oversized basket, one with more pairs than the input has rows, is not fully enumerated. Any
frequent pair in it either also occurs in a regular basket or consists of items shared by several
oversized baskets. Only those shared items are paired, and bitmasks give the number of oversized
baskets containing each pair. This never generates more pairs than full enumeration would.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    zeroifnull,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.rowsets import top_k
from reelmart.sources.scratch import materialize

BLOCK_ITEMS = 256

# One bit per oversized basket. Any beyond this limit are enumerated like regular baskets.
MASK_BITS = 64


def frequent_pairs(
    basket_items: DataFrame, min_support: int = 2, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs `item_a < item_b` that co-occur in at least `min_support` baskets.

    `basket_items` has the columns `basket` and `item`; items are deduplicated per basket. The
    result has the pair count `together`, the item counts `baskets_a` and `baskets_b`, and `lift`.
    """
    if min_support < 2:
        raise ValueError("a recurring pair shares at least two baskets")
    basket_items = materialize(
        basket_items.select("basket", "item").distinct(), "baskets"
    )
    num_rows, num_baskets = basket_items.agg(
        count("*"), count_distinct("basket")
    ).first()
    support = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent = lookup_join(
        basket_items, support.where(col("baskets") >= min_support), ["item"]
    )
    frequent = materialize(frequent, "baskets")

    oversized = top_k(
        _basket_sizes(frequent).where(col("size") ** 2 > 2 * num_rows),
        MASK_BITS,
        desc("size"),
    )
    bits = materialize(
        oversized.selectExpr("basket", "shiftleft(1L, position - 1) AS bit"), "giants"
    )
    flagged = frequent.join(broadcast(bits), "basket", "left")
    item_stats = flagged.groupBy("item", "baskets").agg(
        zeroifnull(bit_or("bit")).alias("giants")
    )
    item_stats = materialize(item_stats, "items")
    is_oversized = col("bit").isNotNull()
    shared_items = item_stats.where(bit_count("giants") >= min_support)
    oversized_candidates = flagged.where(is_oversized).join(
        shared_items, "item", "left_semi"
    )
    candidates = flagged.where(~is_oversized).unionByName(oversized_candidates)
    weighted = candidates.select(
        "basket", "item", (~is_oversized).cast("int").alias("weight")
    )

    pairs = _weighted_pair_counts(weighted, block_items)
    for side in "ab":
        side_stats = item_stats.toDF(
            *(f"{column}_{side}" for column in item_stats.columns)
        )
        pairs = lookup_join(pairs, side_stats, [f"item_{side}"])
    pair_support = col("listings") + bit_count(
        col("giants_a").bitwiseAND(col("giants_b"))
    )
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    lift = pair_support.cast("double") * num_baskets / support_product
    return pairs.where(pair_support >= min_support).select(
        "item_a",
        "item_b",
        pair_support.alias("together"),
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def _basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def _weighted_pair_counts(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Sum the basket `weight` per item pair, distributing each basket's blocks across all tasks."""
    with_size = lookup_join(
        basket_items, _basket_sizes(basket_items).where(col("size") > 1), ["basket"]
    )
    block_id = pmod(F.hash("item"), ceil(col("size") / block_items)).alias("block")
    blocks = with_size.groupBy("basket", "weight", block_id).agg(
        collect_list("item").alias("items")
    )
    blocks = materialize(blocks, "blocks")
    replicated = blocks.where(col("block") > 0).selectExpr(
        "basket", "explode(sequence(0, block - 1)) AS block", "items AS others"
    )
    block_pairs = blocks.unionByName(
        lookup_join(replicated, blocks, ["basket", "block"]), allowMissingColumns=True
    )

    # Block pairs are small but explode into many item pairs, so Spark must not coalesce these
    # partitions by size.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    other_items = coalesce("others", F.slice("items", 1, col("place")))
    pair_cols = least("item", "other").alias("item_a"), greatest("item", "other").alias(
        "item_b"
    )
    return (
        block_pairs.select("weight", "items", "others")
        .repartition(num_partitions)
        .select("*", posexplode("items").alias("place", "item"))
        .select("weight", "item", explode(other_items).alias("other"))
        .groupBy(*pair_cols)
        .agg(F.sum("weight").alias("listings"))
    )
