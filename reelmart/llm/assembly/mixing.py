"""Interleave sources so that their target weights hold throughout the mixture.

Each source's documents are shuffled and concatenated into a stream, which is split into fixed-size
blocks. A document belongs to the block in which it starts. The mixture is a sequence of slots, each
assigned one block by proportionate-fair (Pfair) scheduling.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from reelmart.llm.assembly.pfair import timetable, to_integer_shares
from reelmart.llm.common.tasks import create_local_dataframe
from reelmart.sources.scratch import materialize

MIN_BUCKETS = 512

Source = str | None

_SOURCES_SCHEMA = "stream binary, total long, quota long, share string, weight double"


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a training mixture.

    If `weights` is set, unlisted sources are excluded and the mixture ends once any source has been
    used `max_epochs` times. Otherwise, weights are proportional to size ** `size_exponent` and the
    mixture targets the corpus size, with each source capped at `max_epochs` times its own size.
    Each source is weighted individually, regardless of the number of sources.
    """

    weights: Mapping[Source, float] | None = None
    size_exponent: float = 0.5
    max_epochs: int = 1
    block_size: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or self.block_size < 1:
            raise ValueError("max_epochs and block_size must be positive")
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("weights must be finite and not negative")


def schedule_mixture(
    docs: DataFrame, recipe: MixtureConfig = MixtureConfig(), size: Column | None = None
) -> DataFrame:
    """Return one row each time a document is sampled. Mixture order is `slot`, then `offset`.

    Returns `doc_id`, `source`, its target `weight`, the document's `size`, the `epoch`, its
    `offset` and `block` in the source's stream, and the block's `release`, `deadline` and `slot`.
    After any number of slots, each source deviates from its target share by less than one block.

    Weights apply to `size`, which defaults to the byte length of `text`. It is clamped to at least
    1, so null and empty texts are also sampled. A null `source` is treated as a separate source.
    Weights of sources with no documents are redistributed among the rest. Duplicate rows and null
    IDs are treated as ordinary documents, and empty input returns no rows. The order depends only
    on the IDs and the seed.
    """
    return _sample_documents(docs, col("doc_id"), recipe, size).withColumnRenamed(
        "carried", "doc_id"
    )


def mix_documents(
    docs: DataFrame, recipe: MixtureConfig = MixtureConfig(), size: Column | None = None
) -> DataFrame:
    """Return the rows sampled by `schedule_mixture`, with all input columns, in mixture order."""
    return (
        _sample_documents(docs, struct("*"), recipe, size)
        .orderBy("slot", "offset")
        .select("carried.*")
    )


def _sample_documents(
    docs: DataFrame, payload: Column, recipe: MixtureConfig, size: Column | None
) -> DataFrame:
    source = col("source").cast("string")
    if recipe.weights is not None:
        included_sources = [
            name for name, weight in recipe.weights.items() if weight > 0
        ]
        docs = docs.where(
            when(source.isNull(), None in included_sources).otherwise(
                source.isin(included_sources)
            )
        )
    size = greatest(octet_length("text") if size is None else size, lit(1)).cast("long")
    shuffle_key = shiftrightunsigned(xxhash64("doc_id", lit(recipe.seed)), 1)
    df = docs.select(
        source, size.alias("size"), shuffle_key.alias("lot"), payload.alias("carried")
    )
    df = df.withColumn("lane", _assign_bucket(df))
    buckets = df.groupBy("lane").agg(F.sum("size").alias("size"))
    buckets = materialize(
        buckets.withColumn("before", _cumulative_size_before("lane.source", "lane")),
        "lanes",
    )
    totals = buckets.groupBy("lane.source").agg(F.sum("size").alias("total"))
    compute_quotas = (
        _compute_quotas_by_size if recipe.weights is None else _compute_quotas_by_weight
    )
    sources, period, num_slots = compute_quotas(
        totals.withColumn("stream", _encode_stream_key("source")), recipe
    )

    # Join source metadata through the buckets so that a large source is not joined in one task.
    buckets = (
        buckets.drop("size")
        .withColumn("stream", _encode_stream_key("lane.source"))
        .join(sources, "stream")
    )
    offset = col("epoch") * col("total") + col("before") + col("within")
    schedule_columns = "release", "deadline", "slot"
    return (
        df.withColumn("within", _cumulative_size_before("lane", "lot", "size"))
        .join(buckets, "lane")
        .withColumn("epoch", explode(sequence(lit(0), lit(recipe.max_epochs - 1))))
        .withColumn("offset", offset)
        .withColumn("block", expr(f"offset div {recipe.block_size}"))
        .where(col("block") < col("quota"))
        .join(
            timetable(sources, period).where(col("slot") < num_slots),
            ["stream", "block"],
        )
        .select(
            "carried",
            "source",
            "weight",
            "size",
            "epoch",
            "offset",
            "block",
            *schedule_columns,
        )
    )


def _assign_bucket(df: DataFrame) -> Column:
    """Bucket each source by shuffle key (`lot`) range to spread large sources across all tasks."""
    num_buckets = max(
        MIN_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return struct("source", expr(f"lot div {2**63 // num_buckets}").alias("number"))


def _encode_stream_key(source_column: str) -> Column:
    """Encode the source as a non-null binary key that preserves sort order."""
    return coalesce(concat(lit("+"), source_column), lit("")).cast("binary")


def _compute_quotas_by_size(
    totals: DataFrame, recipe: MixtureConfig
) -> tuple[DataFrame, int, int]:
    """Return each source's block `quota`, the period and the slot count, based on source sizes.

    Every block within a quota is assigned a slot.
    """
    total = col("total")
    weight = F.pow(total, float(recipe.size_exponent))
    max_weight, corpus_size = totals.agg(F.max(weight), F.sum(total)).first()
    weight = weight / lit(max_weight)
    # Sum as decimals because a sum of doubles would depend on the partitioning.
    weight_sum = totals.agg(
        F.sum(weight.cast("decimal(38, 25)")).cast("double")
    ).first()[0]
    target_blocks = greatest(
        ceil(weight * lit(corpus_size) / lit(weight_sum) / recipe.block_size), lit(1)
    )
    max_blocks = expr(f"(total * {recipe.max_epochs} - 1) div {recipe.block_size} + 1")
    quotas = totals.select(
        "stream", "total", least(target_blocks, max_blocks).alias("quota")
    )
    quotas = materialize(quotas, "quotas")
    quota = col("quota")
    num_slots = quotas.agg(F.sum(quota)).first()[0] or 0
    return (
        quotas.withColumns({"share": quota, "weight": quota / num_slots}),
        num_slots,
        num_slots,
    )


def _compute_quotas_by_weight(
    totals: DataFrame, recipe: MixtureConfig
) -> tuple[DataFrame, int, int]:
    """Return each source's block `quota`, the period and the slot count, based on `recipe.weights`.

    A quota counts the blocks released before the schedule ends.
    """
    source_rows = totals.collect()
    shares = to_integer_shares([recipe.weights[row.source] for row in source_rows])
    period = sum(shares)
    max_blocks = (
        -(-row.total * recipe.max_epochs // recipe.block_size) for row in source_rows
    )
    end_slots = (
        blocks * period // share
        for blocks, share in zip(max_blocks, shares, strict=True)
    )
    num_slots = min(end_slots, default=0)
    columns = [
        [row.stream for row in source_rows],
        [row.total for row in source_rows],
        [-(-num_slots * share // period) for share in shares],
        [str(share) for share in shares],
        [share / period for share in shares],
    ]
    return (
        create_local_dataframe(totals.sparkSession, columns, _SOURCES_SCHEMA),
        period,
        num_slots,
    )


def _cumulative_size_before(partition_by: str, *order_by: str) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")
