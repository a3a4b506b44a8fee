"""Tests for proportionate-fair (Pfair) block scheduling and the resulting data mixtures."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelmart.llm.assembly.mixing import MixtureConfig, mix_documents, schedule_mixture
from reelmart.llm.assembly.pfair import (
    Block,
    schedule_earliest_deadline_first,
    timetable,
    to_integer_shares,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, table


def make_one_byte_documents(spark, source_sizes):
    sources = Counter(source_sizes).elements()
    return table(
        spark,
        [(n, "x", None, source) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def schedule_single_pass(shares):
    period = sum(shares)
    blocks = [
        Block.of(bytes([source]), block_index, share, period)
        for source, share in enumerate(shares)
        for block_index in range(share)
    ]
    arrivals = sorted((block.release, block) for block in blocks)
    return list(schedule_earliest_deadline_first(arrivals, range(period)))


@given(st.lists(st.integers(1, 60), min_size=1, max_size=8))
def test_every_prefix_is_within_one_block_of_target_weights(shares):
    period = sum(shares)
    block_counts = np.zeros(len(shares), int)
    for slot, (assigned_slot, entry) in enumerate(schedule_single_pass(shares)):
        assert entry.release <= assigned_slot == slot < entry.deadline
        assert entry.block == block_counts[entry.stream[0]]
        block_counts[entry.stream[0]] += 1
        assert (
            np.abs(block_counts * period - (slot + 1) * np.array(shares)).max() < period
        )
    assert block_counts.tolist() == shares


@pytest.mark.parametrize(
    "shares",
    [
        [997, 601, 89, 13, 2, 1],
        [1] * 60 + [700, 7],
        [3000 // n**2 for n in range(1, 50)],
    ],
)
def test_distributed_schedule_matches_single_pass(spark, shares):
    rows = [(bytes([source]), share, share) for source, share in enumerate(shares)]
    schedule_df = timetable(
        table(spark, rows, "stream binary, share long, quota long"), sum(shares)
    )
    assert [
        (row.slot, row[1:]) for row in schedule_df.orderBy("slot").collect()
    ] == schedule_single_pass(shares)


def test_integer_shares_are_exact_and_nonzero():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([1, 1e-9]) == [10**9, 1]


def test_large_mixture_fills_every_source_quota(spark):
    sizes = {"large": 140_001, None: 27} | {f"site {n}": 1 + n % 2 for n in range(4000)}
    config = MixtureConfig(size_exponent=1, block_size=1)
    n_slots = sum(sizes.values())
    scheduled = schedule_mixture(
        make_one_byte_documents(spark, sizes), config
    ).collect()
    assert len(scheduled) == n_slots
    assert Counter(row.source for row in scheduled) == sizes
    assert sorted(row.slot for row in scheduled) == list(range(n_slots))
    for row in scheduled:
        quota = sizes[row.source]
        assert row.weight == quota / n_slots
        assert row.block * n_slots // quota == row.release <= row.slot
        assert row.slot < row.deadline == -(-(row.block + 1) * n_slots // quota)


def test_explicit_weights_support_shares_exceeding_64_bits(spark):
    docs = make_one_byte_documents(spark, {"web": 40, "books": 40, "rare": 5})
    config = MixtureConfig({"web": 2 / 3, "books": 1 / 3, "rare": 1e-30}, block_size=1)
    scheduled = schedule_mixture(docs, config).collect()
    assert sorted(row.slot for row in scheduled) == list(range(60))
    assert Counter(row.source for row in scheduled) == {"web": 40, "books": 20}


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    docs = make_one_byte_documents(
        spark, {"web": 900, "books": 33, None: 200, "spam": 9, "other": 9}
    )
    weights = {"web": 0.5, "books": 0.3, None: 0.2}
    config = MixtureConfig(
        {**weights, "spam": 0, "absent": 1}, max_epochs=2, block_size=3
    )
    scheduled = schedule_mixture(docs, config).orderBy("slot", "offset").collect()
    assert Counter(row.source for row in scheduled)["books"] == 66
    assert [row.slot for row in scheduled] == [n // 3 for n in range(3 * 73)]
    assert len({(row.doc_id, row.epoch) for row in scheduled}) == len(scheduled)
    block_counts = Counter()
    for row in scheduled[::3]:
        block_counts[row.source] += 1
        assert (
            row.release <= row.slot < row.deadline and row.weight == weights[row.source]
        )
        assert all(
            abs(block_counts[name] - w * (row.slot + 1)) < 1
            for name, w in weights.items()
        )


def test_default_weights_downsample_only_large_sources(spark):
    docs = make_one_byte_documents(spark, {"large": 900, "medium": 100, "tiny": 1})
    scheduled = schedule_mixture(
        docs, MixtureConfig(block_size=5), size=lit(5)
    ).collect()
    assert Counter(row.source for row in scheduled) == {
        "large": 733,
        "medium": 100,
        "tiny": 1,
    }


def test_long_tail_sources_are_weighted_individually(spark):
    sizes = {"large": 20, None: 10} | {f"site {n}": 1 for n in range(10)}
    config = MixtureConfig(size_exponent=1, block_size=1)
    scheduled = schedule_mixture(
        make_one_byte_documents(spark, sizes), config
    ).collect()
    assert Counter(row.source for row in scheduled) == sizes
    assert sorted(row.slot for row in scheduled) == list(range(40))
    assert all(row.weight == sizes[row.source] / 40 for row in scheduled)


def test_many_equal_size_sources_are_not_downsampled(spark):
    sizes = {f"site {n}": 3 for n in range(20_000)}
    config = MixtureConfig(size_exponent=0.5, block_size=1)
    scheduled = schedule_mixture(
        make_one_byte_documents(spark, sizes), config
    ).collect()
    assert len(scheduled) == 60_000
    assert Counter(row.source for row in scheduled) == sizes
    assert sorted(row.slot for row in scheduled) == list(range(60_000))
    for row in scheduled:
        assert row.weight == 1 / 20_000
        assert (
            row.block * 20_000
            == row.release
            <= row.slot
            < row.deadline
            == row.release + 20_000
        )


def test_edge_case_mixture_is_contiguous_and_independent_of_partitioning(
    odd_docs, configure
):
    config = MixtureConfig(size_exponent=1, block_size=2000)
    schedule_df = schedule_mixture(odd_docs, config)
    scheduled = schedule_df.orderBy("slot", "offset").collect()
    for source in (None, "a", "b", ""):
        sizes, offsets = zip(
            *((row.size, row.offset) for row in scheduled if row.source == source)
        )
        assert offsets == tuple(accumulate(sizes, initial=0))[:-1]
    configure({"spark.sql.shuffle.partitions": "3"})
    mixed_df = mix_documents(odd_docs.repartition(5), config)
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in scheduled
    ]
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(odd_docs)


def test_empty_input_returns_empty_mixture(no_docs):
    assert mix_documents(no_docs).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixtureConfig({"web": -1})
