"""Tests for SimHash, the pigeonhole join and connected components, checked against brute force."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelmart.llm.common.tasks import create_local_dataframe
from reelmart.llm.dedup.components import find_local_components, with_component_ids
from reelmart.llm.dedup.pigeonhole import (
    BitPartition,
    allocate_radii,
    choose_radii,
    group_correlated_bits,
    find_hamming_links,
)
from reelmart.llm.dedup.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, label_connected_components, table


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = Counter(
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = [
        (xxh64_intdigest(shingle.encode(), 42), n) for shingle, n in shingles.items()
    ]
    votes = [sum(n for value, n in hashes if value >> bit & 1) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > shingles.total())


def within(fingerprints, max_distance):
    return (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )


@pytest.fixture(scope="module")
def expected():
    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is None, row[0]))
    fingerprints = np.array(
        [compute_reference_simhash(row[1]) for row in rows], np.uint64
    )
    labels = label_connected_components(within(fingerprints, 2))
    return [
        (row[0], f"{fp:016x}", rows[label][0])
        for row, fp, label in zip(rows, fingerprints, labels)
    ]


def test_edge_case_groups_match_brute_force(odd_docs, expected):
    assert Counter(
        collect_sorted_rows(find_near_duplicate_groups(odd_docs))
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_docs, expected):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {row[2] for row in expected}
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_hamming_links_preserve_connectivity_in_skewed_buckets(spark, distance):
    rng = np.random.default_rng(distance)
    # About a third share all but 14 bits; the rest come from chains that flip one bit per step.
    cluster = rng.integers(2**14, size=400) << 50
    flip_masks = np.bitwise_xor.accumulate(1 << rng.integers(64, size=(80, 30)), axis=1)
    chains = (rng.integers(-(2**63), 2**63, size=(80, 1)) ^ flip_masks).ravel()
    nodes = np.unique(np.concatenate([cluster, rng.choice(chains, 900)]))
    links_df = find_hamming_links(
        create_local_dataframe(spark, [nodes], "node long"), distance, block_rows=32
    )
    endpoints = np.searchsorted(
        nodes, np.array(collect_sorted_rows(links_df), np.int64).reshape(-1, 2)
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[*endpoints.T] = True
    expected_labels = label_connected_components(within(nodes, distance))
    assert (
        label_connected_components(adjacency | adjacency.T) == expected_labels
    ).all()


def test_allocated_radii_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(0).random((3, 50, 5)))
    options = [
        radii for radii in product(range(-1, 4), repeat=3) if sum(radii) == 3 - 3 + 1
    ]
    for row, radii in enumerate(allocate_radii(costs, max_distance=3)):
        optimal_radii = min(
            options, key=lambda o: sum(c[row, r + 1] for c, r in zip(costs, o))
        )
        assert tuple(radii) == optimal_radii


def test_fingerprint_skips_bit_partition_where_its_key_is_hot():
    empty = np.array([], np.int64)
    skewed = BitPartition(list(range(20)), np.array([5]), np.array([100_000]), 0.1)
    partitions = [
        skewed,
        *(
            BitPartition(list(range(a, b)), empty, empty, 0.1)
            for a, b in ((20, 41), (41, 64))
        ),
    ]
    assert choose_radii(partitions, np.array([5, 6]), 2).tolist() == [
        [-1, 1, 0],
        [0, 0, 0],
    ]


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, 3::6] = bits[:, [3]]
    groups = group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(bit for group in groups for bit in group) == list(range(64))
    assert set(range(3, 64, 6)) <= set(groups[0])


def test_local_components_match_brute_force():
    left, right = np.random.default_rng(1).integers(300, size=(2, 250))
    adjacency = np.zeros((300, 300), bool)
    adjacency[left, right] = adjacency[right, left] = True
    nodes, roots = find_local_components(left, right)
    labels = label_connected_components(adjacency)
    assert (labels[roots] == labels[nodes]).all() and len(set(roots)) == len(
        set(labels[nodes])
    )


def test_merges_components_across_tasks(spark):
    chain = [(n, n + 1) for n in range(299)]
    star = [(400, n) for n in range(300, 500)]
    links_df = table(spark, chain + star + chain[:9], "left long, right long")
    nodes_df = table(
        spark, [(n, 1000 - n) for n in range(501)], "node long, first_id long"
    )
    results = collect_sorted_rows(
        with_component_ids(nodes_df, links_df, links_per_task=60),
        "node",
        "component_id",
    )
    assert [component_id for _, component_id in results] == [701] * 300 + [
        501
    ] * 200 + [500]
