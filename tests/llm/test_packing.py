"""Tests for the least-squares packing planner and lossless round trips of packed sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.assembly.nnls import solve_nnls
from reelmart.llm.assembly.packing import assemble_sequences, pack_documents
from reelmart.llm.assembly.packing_plan import generate_exact_combinations, plan_packing
from reelmart.llm.tables import write_order_key
from reelmart.llm.tokens.encoder import ID
from reelmart.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    columns = np.array(list(generate_exact_combinations(40, 3, 40)))
    target = np.random.default_rng(seed).integers(1000, size=41).astype(float)
    solution = solve_nnls(columns, target, 1e-7)
    matrix = np.array([np.bincount(column, minlength=41) for column in columns]).T[1:]
    gradient = matrix.T @ (target[1:] - matrix @ solution)
    assert solution.min() >= 0 and np.count_nonzero(solution) <= 40
    assert gradient.max() < 1e-6 and np.abs(gradient[solution > 0]).max() < 1e-6


def test_least_squares_finds_exact_packing_where_greedy_fails():
    histogram = np.bincount([10, 6, 4, 9, 8, 3], minlength=21) * 10**9
    plan = plan_packing(histogram, depth=3, max_padding=20)
    assert max(p.position // 20 + p.count for p in plan) == 2 * 10**9


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), min_size=1, max_size=24),
    st.integers(0, 5),
    st.integers(1, 4),
)
def test_plan_places_each_piece_once_within_padding_limit(counts, max_padding, depth):
    window = len(counts)
    plan = plan_packing(np.array([0, *counts]), depth, max_padding)
    pieces = [(p, step) for p in plan for step in range(p.count)]
    ranks = sorted((p.length, p.first_rank + step) for p, step in pieces)
    assert ranks == [
        (n, rank) for n, count in enumerate(counts, 1) for rank in range(count)
    ]
    end = 0
    for start, length in sorted(
        (p.position + step * p.stride, p.length) for p, step in pieces
    ):
        assert start == end or (start % window == 0 and 0 < start - end <= max_padding)
        end = start + length


@pytest.mark.parametrize("ordered", [False, True])
def test_packing_round_trips_documents_and_fills_sequences(
    odd_docs, encoder, library_ids, ordered
):
    order = write_order_key(odd_docs) if ordered else None
    packed_df = pack_documents(
        odd_docs, encoder, window=100, max_padding_share=0.03, order=order
    )
    expected_ids = {
        doc_id: library_ids(text) for doc_id, text, *_ in make_edge_case_rows()
    }
    coverage, sequences = Counter(), defaultdict(list)
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        ids, end = np.frombuffer(piece.ids, ID).tolist(), piece.start + piece.length
        assert ids == expected_ids[piece.doc_id][piece.start : end]
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += ids
        coverage.update(
            (piece.doc_id, position) for position in range(piece.start, end)
        )
    assert coverage == Counter(
        (i, n) for i, *_ in make_edge_case_rows() for n in range(len(expected_ids[i]))
    )
    assert list(sequences) == list(range(len(sequences)))
    assert {len(ids) for ids in list(sequences.values())[:-1]} <= {97, 98, 99, 100}
    for row in assemble_sequences(packed_df, window=100, pad_id=7).collect():
        padding = [7] * (100 - row.length) * (row.length.bit_count() > 1)
        assert (
            np.frombuffer(row.ids, ID).tolist() == sequences[row.sequence_id] + padding
        )


@pytest.mark.parametrize(("share", "sequences", "pieces"), [(1, 50, 50), (0, 30, 70)])
def test_splits_remainders_only_to_meet_padding_limit(
    spark, encoder, share, sequences, pieces
):
    docs = documents(spark, ["a b c d e"] * 50)
    packed = pack_documents(docs, encoder, window=10, max_padding_share=share).collect()
    assert (len({piece.sequence_id for piece in packed}), len(packed)) == (
        sequences,
        pieces,
    )
    assert all(len(p.ids) == 4 * p.length and p.offset + p.length <= 10 for p in packed)


def test_full_sequences_preserve_table_write_order(spark, encoder):
    docs = documents(
        spark, [" ".join(map(str, range(n_words))) for n_words in range(90)]
    )
    sorted_df = docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    materialized_df = materialize(sorted_df, "docs")
    assert [row.doc_id for row in materialized_df.collect()] != list(range(90))
    packed_df = pack_documents(
        materialized_df, encoder, window=32, order=write_order_key(materialized_df)
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    *full_sequence_starts, _ = [
        (piece.doc_id, piece.start) for piece in pieces if piece.offset == 0
    ]
    assert full_sequence_starts == sorted(full_sequence_starts)
    assert pieces[-1].offset + pieces[-1].length < 32


def test_empty_input_returns_no_pieces(no_docs, encoder):
    assert pack_documents(no_docs, encoder, window=16).collect() == []
