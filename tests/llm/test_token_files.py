"""Tests for tokenization and lossless round trips through Huffman coding and token files."""

from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.common.arrays import lengths_to_offsets
from reelmart.llm.tokens.encoder import BYTE_BPE_FILE, ID, Encoder, tokenizer_path
from reelmart.llm.tokens.files import read_token_files, write_token_files
from reelmart.llm.tokens.huffman import HuffmanCode, block_sizes, limited_code_lengths
from reelmart.llm.tokens.shard_format import ShardReader
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows

TEXT_FRAGMENTS = [
    *" \n\t.,!?'  　\x85\x1c×éяß7",
    "  ",
    "'s",
    " the",
    "ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def lasting_encoder():
    return Encoder(tokenizer_path(BYTE_BPE_FILE))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(
    lasting_encoder, library_ids, texts
):
    ids, offsets = lasting_encoder.encode(pa.array([text.encode() for text in texts]))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
def test_length_limited_prefix_code_is_optimal(counts):
    lengths = limited_code_lengths(np.array(counts), 3)
    options = np.array(list(product((1, 2, 3), repeat=len(counts))))
    assert lengths.max() <= 3 and (0.5**lengths).sum() == 1
    assert lengths @ counts == (options[(0.5**options).sum(axis=1) <= 1] @ counts).min()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 29), min_size=1), min_size=1),
    st.integers(1, 9),
    st.sampled_from([5, 11, 18]),
)
def test_huffman_blocks_round_trip(sequences, block_size, max_bits):
    code = HuffmanCode.from_counts(2 ** np.arange(30), max_bits)
    symbols = np.concatenate(sequences)
    sizes = np.array(list(map(len, sequences)))
    data, byte_offsets, bit_offsets = code.encode(
        symbols, lengths_to_offsets(sizes), block_size
    )
    bit_offsets += np.repeat(8 * byte_offsets[:-1], -(-sizes // block_size))
    assert code.lengths.max() == max_bits
    assert (
        code.decode(data.tobytes(), bit_offsets, block_sizes(sizes, block_size))
        == symbols
    ).all()


def test_token_files_store_ids_in_order_and_support_random_access(
    odd_docs, encoder, library_ids, target
):
    write_token_files(odd_docs, target, encoder, block_tokens=50, file_tokens=25_000)
    expected_docs = sorted(
        (row[0], library_ids(row[1]))
        for row in make_edge_case_rows()
        if row[0] is not None
    )
    starts = accumulate((len(ids) for _, ids in expected_docs), initial=0)
    first_path, *other_paths = sorted(Path(target).glob("shards/*.huff"))
    # Simulate a truncated shard left by an interrupted write attempt.
    first_path.with_name("0000000-lost.huff").write_bytes(first_path.read_bytes()[:100])
    assert collect_sorted_rows(read_token_files(odd_docs.sparkSession, target)) == [
        (doc_id, start, len(ids), np.array(ids, ID).tobytes())
        for (doc_id, ids), start in zip(expected_docs, starts)
    ]
    assert len(other_paths) > 1
    with first_path.open("rb") as file:
        reader = ShardReader(file)
        expected_ids = np.concatenate([ids for _, ids in expected_docs])
        for start, end in ((0, 0), (49, 51), (777, 2222), (0, reader.offsets[-1])):
            assert reader.ids(start, end).tolist() == expected_ids[start:end].tolist()
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, target, encoder)


@pytest.mark.parametrize(("rows", "expected"), [("false", 0), ("text is null", 1)])
def test_empty_input_and_null_text_round_trip(
    odd_docs, encoder, target, rows, expected
):
    write_token_files(odd_docs.where(rows), target, encoder)
    results = collect_sorted_rows(
        read_token_files(odd_docs.sparkSession, target), "start", "n_tokens", "ids"
    )
    assert results == [(0, 1, bytes(4))] * expected
