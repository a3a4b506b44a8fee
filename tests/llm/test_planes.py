"""Tests for the packed encoding used to shuffle hashes and counts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.common.arrays import lengths_to_offsets
from reelmart.llm.common.planes import (
    pack_small,
    pack_sorted,
    unpack_small,
    unpack_sorted,
)

SORTED_ROWS_STRATEGY = st.lists(
    st.lists(st.integers(-(2**63), 2**63 - 1)).map(sorted), min_size=1
)


@pytest.mark.parametrize(
    ("pack", "unpack"), [(pack_small, unpack_small), (pack_sorted, unpack_sorted)]
)
@settings(deadline=None)
@given(rows=SORTED_ROWS_STRATEGY)
def test_rows_round_trip_in_any_order(pack, unpack, rows):
    values = np.array([value for row in rows for value in row], np.int64)
    packed = pack(values, lengths_to_offsets([len(row) for row in rows]))
    values, offsets = unpack(packed[::-1])
    assert [row.tolist() for row in np.split(values, offsets[1:-1])] == rows[::-1]
    assert unpack(packed[-1:])[0].tolist() == rows[-1]


def test_packing_sorted_hashes_improves_compression():
    hashes = np.sort(np.random.default_rng(0).integers(2**63, size=500_000))
    packed = pack_sorted(hashes, np.arange(0, len(hashes) + 1, 1000)).buffers()[2]
    assert len(pa.compress(packed, "lz4")) < 0.8 * len(
        pa.compress(hashes.tobytes(), "lz4")
    )
