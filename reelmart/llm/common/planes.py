"""Byte-plane encoding for rows of 64-bit integers, to improve Spark's shuffle compression.

A row stores the lowest byte of every value, then every second byte, and so on, so the unused high
bytes of small values form runs of zeros. Sorted hashes, which are otherwise incompressible, are
first delta-encoded into small values. Both encodings are lossless.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmart.llm.common.arrays import (
    to_binary_column,
    unpack_binary_column,
    lengths_to_offsets,
    concat_ranges,
)

_INT64_DTYPE = np.dtype("<i8")


def pack_small(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte-plane encode `values` into a binary column, with rows delimited by `offsets`."""
    raw_bytes = np.ascontiguousarray(values, _INT64_DTYPE).view(np.uint8)
    packed = np.empty_like(raw_bytes)
    for plane, indices in enumerate(_iter_byte_plane_indices(offsets)):
        packed[indices] = raw_bytes[plane :: _INT64_DTYPE.itemsize]
    return to_binary_column(packed, offsets * _INT64_DTYPE.itemsize)


def unpack_small(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_small` into the original values and offsets."""
    packed, offsets = unpack_binary_column(column, np.uint8)
    raw_bytes = np.empty_like(packed)
    offsets = offsets // _INT64_DTYPE.itemsize
    for plane, indices in enumerate(_iter_byte_plane_indices(offsets)):
        raw_bytes[plane :: _INT64_DTYPE.itemsize] = packed[indices]
    return raw_bytes.view(_INT64_DTYPE), offsets


def pack_sorted(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and pack values of any magnitude that are sorted ascending within each row."""
    deltas = np.diff(values, prepend=0)
    row_starts = offsets[offsets < len(values)]
    deltas[row_starts] = values[row_starts]
    return pack_small(deltas, offsets)


def unpack_sorted(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_sorted` into the original values and offsets."""
    deltas, offsets = unpack_small(column)
    # The prefix sum over all rows may overflow; its differences within a row are still exact.
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _iter_byte_plane_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each byte plane, yield the index of every value's byte in the packed buffer."""
    lengths = np.diff(offsets)
    indices = concat_ranges(offsets[:-1] * _INT64_DTYPE.itemsize, lengths)
    strides = np.repeat(lengths, lengths)
    for _ in range(_INT64_DTYPE.itemsize):
        yield indices
        indices += strides
