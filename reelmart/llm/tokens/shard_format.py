"""The shard file format for Huffman-coded token ids. Training jobs can read it without Spark.

Numbers are little-endian. File layout::

    codes         Huffman-coded token ids; each document starts on a byte boundary
    doc_ids       int64 per document
    n_tokens      int64 per document
    checkpoints   int64 per block: its starting bit offset. Documents are split into blocks of
                  `block_size` tokens, which can be decoded independently
    lengths       uint8 per token id: its canonical code length, or 0 if unused
    footer        int64 each: size of `codes` in bytes, document count, block count, symbol count,
                  `block_size`; followed by the magic bytes "TOKHUFF1"
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from reelmart.llm.common.arrays import (
    unpack_binary_column,
    lengths_to_offsets,
    slice_by_size,
)
from reelmart.llm.tokens.huffman import HuffmanCode, block_sizes

MAGIC = b"TOKHUFF1"
TOKENS_PER_BATCH = 1_000_000

_FOOTER = struct.Struct("<5q8s")


def write_shard(
    file: BinaryIO,
    batches: Iterable[pa.RecordBatch],
    code: HuffmanCode,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Write rows of `doc_id`, `n_tokens`, `codes` and `checkpoints`; return the first two columns."""
    bytes_written, index = 0, []
    for batch in batches:
        codes, offsets = unpack_binary_column(batch["codes"], np.uint8)
        doc_checkpoints = batch["checkpoints"]
        doc_bit_offsets = np.repeat(
            8 * (bytes_written + offsets[:-1]),
            doc_checkpoints.value_lengths().to_numpy(),
        )
        doc_ids = np.array(batch["doc_id"])
        n_tokens = np.array(batch["n_tokens"])
        index.append(
            (doc_ids, n_tokens, doc_bit_offsets + doc_checkpoints.flatten().to_numpy())
        )
        file.write(codes.data)
        bytes_written += len(codes)
    doc_ids, n_tokens, checkpoints = map(np.concatenate, zip(*index, strict=True))
    file.write(np.concatenate([doc_ids, n_tokens, checkpoints]).astype("<i8").tobytes())
    file.write(code.lengths.tobytes())
    sizes = bytes_written, len(doc_ids), len(checkpoints), len(code.lengths)
    file.write(_FOOTER.pack(*sizes, block_size, MAGIC))
    return doc_ids, n_tokens


class ShardReader:
    """Random-access reader for an open shard file. `offsets` holds each document's token offset."""

    def __init__(self, file: BinaryIO) -> None:
        file.seek(-_FOOTER.size, 2)
        code_bytes, num_docs, num_blocks, num_symbols, block_size, magic = (
            _FOOTER.unpack(file.read(_FOOTER.size))
        )
        if magic != MAGIC:
            raise ValueError("not a complete file of Huffman-coded token ids")
        file.seek(code_bytes)
        self.doc_ids, self.n_tokens, checkpoints = (
            np.frombuffer(file.read(8 * count), "<i8")
            for count in (num_docs, num_docs, num_blocks)
        )
        self.offsets = lengths_to_offsets(self.n_tokens)
        self._code = HuffmanCode(np.frombuffer(file.read(num_symbols), np.uint8))
        self._checkpoints = np.append(checkpoints, 8 * code_bytes)
        self._block_offsets = lengths_to_offsets(block_sizes(self.n_tokens, block_size))
        self._file = file

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [start, end), reading only the required blocks."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(
                f"positions {start} to {end} are not within {self.offsets[-1]} ids"
            )
        first = np.searchsorted(self._block_offsets, start, side="right") - 1
        last = np.searchsorted(self._block_offsets, end)
        bit_offsets = self._checkpoints[first : last + 1]
        token_offsets = self._block_offsets[first : last + 1]
        first_byte = int(bit_offsets[0]) // 8
        self._file.seek(first_byte)
        data = self._file.read((int(bit_offsets[-1]) + 7) // 8 - first_byte)
        ids = self._code.decode(
            data, bit_offsets[:-1] - 8 * first_byte, np.diff(token_offsets)
        )
        return ids[start - token_offsets[0] : end - token_offsets[0]]

    def documents(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield all documents in batches, as a slice into `doc_ids` and concatenated token ids."""
        for doc_slice in slice_by_size(self.n_tokens, TOKENS_PER_BATCH):
            yield doc_slice, self.ids(
                self.offsets[doc_slice.start], self.offsets[doc_slice.stop]
            )
