"""Length-limited canonical Huffman codes, written most significant bit first."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from reelmart.llm.common.arrays import lengths_to_offsets, concat_ranges, run_starts

# The decoder reads a four-byte window, of which up to seven bits belong to previous codes.
MAX_DECODABLE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most `max_bits`, with 0 for unused symbols.

    Uses package-merge (Larmore and Hirschberg, 1990). Each level merges the symbols with pairs of
    items from the previous level. A symbol's code length is the number of levels that select it.
    """
    used_symbols = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    if not 0 < max_bits <= MAX_DECODABLE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_symbols)} symbols in at most {max_bits} bits"
        )
    weights = counts[used_symbols]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used_symbols))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_symbol in reversed(levels):
        num_symbols = np.count_nonzero(is_symbol[:num_selected])
        lengths[used_symbols[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


def block_sizes(lengths: np.ndarray, block_size: int) -> np.ndarray:
    """Split sequences of the given lengths into blocks and return a flat array of block sizes."""
    block_counts = -(-lengths // block_size)
    return np.minimum(
        np.repeat(lengths, block_counts) - concat_ranges(0, block_counts) * block_size,
        block_size,
    )


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by `lengths`, assigned in (length, symbol) order."""

    lengths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        return cls(limited_code_lengths(counts, max_bits))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray, block_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty symbol sequences, aligning each to a byte boundary.

        Returns the encoded bytes, the byte offset of each sequence, and the bit offset of each
        block of `block_size` symbols relative to the start of its sequence.
        """
        widths = self.lengths.take(symbols)
        sizes = np.diff(offsets)
        widths[offsets[1:] - 1] += (
            -np.add.reduceat(widths, offsets[:-1], dtype=np.uint8) % 8
        )
        bit_offsets = lengths_to_offsets(widths)
        # Each code is placed in a 64-bit window that starts at its 32-bit word. Codes are shorter
        # than words, so every word except possibly the last contains the start of a code.
        windows = self._codes.take(symbols) >> (bit_offsets[:-1] & 31).view(np.uint64)
        merged = np.bitwise_or.reduceat(windows, run_starts(bit_offsets[:-1] >> 5))
        words = np.append(merged >> 32, np.uint64(0))
        words[1:] |= merged & 0xFFFFFFFF
        block_counts = -(-sizes // block_size)
        seq_starts = np.repeat(offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[seq_starts + concat_ranges(0, block_counts) * block_size]
            - bit_offsets[seq_starts]
        )
        return (
            words.astype(">u4").view(np.uint8),
            bit_offsets[offsets] >> 3,
            checkpoints,
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that start at the given bit offsets, vectorized across blocks."""
        padded = data + bytes(3)
        windows = np.ndarray(len(data), ">u4", padded, strides=1).astype(np.uint32)
        longest_first = np.argsort(-sizes)
        bit_offsets = checkpoints[longest_first]
        output_offsets = lengths_to_offsets(sizes)[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        entries = np.empty(sizes.sum(), np.uint32)
        for num_active in active_counts:
            bit_offsets = bit_offsets[:num_active]
            output_offsets = output_offsets[:num_active]
            lookahead = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            entry = self._table.take(lookahead >> 32 - self._longest)
            entries[output_offsets] = entry
            bit_offsets += entry & 31
            output_offsets += 1
        return entries >> 5

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbols in canonical order, and the number of lookup table entries each spans."""
        order = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return order, 1 << self._longest - self.lengths[order].astype(np.int64)

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        order, spans = self._canonical
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[order] = lengths_to_offsets(spans)[:-1]
        return codes << 64 - self._longest

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoder's lookup table, mapping lookahead bits to `symbol << 5 | code_length`."""
        order, spans = self._canonical
        return np.repeat(order << 5 | self.lengths[order], spans).astype(np.uint32)
