"""Canonical, length-limited Huffman coding, vectorized over arrays of symbols."""

from functools import cached_property

import numpy as np

from spectraloom.llm.arrays import (
    chunk_lists,
    list_sums,
    lengths_to_offsets,
    run_starts,
)

# The decoder reads 32-bit windows at byte boundaries, so up to 7 bits may precede the current codeword.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using the package-merge algorithm.

    Symbols with a zero count get length 0 and no codeword.
    """
    used_symbols = np.flatnonzero(counts)
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_symbols) > 2**max_bits:
        raise ValueError(
            f"cannot give {len(used_symbols)} symbols codes of at most {max_bits} bits"
        )
    leaves = counts[used_symbols].astype(np.int64)
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_items = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_leaf in reversed(leaf_masks):
        n_leaves = is_leaf[:n_items].sum()
        lengths[used_symbols[:n_leaves]] += 1
        n_items = 2 * (n_items - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths. Codewords are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.max_bits = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._ranked = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        self._shares = 1 << (self.max_bits - lengths[self._ranked].astype(np.int64))

    @cached_property
    def _words(self) -> np.ndarray:
        """Codeword for each symbol, left-aligned in a 64-bit integer."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._ranked] = lengths_to_offsets(self._shares)[:-1]
        return codewords << (64 - self.max_bits)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each ``max_bits``-bit pattern to the first symbol it encodes."""
        return np.repeat(self._ranked.astype(np.uint32), self._shares)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty lists of symbols, most significant bit first, padding each list to a byte boundary.

        Returns the encoded bytes, the byte offsets of the lists, and the bit offset of each symbol.
        """
        bit_widths = self.lengths[symbols].astype(np.int64)
        if not bit_widths.all():
            raise ValueError("a symbol has no code")
        bit_widths[offsets[1:] - 1] += -list_sums(bit_widths, offsets) % 8
        bit_offsets = lengths_to_offsets(bit_widths)
        word_indices = bit_offsets[:-1] >> 5
        group_starts = np.flatnonzero(run_starts(word_indices))
        # Merge codewords that start in the same 32-bit word. Overflow bits carry into the next word.
        merged = np.bitwise_or.reduceat(
            self._words[symbols] >> (bit_offsets[:-1] & 31).view(np.uint64),
            group_starts,
        )
        packed = np.zeros(bit_offsets[-1] // 32 + 2, np.uint32)
        packed[word_indices[group_starts]] = merged >> 32
        packed[word_indices[group_starts] + 1] |= merged.astype(np.uint32)
        return (
            packed.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8],
            bit_offsets[offsets] // 8,
            bit_offsets[:-1],
        )

    def decode(
        self,
        payload: np.ndarray,
        checkpoints: np.ndarray,
        offsets: np.ndarray,
        block_size: int,
    ) -> np.ndarray:
        """Decode lists from the bit offsets of their blocks. Vectorized across blocks, one symbol per step."""
        padded = np.concatenate([payload, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(payload), ">u4", padded, strides=1).astype(np.uint32)
        block_offsets, _ = chunk_lists(offsets, block_size)
        sizes = np.diff(block_offsets)
        longest_first = np.argsort(-sizes, kind="stable")
        bit_offsets = checkpoints[longest_first].astype(np.int64)
        output_offsets = block_offsets[longest_first]
        symbols = np.empty(offsets[-1], np.uint32)
        for step, n_active in enumerate(
            np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)))
        ):
            cursors = bit_offsets[:n_active]
            decoded = self._table[
                (windows[cursors >> 3] << (cursors & 7).astype(np.uint32))
                >> (32 - self.max_bits)
            ]
            symbols[output_offsets[:n_active] + step] = decoded
            cursors += self.lengths[decoded]
        return symbols
