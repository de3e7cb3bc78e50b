"""Word n-gram features, hashed into a fixed number of buckets with CRC-32.

N-gram strings are never materialized. CRC-32 is linear, so an n-gram's checksum is derived from the checksums of its
prefix and its last word with four table lookups.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from spectraloom.llm.arrays import factorize, parent_indices, run_starts
from spectraloom.llm.bit_planes import SparseCounts
from spectraloom.llm.texts import NON_ALPHANUMERIC, TextSegments, Texts

# Capped because all bucket counts are collected to the driver and the per-bucket gains are sent to every task.
MAX_BUCKETS = 2**20


@lru_cache(maxsize=256)
def _crc_shift_table(n_bytes: int) -> np.ndarray:
    """Build a 4 x 256 lookup table of each checksum byte's contribution after ``n_bytes`` more bytes are appended."""
    zeros = bytes(n_bytes)
    bit_contributions = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
    ) ^ np.uint32(zlib.crc32(zeros))
    has_bit = (
        np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32) & 1
    )
    return np.bitwise_xor.reduce(bit_contributions.reshape(4, 1, 8) * has_bit, axis=2)


def split_words(column: pa.Array) -> TextSegments:
    """Tokenize texts into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    return Texts.of(column, lower=True).split(NON_ALPHANUMERIC)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps space-joined n-grams of 1 to ``max_words`` words into ``n_buckets`` buckets."""

    max_words: int = 3
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need at least one word and 1 to {MAX_BUCKETS} buckets"
            )

    def _buckets(self, words: TextSegments) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the text index and bucket of every n-gram."""
        if not len(words.ids):
            return
        vocabulary = words.vocabulary.to_pylist()
        text_indices = parent_indices(words.offsets)
        checksums = np.fromiter(map(zlib.crc32, vocabulary), np.uint32)[words.ids]
        yield text_indices, checksums % np.uint32(self.n_buckets)

        suffix_checksums = np.fromiter(
            (zlib.crc32(b" " + word) for word in vocabulary), np.uint32
        )[words.ids]
        table_indices, lengths = factorize(words.lengths)
        tables = np.stack(
            [_crc_shift_table(length + 1) for length in lengths.tolist()], axis=1
        ).reshape(4, -1)
        for shift in range(1, self.max_words):
            prefix_crc_bytes = (
                checksums[:-1].astype("<u4").view(np.uint8).reshape(-1, 4)
            )
            checksums = suffix_checksums[shift:]
            table_offsets = table_indices[shift:] * 256
            for byte_idx, table in enumerate(tables):
                checksums = (
                    checksums ^ table[table_offsets + prefix_crc_bytes[:, byte_idx]]
                )
            in_same_text = text_indices[shift:] == text_indices[:-shift]
            yield text_indices[shift:][in_same_text], checksums[
                in_same_text
            ] % np.uint32(self.n_buckets)

    def totals(self, words: TextSegments) -> np.ndarray:
        """Count the n-grams in each bucket across all texts."""
        counts = (
            np.bincount(buckets, minlength=self.n_buckets)
            for _, buckets in self._buckets(words)
        )
        return sum(counts, np.zeros(self.n_buckets, np.int64))

    def by_text(self, words: TextSegments) -> SparseCounts:
        """Return a sparse matrix of n-gram counts by text and bucket."""
        index_dtype = np.min_scalar_type(len(words.offsets) * self.n_buckets)
        parts = [
            (text_indices * self.n_buckets + buckets).astype(index_dtype)
            for text_indices, buckets in self._buckets(words)
        ]
        flat_indices = np.sort(np.concatenate([np.zeros(0, index_dtype), *parts]))
        group_starts = np.flatnonzero(run_starts(flat_indices))
        rows, columns = (
            part.astype(np.int32)
            for part in np.divmod(flat_indices[group_starts], self.n_buckets)
        )
        return SparseCounts(
            rows, columns, np.diff(group_starts, append=len(flat_indices))
        )
