"""Exact dot products of integer vectors using bit-sliced arithmetic (O'Neil and Quass, 1997).

Bit plane ``b`` of a vector holds bit ``b`` of every element. A dot product is the sum, over all pairs of planes, of
the popcount of their bitwise AND, with each pair weighted by a power of two.
"""

from typing import NamedTuple

import numpy as np

from spectraloom.llm.arrays import run_starts

WORD_BITS = 64
# Sized so that a batch stays in the CPU cache while it is combined with every plane of the other operand.
PLANES_PER_BATCH = 256


class SparseCounts(NamedTuple):
    """The positive entries of a count matrix in coordinate (COO) format, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    def take(self, index: np.ndarray | slice) -> "SparseCounts":
        return SparseCounts(*(field[index] for field in self))

    def plane(self, bit: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in which any count has ``bit`` set, and the bit plane of each of those rows."""
        rows, columns, _ = self.take(np.flatnonzero(self.counts >> bit & 1))
        is_row_start = run_starts(rows)
        planes = np.zeros((np.count_nonzero(is_row_start), n_words), np.uint64)
        word_indices = (np.cumsum(is_row_start) - 1) * n_words + columns // WORD_BITS
        np.add.at(
            planes.reshape(-1),
            word_indices,
            np.uint64(1) << (columns % WORD_BITS).astype(np.uint64),
        )
        return rows[is_row_start], planes


class SignedPlanes(NamedTuple):
    """A vector stored as two's complement bit planes. The most significant plane has a negative place value."""

    planes: np.ndarray
    place_values: np.ndarray

    @classmethod
    def of(cls, vector: np.ndarray) -> "SignedPlanes":
        bits = np.arange(int(np.abs(vector).max()).bit_length() + 1)
        padded = np.pad(vector, (0, -len(vector) % WORD_BITS))
        planes = np.packbits(
            padded >> bits[:, None] & 1, axis=1, bitorder="little"
        ).view("<u8")
        return cls(planes, np.where(bits < bits[-1], 1, -1) << bits)

    def _masked_sums(self, masks: np.ndarray) -> np.ndarray:
        """Return the sum of the vector elements selected by each bitmask."""
        popcounts = [
            np.bitwise_count(masks & plane).sum(axis=1, dtype=np.int32)
            for plane in self.planes
        ]
        return self.place_values @ np.array(popcounts, np.int64)

    def dot(self, matrix: SparseCounts, n_rows: int) -> np.ndarray:
        """Return the dot product of this vector with each row of ``matrix``. Empty planes are never built."""
        totals = np.zeros(n_rows, np.int64)
        for start in range(0, n_rows, PLANES_PER_BATCH):
            batch = matrix.take(
                slice(*matrix.rows.searchsorted([start, start + PLANES_PER_BATCH]))
            )
            bit = 0
            while len(batch.rows):
                rows, planes = batch.plane(bit, self.planes.shape[1])
                totals[rows] += self._masked_sums(planes) << bit
                bit += 1
                batch = batch.take(np.flatnonzero(batch.counts >> bit))
        return totals
