"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Sets are grouped into size bands. Within a band, the Jaccard threshold bounds the Hamming distance ``k`` between two
similar sets. The shingle hash space is partitioned into parts of three cells each. Every pair of cells in a part
yields a signature: the hash of the set's elements in those cells. With more than ``k / 2`` parts, some part contains at
most one differing element, so both sets share the signature that excludes its cell. There are no false negatives.

Slightly more parts are used than required. Similar sets then share many signatures, so prefix filtering can drop each
set's most frequent ones, which come from boilerplate.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from spectraloom.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    ranges,
    run_starts,
    splitmix64,
)
from spectraloom.llm.texts import Texts

CELLS = 3
SUBSETS = tuple(combinations(range(CELLS), CELLS - 1))
PARTS_PER_DIFFERENCE = 0.75

SKETCH_BITS = (1024, 8192)


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, stored as one list per set and size band.

    ``sets`` holds the set index of each list. Under any ordering common to all lists, a list can drop its last
    ``spare`` values and still share a signature with every similar set.
    """

    values: np.ndarray
    offsets: np.ndarray
    sets: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose sets of ``shingle_words``-grams have a Jaccard similarity of at least ``percent`` percent.

    Words are split on ASCII whitespace, and A-Z is lowercased. Text shorter than ``shingle_words`` forms one shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent < 100:
            raise ValueError(
                "shingles need a word or more, and the similarity must lie between 0 and 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
        word_hashes, offsets = Texts.of(texts, lower=True).hash_words()
        n_words = np.diff(offsets)
        width = self.shingle_words
        padded_offsets = lengths_to_offsets(n_words + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[ranges(padded_offsets[:-1], n_words)] = word_hashes
        factors = splitmix64(np.arange(1, width + 1)) | 1
        windows = sum(
            padded[shift : shift + padded_offsets[-1]] * factor
            for shift, factor in enumerate(factors)
        )

        n_windows = np.maximum(n_words - width + 1, n_words > 0)
        shingles = splitmix64(windows[ranges(padded_offsets[:-1], n_windows)])
        offsets = lengths_to_offsets(n_windows)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_starts(shingles)
        is_first[offsets[:-1][n_windows > 0]] = True
        return shingles[is_first], lengths_to_offsets(list_sums(is_first, offsets))

    def max_distance(self, total_size):
        """Return the maximum Hamming distance between two similar sets, given the sum of their sizes."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def _largest_partner(self, size):
        return size * 100 // self.percent

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The inclusive upper bound of each size band. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(self._largest_partner(upper_bounds[-1] + 1))
        return np.array(upper_bounds)

    def _placements(
        self, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band upper bound and maximum distance to a match for each band assignment.

        A pair is matched in the band of its smaller set, so a set gets signatures for its own band and the one below.
        """
        band = np.searchsorted(self._band_tops, sizes)
        prev_bounds = self._band_tops[np.maximum(band - 1, 0)]
        own_ids = np.flatnonzero(sizes)
        prev_ids = np.flatnonzero(
            (sizes > 0) & (sizes <= self._largest_partner(prev_bounds))
        )
        set_ids = np.concatenate([own_ids, prev_ids])
        max_match_sizes = np.concatenate(
            [self._largest_partner(sizes[own_ids]), prev_bounds[prev_ids]]
        )
        upper_bounds = np.concatenate(
            [self._band_tops[band[own_ids]], prev_bounds[prev_ids]]
        )
        return (
            set_ids,
            upper_bounds,
            self.max_distance(sizes[set_ids] + max_match_sizes),
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> Signatures:
        set_ids, bounds, max_distances = self._placements(np.diff(offsets))
        sizes = np.diff(offsets)[set_ids]
        n_parts = 1 + np.ceil(
            PARTS_PER_DIFFERENCE
            * self.max_distance(bounds + self._largest_partner(bounds))
        ).astype(int)

        elements = shingles[ranges(offsets[set_ids], sizes)]
        cell_offsets = lengths_to_offsets(CELLS * n_parts)
        cell_ids = (elements >> 33).view(np.int64) * np.repeat(
            CELLS * n_parts, sizes
        ) >> 31
        cell_sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(cell_sums, cell_ids + np.repeat(cell_offsets[:-1], sizes), elements)
        subset_sums = np.column_stack(
            [sum(cell_sums[i::CELLS] for i in subset) for subset in SUBSETS]
        ).ravel()
        lengths = len(SUBSETS) * n_parts
        values = splitmix64(subset_sums + ranges(bounds << 32, lengths).view(np.uint64))

        # The first difference in a part changes two of its three signatures; a second can change the remaining one.
        min_shared = np.maximum(
            3 * n_parts - 2 * max_distances, 2 * n_parts - max_distances
        )
        # Empty signatures are the most frequent, so prune them first, unless a set has more than it can safely drop.
        is_empty = subset_sums == 0
        n_prunable = min_shared - 1 - list_sums(is_empty, lengths_to_offsets(lengths))
        keep_mask = ~is_empty | np.repeat(n_prunable < 0, lengths)
        return Signatures(
            values[keep_mask],
            lengths_to_offsets(list_sums(keep_mask, lengths_to_offsets(lengths))),
            set_ids,
            np.maximum(n_prunable, 0),
        )

    def sketch(self, shingles: np.ndarray) -> bytes:
        """Build a set's parity bitmap. The Hamming distance between sketches is a lower bound on the set distance."""
        target_bits = 8 * self.max_distance(2 * len(shingles))
        n_bits = int(np.clip(2 ** target_bits.bit_length(), *SKETCH_BITS))
        return np.packbits(
            np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits) % 2
        ).tobytes()


def sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    """Stack sketches as rows of 64-bit words, XOR-folded to the length of the shortest sketch."""
    width = min(map(len, sketches)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width))
            for bits in sketches
        ]
    )
