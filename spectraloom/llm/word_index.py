"""Inverted indexes that find text spans matching an item by weighted word overlap, n-gram or exact phrase.

Items and texts are represented as flat arrays of word hashes, with offsets marking their boundaries.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spectraloom.llm.arrays import (
    factorize,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
)

OCCURRENCES_AT_ONCE = 2**18
# Weights are rounded up to fixed-point integers so that a sum does not depend on the preceding texts.
STEPS_PER_WEIGHT = 1024

# Text index, item index, and the start and exclusive end word offsets within that text.
Span = tuple[int, int, int, int]


class _Postings:
    """Weighted postings sorted by item. An item matches where a window of its width reaches its minimum weight."""

    def __init__(
        self,
        items: np.ndarray,
        keys: np.ndarray,
        weights: np.ndarray,
        min_weights: np.ndarray,
        widths: np.ndarray,
    ) -> None:
        self._items = items
        self._weights = weights
        self._needed = min_weights
        self._widths = widths
        self._ids, self._vocabulary = factorize(keys)

    def _occurrences(
        self, keys: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each posting paired with every position of its key, in batches that never split an item."""
        ids = pc.index_in(keys, pa.array(self._vocabulary)).fill_null(-1).to_numpy()
        positions = positions[ids >= 0]
        ids = ids[ids >= 0]
        positions = positions[np.argsort(ids)]
        key_counts = np.bincount(ids, minlength=len(self._vocabulary))
        key_offsets = lengths_to_offsets(key_counts)[self._ids]
        counts = key_counts[self._ids]
        item_starts = np.flatnonzero(run_starts(self._items))
        batch_starts = item_starts[
            run_starts(lengths_to_offsets(counts)[item_starts] // OCCURRENCES_AT_ONCE)
        ]
        for start, end in pairwise([*batch_starts, len(counts)]):
            batch = np.arange(start, end)
            yield np.repeat(batch, counts[batch]), positions[
                ranges(key_offsets[batch], counts[batch])
            ]

    def spans(
        self, keys: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Span]:
        """Yield merged spans that together cover every window matching an item."""
        for posting, hit_pos in self._occurrences(keys, positions):
            item = self._items[posting]
            order = np.argsort(item * offsets[-1] + hit_pos)
            hit_pos = hit_pos[order]
            prefix_sums = lengths_to_offsets(self._weights[posting[order]])
            # Starting from each occurrence, find the one at which the cumulative weight reaches the threshold.
            last = (
                np.searchsorted(prefix_sums, prefix_sums[:-1] + self._needed[item]) - 1
            )
            last_pos = hit_pos.take(last, mode="clip")
            width = self._widths[item]
            matches = np.flatnonzero(
                (np.append(item, -1)[last] == item) & (last_pos - hit_pos < width)
            )
            text = np.searchsorted(offsets, hit_pos[matches], "right") - 1
            in_same_text = last_pos[matches] < offsets[text + 1]
            matches = matches[in_same_text]
            text = text[in_same_text]
            starts = np.maximum(
                0, last_pos[matches] + 1 - width[matches] - offsets[text]
            )
            item = item[matches]
            ends = hit_pos[matches] + width[matches] - offsets[text]
            is_new_span = (
                run_starts(item) | run_starts(text) | (starts > np.roll(ends, 1))
            )
            merged = (
                text[is_new_span],
                item[is_new_span],
                starts[is_new_span],
                ends[np.roll(is_new_span, -1)],
            )
            yield from zip(*(values.tolist() for values in merged))


class ContentIndex:
    """Finds all windows of an item's width that contain at least ``min_fraction`` of its total word weight.

    An item's lowest-weight words, up to half of that threshold, are assumed present and are not looked up. Results
    may include false positives.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
        min_fraction: float,
        widths: np.ndarray,
    ) -> None:
        items = parent_indices(offsets)
        order = np.lexsort((words, weights, items))
        words = words[order]
        int_weights = (weights[order] * STEPS_PER_WEIGHT).astype(np.int64) + 1
        thresholds = (min_fraction * list_sums(int_weights - 1, offsets)).astype(
            np.int64
        )
        prefix_sums = lengths_to_offsets(int_weights)
        is_pruned = (
            prefix_sums[1:] - prefix_sums[offsets[items]] <= thresholds[items] // 2
        )
        min_weights = np.maximum(
            1, thresholds - list_sums(int_weights * is_pruned, offsets)
        )
        items = items[~is_pruned]
        words = words[~is_pruned]
        int_weights = int_weights[~is_pruned]
        group_starts = np.flatnonzero(run_starts(items) | run_starts(words))
        totals = list_sums(int_weights, np.append(group_starts, len(int_weights)))
        self._postings = _Postings(
            items[group_starts], words[group_starts], totals, min_weights, widths
        )

    def spans(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[Span]:
        return self._postings.spans(words, np.arange(len(words)), offsets)


def _runs(
    words: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of every n-gram that does not cross a text boundary."""
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for shift in range(length):
        hashes *= 0x9E3779B97F4A7C15
        hashes += words[shift : shift + len(hashes)]
    positions = ranges(offsets[:-1], np.maximum(0, np.diff(offsets) - length + 1))
    return hashes[positions], positions


class RunIndex:
    """Finds all occurrences of an item's ``length``-word n-grams, padded on both sides to fit the rest of the item."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, length: int) -> None:
        self._length = length
        ngrams, positions = _runs(words, offsets, length)
        items = parent_indices(offsets)[positions]
        widths = np.diff(offsets)
        ngrams = ngrams[np.lexsort((ngrams, items))]
        group_starts = np.flatnonzero(run_starts(items) | run_starts(ngrams))
        self._postings = _Postings(
            items[group_starts],
            ngrams[group_starts],
            np.ones_like(group_starts),
            np.ones_like(widths),
            widths,
        )

    def spans(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[Span]:
        return self._postings.spans(*_runs(words, offsets, self._length), offsets)


class PhraseIndex:
    """Finds the first exact match of each item in each text. Items with no words never match."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray) -> None:
        self._items: dict[int, dict[int, list[int]]] = {}
        for item in np.flatnonzero(np.diff(offsets)).tolist():
            phrase = words[offsets[item] : offsets[item + 1]]
            (key,), _ = _runs(phrase, lengths_to_offsets([len(phrase)]), len(phrase))
            self._items.setdefault(len(phrase), {}).setdefault(int(key), []).append(
                item
            )

    def spans(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[Span]:
        for length, items in self._items.items():
            ngrams, positions = _runs(words, offsets, length)
            hits = np.flatnonzero(pc.is_in(ngrams, pa.array(list(items), pa.uint64())))
            texts = np.searchsorted(offsets, positions[hits], "right") - 1
            matches = pa.table(
                {
                    "text": texts,
                    "run": ngrams[hits],
                    "start": positions[hits] - offsets[texts],
                }
            )
            first_hits = (
                matches.group_by(["text", "run"], use_threads=False)
                .aggregate([("start", "min")])
                .to_pydict()
            )
            for text, ngram, start in zip(
                first_hits["text"], first_hits["run"], first_hits["start_min"]
            ):
                yield from (
                    (text, item, start, start + length) for item in items[ngram]
                )
