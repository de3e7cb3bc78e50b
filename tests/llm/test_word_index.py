from itertools import chain, product
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spectraloom.llm import word_index
from spectraloom.llm.arrays import lengths_to_offsets, splitmix64
from spectraloom.llm.word_index import ContentIndex, RunIndex

ITEMS = st.lists(st.lists(st.integers(0, 5), max_size=6), min_size=1, max_size=4)
TEXTS = st.lists(st.lists(st.integers(0, 8), max_size=40), min_size=1, max_size=4)


def hash_texts(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return splitmix64(np.array([*chain(*texts)], np.int64) + 1), lengths_to_offsets(
        np.array([len(text) for text in texts])
    )


def covers(
    spans: list[tuple], text_id: int, item_id: int, start: int, end: int
) -> bool:
    return any(
        span[:2] == (text_id, item_id) and span[2] <= start and end <= span[3]
        for span in spans
    )


@settings(deadline=None, max_examples=300)
@given(ITEMS, TEXTS, st.sampled_from([0.1, 0.5, 1.0]), st.sampled_from([3, 1000]))
def test_content_index_covers_all_windows_meeting_overlap_threshold(
    items, texts, min_overlap, batch_size
):
    hashes, offsets = hash_texts(items)
    index = ContentIndex(
        hashes,
        offsets,
        np.array([*chain(*items)]) + 0.3,
        min_overlap,
        2 * np.diff(offsets),
    )
    with patch.object(word_index, "OCCURRENCES_AT_ONCE", batch_size):
        spans = list(index.spans(*hash_texts(texts)))
    for (text_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        for start in range(len(text)):
            window = text[start : start + 2 * len(item)]
            if (
                sum(word + 0.3 for word in item if word in window)
                >= min_overlap * sum(word + 0.3 for word in item)
                > 0
            ):
                assert covers(spans, text_id, item_id, start, start + len(window))
    per_text_spans = [
        (text_id, *span[1:])
        for text_id, text in enumerate(texts)
        for span in index.spans(*hash_texts([text]))
    ]
    assert sorted(spans) == sorted(per_text_spans)


@settings(deadline=None, max_examples=300)
@given(ITEMS, TEXTS, st.integers(1, 3))
def test_run_index_returns_exactly_the_pairs_with_shared_ngrams(items, texts, length):
    spans = list(RunIndex(*hash_texts(items), length).spans(*hash_texts(texts)))
    expected_pairs = set()
    for (text_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        for text_start, item_start in product(
            range(len(text)), range(len(item) - length + 1)
        ):
            if (
                text[text_start : text_start + length]
                == item[item_start : item_start + length]
            ):
                assert covers(spans, text_id, item_id, text_start, text_start + length)
                expected_pairs.add((text_id, item_id))
    assert {span[:2] for span in spans} == expected_pairs
