"""Detect copies and paraphrases of benchmark items in a corpus using latent semantic retrieval and word indexes.

Documents and items are split into passages with 50% overlap and embedded in a shared latent space. When a document
passage has high cosine similarity to an item passage, and not just because of one rare word, the surrounding span
becomes a candidate. A fixed-rank space loses resolution as the benchmark grows, so word indexes also add every span
with enough of an item's words to match, regardless of similarity. Candidates are then classified by their words:

- ``copy``: the longest common subsequence (LCS) covers nearly all of the item;
- ``paraphrase``: the LCS covers a substantial part of the item, and the item's answer is also present;
- ``excerpt``: a long n-gram from the item appears verbatim.

Partial matches of very short items occur everywhere, so such items must match in full. The match is then a
``short_copy``, or a ``common_phrase`` if its words are frequent enough to have co-occurred by chance.

Regardless of benchmark size, every excerpt is found, as is every copy or paraphrase spanning at most twice the item's
length. Matching ignores case and punctuation, and scripts without spaces are tokenized into character bigrams.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from spectraloom.llm.arrays import (
    chunk_lists,
    from_binary,
    lengths_to_offsets,
    parent_indices,
    release_memory,
    to_binary,
)
from spectraloom.llm.frames import (
    DOC_KEY,
    content_key,
    doc_id,
    null_safe_join,
    sanitize_text,
    anti_join_documents,
)
from spectraloom.llm.latent import (
    N_TERMS,
    PASSAGE_WORDS,
    fit_latent_space,
    has_word,
    extract_word_hashes,
    sum_rows,
    hashes_to_terms,
)
from spectraloom.llm.texts import Columns, stream_blocks
from spectraloom.llm.word_index import ContentIndex, PhraseIndex, RunIndex, Span
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.ordering import with_position
from spectraloom.runtime import materialize, scratch_tables

# Bytes of deduplicated item texts and answers per corpus scan. Larger benchmarks take several passes. Items are never
# split, so the last item of a pass may exceed the limit.
BENCHMARK_BYTES_PER_PASS = 8 * 2**20
COSINES_PER_BATCH = 2**20

MATCH_FIELDS = (
    "doc_id long, content_key long, item_key string, first_word long, last_word long, "
    "verdict string, cosine double, lcs_share double, has_answer boolean"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Decomposition settings and match thresholds.

    ``min_content`` is the IDF-weighted fraction of an item, or of its answer, that must be present. ``min_overlap`` is
    the same fraction for a single item passage, which may not be aligned with the document's passages. ``min_overlap``
    and ``min_cosine`` apply only to the latent search, not to the ``word_indexes``. Only the latent search can find a
    paraphrase spanning more than twice the item's length.

    An item of at most ``short_words`` words is a common phrase if its probability at any given position, assuming
    independent words, exceeds ``max_chance``. All matches are reported, but verdicts listed in ``harmless`` do not
    mark a document as contaminated.
    """

    rank: int = 120
    passes: int = 2
    seed: int = 0
    min_cosine: float = 0.5
    min_overlap: float = 0.2
    word_indexes: bool = True
    min_content: float = 0.5
    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    excerpt_words: int = 13
    short_words: int = 4
    max_chance: float = 1e-6
    harmless: tuple[str, ...] = ("common_phrase",)


def longest_common_subsequence(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the LCS length and the length of the shortest prefix of ``words`` that attains it (bit-parallel)."""
    position_masks: dict[int, int] = {}
    for index, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << index
    row = full_mask = (1 << len(pattern)) - 1
    length = prefix_length = 0
    for index, word in enumerate(words):
        if matched := row & position_masks.get(word, 0):
            if (carried := row + matched) > full_mask:
                length, prefix_length = length + 1, index + 1
            row = (carried | row - matched) & full_mask
    return length, prefix_length


def _runs(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(length)))


@dataclass(frozen=True)
class _Passages:
    """Word hashes and offsets for a batch of texts, with each passage's text index, start and normalized embedding."""

    words: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, term_vectors: np.ndarray) -> "_Passages":
        words, offsets = extract_word_hashes(column)
        chunk_offsets, chunk_counts = chunk_lists(offsets, PASSAGE_WORDS // 2)
        text_indices = parent_indices(lengths_to_offsets(chunk_counts))
        has_next = chunk_offsets[1:] < offsets[text_indices + 1]
        first_chunks = np.flatnonzero(has_next | (chunk_counts[text_indices] == 1))
        chunk_sums = sum_rows(
            term_vectors,
            hashes_to_terms(words),
            np.append(chunk_offsets, chunk_offsets[-1]),
        )
        vectors = (
            chunk_sums[first_chunks]
            + chunk_sums[np.where(has_next[first_chunks], first_chunks + 1, -1)]
        )
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None] + 1e-30
        return cls(
            words,
            offsets,
            text_indices[first_chunks],
            chunk_offsets[first_chunks] - offsets[text_indices[first_chunks]],
            vectors,
        )

    def text(self, text_idx: int) -> np.ndarray:
        return self.words[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def words_of(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words and offsets, treating texts not selected by ``mask`` as empty."""
        lengths = np.diff(self.offsets)
        return self.words[np.repeat(mask, lengths)], lengths_to_offsets(lengths * mask)

    def directions_within(self, text_idx: int, start: int, end: int) -> np.ndarray:
        """Return the embeddings of a text's passages that overlap the given word span."""
        rows = slice(*np.searchsorted(self.texts, [text_idx, text_idx + 1]))
        return self.directions[rows][
            slice(*np.searchsorted(self.starts[rows], [start - PASSAGE_WORDS + 1, end]))
        ]

    def terms(self, passage_indices: np.ndarray) -> np.ndarray:
        """Return the terms of the given passages, one passage per column. Short passages are padded with ``N_TERMS``."""
        text_indices = self.texts[passage_indices]
        positions = (
            self.offsets[text_indices]
            + self.starts[passage_indices]
            + np.arange(PASSAGE_WORDS)[:, None]
        )
        return np.where(
            positions < self.offsets[text_indices + 1],
            hashes_to_terms(self.words.take(positions, mode="clip")),
            N_TERMS,
        )


def _embed_items(items: DataFrame, latent_space: Broadcast) -> DataFrame:
    """Return each item's ``item_key``, ``position``, text and answer word hashes, and passage starts and embeddings."""

    def embed(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        _, term_vectors = latent_space.value
        for block in blocks:
            passages = _Passages.of(block["text"], term_vectors)
            offsets = np.searchsorted(passages.texts, np.arange(len(block) + 1))
            yield {
                "item_key": block["item_key"],
                "position": block["position"],
                "words": to_binary(passages.words, passages.offsets),
                "answer": to_binary(*extract_word_hashes(block["answer"])),
                "starts": to_binary(passages.starts, offsets),
                "directions": to_binary(
                    passages.directions.ravel(), offsets * term_vectors.shape[1]
                ),
            }

    schema = "item_key string, position long, words binary, answer binary, starts binary, directions binary"
    return stream_blocks(items, embed, schema)


class _BenchmarkIndex:
    """Search index over a batch of benchmark items embedded by ``_embed_items``."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        term_vectors: np.ndarray,
        criteria: ContaminationConfig,
    ) -> None:
        self._criteria = criteria
        self._idf = idf
        self._term_vectors = term_vectors
        self._item_keys = items["item_key"].to_pylist()
        starts, offsets = from_binary(items["starts"], np.int64)
        directions = from_binary(items["directions"], term_vectors.dtype)[0].reshape(
            -1, term_vectors.shape[1]
        )
        self._items = _Passages(
            *from_binary(items["words"], np.uint64),
            parent_indices(offsets),
            starts,
            directions,
        )
        words, offsets = from_binary(items["answer"], np.uint64)
        self._answers = np.split(words, offsets[1:-1])
        lengths = np.diff(self._items.offsets)
        self._is_long = lengths > criteria.short_words
        self._phrases = PhraseIndex(*self._items.words_of(~self._is_long))
        self._word_indexes = ()
        if criteria.word_indexes and self._is_long.any():
            words, offsets = self._items.words_of(self._is_long)
            self._word_indexes = (
                ContentIndex(
                    words,
                    offsets,
                    idf[hashes_to_terms(words)],
                    criteria.min_content,
                    2 * lengths + PASSAGE_WORDS,
                ),
                RunIndex(words, offsets, criteria.excerpt_words),
            )

    def _overlaps(self, terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Return whether ``terms`` covers at least ``min_overlap`` of ``wanted`` by IDF weight, per passage pair."""
        weights = np.append(self._idf, np.float32(0))[wanted]
        is_present = reduce(np.logical_or, (wanted == term for term in terms))
        return (weights * is_present).sum(
            axis=0
        ) >= self._criteria.min_overlap * weights.sum(axis=0)

    def _near(self, passages: _Passages) -> Iterator[Span]:
        """Yield the span around each document passage that is similar to an item passage."""
        queries = self._items
        lengths = np.diff(self._items.offsets)
        batch_size = max(1, COSINES_PER_BATCH // max(1, len(queries.directions)))
        for batch_start in range(0, len(passages.directions), batch_size):
            cosines = (
                passages.directions[batch_start : batch_start + batch_size]
                @ queries.directions.T
            ).ravel()
            row, query = np.divmod(
                np.flatnonzero(cosines >= self._criteria.min_cosine),
                len(queries.directions),
            )
            is_candidate = self._overlaps(
                passages.terms(batch_start + row), queries.terms(query)
            )
            is_candidate &= self._is_long[queries.texts[query]]
            row = batch_start + row[is_candidate]
            item_idx = queries.texts[query[is_candidate]]
            start = passages.starts[row]
            margin = lengths[item_idx]
            span_columns = (
                passages.texts[row],
                item_idx,
                np.maximum(0, start - margin),
                start + PASSAGE_WORDS + margin,
            )
            yield from zip(*(values.tolist() for values in span_columns))

    def _candidates(self, passages: _Passages) -> Iterator[Span]:
        """Yield candidate spans from the latent search and word indexes, merging overlaps per text and item."""
        lexical_hits = (
            (text_idx, item_idx, start, end)
            for index in self._word_indexes
            for text_idx, item_idx, start, end in index.spans(
                passages.words, passages.offsets
            )
            if self._holds_closely(
                item_idx, passages.text(text_idx)[start:end].tolist()
            )
        )
        for (text_idx, item_idx), group in groupby(
            sorted(chain(self._near(passages), lexical_hits)), key=lambda hit: hit[:2]
        ):
            merged_spans = []
            for _, _, start, end in group:
                if not merged_spans or start > merged_spans[-1][1]:
                    merged_spans.append([start, end])
                merged_spans[-1][1] = max(merged_spans[-1][1], end)
            yield from ((text_idx, item_idx, *span) for span in merged_spans)

    def _best_cosine(self, item_idx: int, directions: np.ndarray) -> float:
        item_vectors = self._items.directions_within(
            item_idx, 0, len(self._items.text(item_idx))
        )
        batch_size = max(1, COSINES_PER_BATCH // len(item_vectors))
        return max(
            float((directions[i : i + batch_size] @ item_vectors.T).max())
            for i in range(0, len(directions), batch_size)
        )

    def _has_content(self, wanted: np.ndarray, candidate_words: set[int]) -> bool:
        weights = self._idf[hashes_to_terms(wanted)]
        matched_weights = weights[[word in candidate_words for word in wanted.tolist()]]
        return bool(matched_weights.sum() >= self._criteria.min_content * weights.sum())

    def _has_answer(self, item_idx: int, candidate_words: set[int]) -> bool:
        """Return whether the item's answer is present. Items without an answer use the last fifth of their text."""
        answer = self._answers[item_idx]
        item_words = self._items.text(item_idx)
        return self._has_content(
            answer if len(answer) else item_words[-math.ceil(len(item_words) / 5) :],
            candidate_words,
        )

    def _check_phrase(
        self, item_idx: int, words: list[int]
    ) -> tuple[int, int, str, float, bool]:
        """Classify a short item matched at the start of ``words``. Returns the same fields as ``_check``."""
        item_words = self._items.text(item_idx)
        probability = np.prod(
            np.exp(-self._idf[hashes_to_terms(item_words)].astype(np.float64))
            / PASSAGE_WORDS
        )
        verdict = (
            "common_phrase" if probability > self._criteria.max_chance else "short_copy"
        )
        return (
            0,
            len(item_words) - 1,
            verdict,
            1.0,
            self._has_answer(item_idx, set(words)),
        )

    def _check(
        self, item_idx: int, words: list[int]
    ) -> tuple[int, int, str, float, bool] | None:
        """Return ``(first_word, last_word, verdict, lcs_share, has_answer)``, or None if the item does not match."""
        criteria = self._criteria
        item_words = self._items.text(item_idx)
        candidate_words = set(words)
        pattern = item_words.tolist()
        n_present = sum(map(candidate_words.__contains__, pattern))
        if n_present < min(
            criteria.excerpt_words, criteria.paraphrase_share * len(pattern)
        ):
            return None
        lcs_length, end = longest_common_subsequence(pattern, words)
        lcs_share = lcs_length / len(pattern)
        if (
            lcs_share < criteria.paraphrase_share
            and lcs_length < criteria.excerpt_words
        ):
            return None
        has_answer = self._has_answer(item_idx, candidate_words)
        has_content = self._has_content(item_words, candidate_words)
        if has_content and lcs_share >= criteria.copy_share:
            verdict = "copy"
        elif has_content and has_answer and lcs_share >= criteria.paraphrase_share:
            verdict = "paraphrase"
        elif not set(_runs(pattern, criteria.excerpt_words)).isdisjoint(
            _runs(words, criteria.excerpt_words)
        ):
            verdict = "excerpt"
        else:
            return None
        _, n_words = longest_common_subsequence(pattern[::-1], words[:end][::-1])
        return end - n_words, end - 1, verdict, lcs_share, has_answer

    def _holds_closely(self, item_idx: int, words: list[int]) -> bool:
        """Return whether ``words`` contains a copy, an excerpt or a compact paraphrase of the item.

        A paraphrase must fit within twice the item's length or one passage, whichever is longer. In a wider window,
        half of a short item can occur in unrelated text by chance.
        """
        match = self._check(item_idx, words)
        n_excess = len(words) - max(2 * len(self._items.text(item_idx)), PASSAGE_WORDS)
        if not match or match[2] != "paraphrase" or n_excess <= 0:
            return bool(match)
        windows = words[: -math.ceil(n_excess / 2)], words[n_excess // 2 + 1 :]
        return any(self._holds_closely(item_idx, window) for window in windows)

    def search(self, block: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the matches in a block of documents as tuples with the ``MATCH_FIELDS`` schema."""
        passages = _Passages.of(block["text"], self._term_vectors)
        phrases = self._phrases.spans(passages.words, passages.offsets)
        phrases_with_answers = (
            (*hit, end + len(self._answers[hit[1]]) + PASSAGE_WORDS)
            for *hit, end in phrases
        )
        for text_idx, item_idx, start, end in chain(
            self._candidates(passages), phrases_with_answers
        ):
            check = self._check if self._is_long[item_idx] else self._check_phrase
            if match := check(item_idx, passages.text(text_idx)[start:end].tolist()):
                first, last, verdict, lcs_share, has_answer = match
                cosine = self._best_cosine(
                    item_idx, passages.directions_within(text_idx, start, end)
                )
                doc_key = (block[name][text_idx].as_py() for name in DOC_KEY)
                yield *doc_key, self._item_keys[
                    item_idx
                ], start + first, start + last, verdict, cosine, lcs_share, has_answer


def _search_passages(
    texts: DataFrame,
    items: pa.Table,
    latent_space: Broadcast,
    criteria: ContaminationConfig,
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)
    column_names = [field.split()[0] for field in MATCH_FIELDS.split(", ")]

    def search(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = _BenchmarkIndex(broadcast_items.value, *latent_space.value, criteria)
        for block in blocks:
            if matches := list(index.search(block)):
                yield dict(zip(column_names, zip(*matches)))

    matches_df = materialize(stream_blocks(texts, search, MATCH_FIELDS))
    broadcast_items.destroy()
    return matches_df


def _with_item_key(benchmark: DataFrame, answer_column: str | None) -> DataFrame:
    """Return the benchmark items with an ``item_key`` hash of their text and answer, so duplicates share a key."""
    answer = sanitize_text(answer_column) if answer_column else lit("")
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        sanitize_text(),
        answer.alias("answer"),
    )
    return items.withColumn("item_key", sha2(concat(sha2("text", 256), "answer"), 256))


def _find_matches(
    docs: DataFrame, items: DataFrame, criteria: ContaminationConfig
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(doc_id(), content_key(), sanitize_text())
    n_bytes = octet_length("text").cast("long") + octet_length("answer")
    with scratch_tables(spark) as store:
        distinct_items = store(
            items.filter(has_word("text"))
            .drop("item_id")
            .distinct()
            .withColumn("n_bytes", n_bytes)
        )
        n_passes = math.ceil(
            (distinct_items.agg(F.sum("n_bytes")).first()[0] or 0)
            / BENCHMARK_BYTES_PER_PASS
        )
        if not n_passes:
            return spark.createDataFrame([], MATCH_FIELDS)
        model = fit_latent_space(
            docs, distinct_items, criteria.rank, criteria.passes, criteria.seed
        )
        latent_space = spark.sparkContext.broadcast((model.idf, model.term_vectors()))
        del model
        embedded = store(
            _embed_items(
                with_position(
                    distinct_items, ["item_key"], length="n_bytes", store=store
                ),
                latent_space,
            )
        )
        boundaries = (
            pass_idx * BENCHMARK_BYTES_PER_PASS for pass_idx in range(n_passes + 1)
        )
        item_batches = (
            embedded.filter(col("position").between(low, high - 1)).toArrow()
            for low, high in pairwise(boundaries)
        )
        match_dfs = [
            _search_passages(texts, batch, latent_space, criteria)
            for batch in item_batches
            if len(batch)
        ]
    latent_space.destroy()
    release_memory()
    return reduce(DataFrame.union, match_dfs)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationConfig = ContaminationConfig(),
    answer_column: str | None = None,
) -> DataFrame:
    """Check every passage of every document against a ``benchmark`` with ``item_id`` and ``text`` columns.

    Returns one row per document with ``doc_id``, ``contaminated`` and a sorted ``matches`` array. Each match has
    ``item_id``, zero-based ``first_word`` and ``last_word``, ``verdict``, ``cosine``, ``lcs_share`` and ``has_answer``.

    Every item with at least one word is searched for; short items are reported at their first occurrence in a document.
    Null, empty and punctuation-only texts never match on either side, and long texts are never truncated. IDs may be
    null, duplicate rows get the same matches, and other columns are ignored. An empty benchmark flags no documents, and
    an empty corpus returns no rows.
    """
    items = _with_item_key(benchmark, answer_column)
    matches_df = _find_matches(docs, items, criteria).withColumn(
        "cosine", F.round("cosine", 2)
    )
    match_struct = struct("item_id", *matches_df.drop(*DOC_KEY, "item_key").columns)
    matches_df = skew_safe_join(
        matches_df, items.select("item_key", "item_id").distinct(), ["item_key"]
    )
    matches_by_doc = matches_df.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(match_struct)).alias("matches")
    )
    joined = null_safe_join(
        docs.select(doc_id(), content_key()), matches_by_doc, DOC_KEY, "left"
    )
    matches = coalesce("matches", array())
    contaminated = exists(
        matches, lambda match: ~match["verdict"].isin(list(criteria.harmless))
    )
    return joined.select(
        "doc_id", contaminated.alias("contaminated"), matches.alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationConfig = ContaminationConfig(),
    answer_column: str | None = None,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag as contaminated, preserving all columns."""
    matches_df = _find_matches(docs, _with_item_key(benchmark, answer_column), criteria)
    return anti_join_documents(
        docs, matches_df.filter(~col("verdict").isin(list(criteria.harmless)))
    )
