"""Latent semantic analysis of passages using a distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

The matrix ``A`` has one L2-normalized TF-IDF row per corpus passage and a fixed number of columns, assigned to words by
feature hashing. It is never materialized. Each pass multiplies a tall-skinny basis by ``A.T @ A``, batch by batch within
each partition. Only that product, whose size is independent of the corpus, leaves the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from spectraloom.llm.arrays import (
    chunk_lists,
    from_binary,
    lengths_to_offsets,
    parent_indices,
    ranges,
    release_memory,
    run_starts,
    splitmix64,
    to_binary,
)
from spectraloom.llm.frames import sanitize_text
from spectraloom.llm.texts import (
    NON_ALPHANUMERIC,
    Columns,
    Texts,
    map_texts,
    stream_blocks,
)
from spectraloom.runtime import collect_bounded, scratch_tables

TERM_BITS = 15
N_TERMS = 2**TERM_BITS
PASSAGE_WORDS = 32
OVERSAMPLING = 8
MIN_QUERY_WEIGHT = 100

TERMS_PER_SLICE = 128
ROWS_IN_CACHE = 1024

# Code point ranges, end exclusive. Latin-1 symbols, plus general, East Asian and full-width punctuation:
PUNCTUATION_RANGES = [
    (0x80, 0xC0),
    (0x2000, 0x2040),
    (0x3000, 0x3005),
    (0x3008, 0x3021),
    (0x30FB, 0x30FC),
    (0xFF01, 0xFF10),
]
PUNCTUATION_RANGES += [(0xFF1A, 0xFF21), (0xFF3B, 0xFF41), (0xFF5B, 0xFF66)]
# Scripts without spaces between words: Thai to Myanmar, Khmer, kana, and the Han character blocks.
UNSPACED_SCRIPT_RANGES = [
    (0xE00, 0x10A0),
    (0x1780, 0x1800),
    (0x3005, 0x3008),
    (0x3040, 0x30FB),
    (0x30FC, 0x3100),
    (0x3400, 0xA000),
]
UNSPACED_SCRIPT_RANGES += [(0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x20000, 0x40000)]


def _in_ranges(code_points: np.ndarray, intervals: list[tuple[int, int]]) -> np.ndarray:
    return np.searchsorted(np.ravel(intervals), code_points, "right") % 2 == 1


def extract_word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, ignoring case and punctuation, and per-text offsets into the hashes.

    Scripts without spaces are tokenized into overlapping character bigrams. An isolated character is its own token.
    """
    texts = Texts.of(pc.utf8_lower(column))
    is_separator, (starts, n_bytes, code_points) = (
        texts.flag(NON_ALPHANUMERIC).copy(),
        texts.wide_characters(),
    )
    is_punctuation = _in_ranges(code_points, PUNCTUATION_RANGES)
    is_unspaced = _in_ranges(code_points, UNSPACED_SCRIPT_RANGES)
    is_separator[ranges(starts[is_punctuation], n_bytes[is_punctuation])] = True
    char_starts = starts[is_unspaced]
    hashes, starts = texts.hash_runs(
        is_separator,
        np.concatenate(
            [texts.offsets, char_starts, char_starts + n_bytes[is_unspaced]]
        ),
    )

    token_indices = starts.searchsorted(char_starts)
    text_indices = texts.offsets.searchsorted(char_starts, "right")
    bigram_starts = token_indices[:-1][
        (np.diff(token_indices) == 1) & (np.diff(text_indices) == 0)
    ]
    hashes[bigram_starts] = (
        splitmix64(hashes[bigram_starts]) + hashes[bigram_starts + 1]
    )
    trailing_indices = bigram_starts[np.diff(bigram_starts, append=-1) != 1] + 1
    return np.delete(hashes, trailing_indices), np.delete(
        starts, trailing_indices
    ).searchsorted(texts.offsets)


def has_word(column: str) -> Column:
    """Return whether ``extract_word_hashes`` would find at least one word in the text."""
    punctuation = "".join(
        rf"\x{{{start:X}}}-\x{{{end - 1:X}}}" for start, end in PUNCTUATION_RANGES
    )
    return col(column).rlike(rf"[0-9A-Za-z]|[^\x00-\x7F{punctuation}]")


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - TERM_BITS)).astype(np.uint16)


def sum_rows(
    matrix: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows selected by each list of indices. Equivalent to multiplying a sparse count matrix by ``matrix``."""
    lengths = np.diff(offsets)
    sums = np.zeros((len(lengths), matrix.shape[1]), matrix.dtype)
    order = np.argsort(lengths, kind="stable")
    for group_start, group_end in pairwise(
        [*np.flatnonzero(run_starts(lengths[order])), len(order)]
    ):
        positions = np.arange(lengths[order[group_start]])[:, None]
        batch_size = max(1, ROWS_IN_CACHE // max(1, len(positions)))
        group_indices = indices[offsets[order[group_start:group_end]] + positions]
        for start in range(0, group_end - group_start, batch_size):
            rows = order[group_start:group_end][start : start + batch_size]
            for pos in range(0, len(positions), ROWS_IN_CACHE):
                sums[rows] += matrix.take(
                    group_indices[
                        pos : pos + ROWS_IN_CACHE, start : start + batch_size
                    ],
                    0,
                ).sum(axis=0)
    return sums


def term_counts(
    terms: np.ndarray, passage_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-passage term frequencies as parallel arrays of passage index, term and count."""
    keys, counts = np.unique(
        parent_indices(passage_offsets) << TERM_BITS | terms, return_counts=True
    )
    return keys >> TERM_BITS, keys & (N_TERMS - 1), counts


@dataclass(frozen=True)
class LatentSpace:
    """Fitted LSA model: passage-level IDF per term and the leading right singular vectors and values of ``A``."""

    idf: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray
    query_weight: float

    def term_vectors(self) -> np.ndarray:
        """Return the vector that each occurrence of a term contributes to a passage embedding.

        Components with the magnitude of one query passage get the highest weight. Larger ones, such as a component for
        a language, are divided by their singular value. Smaller ones are damped so that the words surrounding a query
        do not dominate the embedding.
        """
        return (
            self.idf[:, None]
            * self.vectors
            * (self.singular_values / (self.singular_values**2 + self.query_weight))
        )


def _term_lists(docs: DataFrame, is_query: bool) -> DataFrame:
    def encode_terms(column: pa.Array) -> Columns:
        hashes, offsets = extract_word_hashes(column)
        return {"terms": to_binary(hashes_to_terms(hashes), offsets)}

    return map_texts(
        docs.select(lit(is_query).alias("is_query"), sanitize_text()),
        encode_terms,
        "terms binary",
    )


def _unpack_passages(
    block: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's terms, its passage offsets, and a mask of the query passages."""
    terms, offsets = from_binary(block["terms"], np.uint16)
    passage_offsets, passage_counts = chunk_lists(offsets, PASSAGE_WORDS)
    return (
        terms,
        passage_offsets,
        np.repeat(block["is_query"].to_numpy(zero_copy_only=False), passage_counts),
    )


def _passage_frequencies(term_lists: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return the number of passages containing each term, and the total corpus and query passage counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(N_TERMS + 2, np.int64)
        for terms, passage_offsets, is_query in map(_unpack_passages, batches):
            counts += np.bincount(
                np.append(term_counts(terms, passage_offsets)[1], N_TERMS + is_query),
                minlength=len(counts),
            )
        yield {"index": np.flatnonzero(counts), "n": counts[counts > 0]}

    aggregated = (
        stream_blocks(term_lists, count_partition, "index long, n long", "terms")
        .groupBy("index")
        .sum("n")
    )
    indices, totals = collect_bounded(
        aggregated, N_TERMS + 2, "the frequencies of terms"
    ).columns
    counts = np.zeros(N_TERMS + 2, np.int64)
    counts[indices.to_numpy()] = totals.to_numpy()
    return counts[:N_TERMS], *counts[N_TERMS:].tolist()


def _gram_product(
    term_lists: DataFrame, idf: np.ndarray, query_weight: float, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``."""
    broadcast_basis = term_lists.sparkSession.sparkContext.broadcast(
        idf[:, None] * basis
    )
    shape = basis.shape
    n_slices = N_TERMS // TERMS_PER_SLICE

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        product = np.zeros(shape, np.float32)
        for terms, passage_offsets, is_query in map(_unpack_passages, batches):
            passage_ids, term_ids, counts = term_counts(terms, passage_offsets)
            scales = np.where(is_query, query_weight, 1) / np.bincount(
                passage_ids, np.square(counts * idf[term_ids])
            )
            projections = sum_rows(broadcast_basis.value, terms, passage_offsets)
            projections *= scales.astype(np.float32)[:, None]
            passages_by_term = parent_indices(passage_offsets)[
                np.argsort(terms, kind="stable")
            ]
            product += sum_rows(
                projections,
                passages_by_term,
                lengths_to_offsets(np.bincount(terms, minlength=N_TERMS)),
            )
        offsets = np.arange(n_slices + 1) * (product.size // n_slices)
        yield {
            "slice": np.arange(n_slices),
            "values": to_binary(product.ravel(), offsets),
        }

    def sum_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            from_binary(batch["values"], np.float32)[0].reshape(len(batch), -1).sum(0)
            for batch in batches
        )
        yield pa.record_batch({"slice": [key[0].as_py()], "values": [total.tobytes()]})

    schema = "slice long, values binary"
    slices = (
        stream_blocks(term_lists, multiply_partition, schema, "terms")
        .groupBy("slice")
        .applyInArrow(sum_partials, schema)
        .toArrow()
    )
    broadcast_basis.destroy()
    product = np.empty(shape, np.float32)
    for slice_index, values in zip(*slices.columns):
        product.reshape(n_slices, -1)[slice_index.as_py()] = np.frombuffer(
            values.as_buffer(), np.float32
        )
    product *= idf[:, None]
    return product


def _orthonormalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left singular vectors and values of a tall-skinny matrix, dropping numerically negligible ones."""
    chunks = (
        chunk.astype(np.float64) for chunk in np.split(matrix, N_TERMS // ROWS_IN_CACHE)
    )
    eigvals, eigvecs = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    significant_indices = np.flatnonzero(eigvals > 1e-9 * eigvals[-1])[::-1]
    singular_values = np.sqrt(eigvals[significant_indices])
    return matrix @ (eigvecs[:, significant_indices] / singular_values).astype(
        np.float32
    ), singular_values.astype(np.float32)


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, rank: int, passes: int, seed: int
) -> LatentSpace:
    """Fit a truncated SVD on the passages of ``corpus`` and ``queries``. At least one text must contain a word.

    The few ``queries`` are upweighted so that their total weight is at least that of the corpus. Otherwise their terms
    would have a negligible effect on the fit. Each pass after the first is a power iteration.
    """
    spark = corpus.sparkSession
    with scratch_tables(spark) as store:
        term_lists = store(_term_lists(corpus, False).union(_term_lists(queries, True)))
        frequencies, n_corpus, n_queries = _passage_frequencies(term_lists)
        idf = np.log((n_corpus + n_queries + 1) / (frequencies + 0.5)).astype(
            np.float32
        )
        query_weight = max(MIN_QUERY_WEIGHT, n_corpus / max(1, n_queries))
        # Each task emits a full-size partial product, so cap the partition count at the available parallelism.
        term_lists = term_lists.coalesce(spark.sparkContext.defaultParallelism)
        product = np.random.default_rng(seed).standard_normal(
            (N_TERMS, rank + OVERSAMPLING), np.float32
        )
        for _ in range(passes):
            basis, _ = _orthonormalize(product)
            del product
            release_memory()
            product = _gram_product(term_lists, idf, query_weight, basis)
    # Nystrom approximation: A.T @ A ~= F @ F.T, where F is product times the inverse square root of basis.T @ product.
    eigvals, eigvecs = np.linalg.eigh((basis.T @ product).astype(np.float64))
    is_significant = eigvals > 1e-5 * eigvals[-1]
    vectors, singular_values = _orthonormalize(
        product
        @ (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])).astype(
            np.float32
        )
    )
    return LatentSpace(idf, vectors[:, :rank], singular_values[:rank], query_weight)
