"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed n-grams. A document's weight is its target-to-source log-likelihood ratio,
in thousandths of a nat. Gumbel top-k sampling then selects documents without replacement, in proportion to the
likelihood ratio. Weights are integers, so they do not depend on partitioning.

The texts are scanned twice and never shuffled: once to compute the bucket counts, and once to multiply each document's
counts by the bucket log ratios, which are stored as bit planes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, isnull, ln, when

from spectraloom.llm.bit_planes import SignedPlanes
from spectraloom.llm.frames import (
    DOC_KEY,
    content_key,
    doc_id,
    semi_join_documents,
    seeded_draws,
    sanitize_text,
)
from spectraloom.llm.hashed_ngrams import HashedNgrams, split_words
from spectraloom.llm.texts import Columns, map_texts, stream_blocks
from spectraloom.operators.ordering import with_position
from spectraloom.runtime import collect_bounded, run_concurrently, materialize

STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling a fraction ``share`` of the documents with at least ``min_words`` words, rounded down."""

    share: Fraction = Fraction(5, 100)
    min_words: int = 20
    seed: int = 42
    features: HashedNgrams = HashedNgrams()

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError(f"share must be between 0 and 1, not {self.share}")


def bucket_counts(docs: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count the features per hash bucket across the ``text`` column. Each task emits its partial counts once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batch_counts = (
            features.totals(split_words(batch["text"])) for batch in batches
        )
        totals = sum(batch_counts, np.zeros(features.n_buckets, np.int64))
        yield {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}

    partial_counts = stream_blocks(
        docs.select(sanitize_text()), count_partition, "bucket long, n long"
    )
    table = collect_bounded(
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")),
        features.n_buckets,
        "the buckets",
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def bucket_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's add-one smoothed target-to-source log ratio, in thousandths of a nat, rounded down."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * source_total / ((source_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(STEPS_PER_NAT * math.log(ratio)) for ratio in ratios.tolist()]
    )


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: HashedNgrams
) -> DataFrame:
    """Replace ``text`` (must be non-null) with ``n_words``, ``n_features`` and ``weight``, the summed log ratios."""
    planes = SignedPlanes.of(log_ratios)

    def compute_weights(column: pa.Array) -> Columns:
        words = split_words(column)
        n_words = np.diff(words.offsets)
        return {
            "n_words": n_words,
            "n_features": np.maximum(
                0, n_words[:, None] - np.arange(features.max_words)
            ).sum(axis=1),
            "weight": planes.dot(features.by_text(words), len(column)),
        }

    return map_texts(
        docs, compute_weights, "n_words long, n_features long, weight long"
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (seeded_draws(seed, 1)[0] + 0.5) / 2.0**32
    return floor(-STEPS_PER_NAT * ln(-ln(uniform)))


def _rank_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    features = config.features
    counts = run_concurrently(
        docs.sparkSession,
        lambda: bucket_counts(docs, features),
        lambda: bucket_counts(target, features),
    )
    weighted = compute_importance_weights(
        docs.select(doc_id(), content_key(), sanitize_text()),
        bucket_log_ratios(*counts),
        features,
    )
    scored = materialize(
        weighted.withColumn("score", col("weight") + _gumbel_noise(config.seed))
    )

    has_min_words = col("n_words") >= config.min_words
    candidates = scored.filter(has_min_words).withColumns(
        {"deficit": -col("score"), "no_id": isnull("doc_id")}
    )
    sample_size = math.floor(config.share * candidates.count())
    ranked = with_position(candidates, ["deficit", "no_id", *DOC_KEY])
    rank = when(col("position") < sample_size, col("position") + 1).alias("rank")
    return ranked.select(*scored.columns, rank).unionByName(
        scored.filter(~has_min_words), allowMissingColumns=True
    )


def importance_ranks(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for each document.

    ``rank`` is the 1-based rank of a sampled document by descending score, and is null for unsampled documents. Ties
    are broken by ascending id, nulls last. For noise generation, a null id is treated as an id with no digits.

    Null and empty texts in either corpus have no features and zero weight. Texts are never truncated. Duplicate rows
    are counted and ranked separately, and other columns are ignored. An empty target is treated as a uniform
    distribution over the buckets. If ``docs`` is empty, so is the result.
    """
    return _rank_documents(docs, target, config).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def resample_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the full rows sampled by ``importance_ranks``, including any duplicates with the same id and text."""
    sampled = _rank_documents(docs, target, config).filter(isnotnull("rank"))
    return semi_join_documents(docs, materialize(sampled.select(*DOC_KEY)))
