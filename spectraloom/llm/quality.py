"""Quality filtering: reject documents whose statistics are outliers for their language and source."""

import string
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, sqrt, when

from spectraloom.llm.arrays import factorize, list_sums, parent_indices
from spectraloom.llm.frames import (
    content_key,
    doc_id,
    sanitize_text,
    anti_join_documents,
)
from spectraloom.llm.mcd import (
    chi_square_quantile,
    fit_mcd,
    shrink_to_prior,
    squared_distance,
)
from spectraloom.llm.texts import WHITESPACE, Columns, TextSegments, Texts, map_texts
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.runtime import broadcast_if_small, materialize, scratch_tables

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SHORT_WORD_CHARS = 3
MAX_BROADCAST_MODELS = 50_000

# Byte values counted for each statistic. Every UTF-8 code point has exactly one byte outside 0x80-0xBF.
BYTE_COUNTS = {
    "word_chars": bytes(
        code
        for code in range(256)
        if code not in WHITESPACE and not 0x80 <= code < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": b".,;:!?",
}
# Unicode categories counted for non-ASCII characters.
CATEGORIES = {"n_capitals": "Lu", "n_digits": "Nd", "n_punctuation": "Po"}
STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_short_words", "n_capitals", "n_digits", "n_punctuation"),
)

# Feature expressions and their minimum meaningful deviations. Ratios use the arcsine square root transform to
# stabilize variance. The line count is smoothed with a pseudocount, as one duplicate in two lines is weak evidence.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_short_words / n_words))": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_digits / word_chars))": 0.07,
    "asin(sqrt(n_punctuation / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / (n_lines + 4)))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.14,
}

# Grouping keys for a document's peer group, and for the broader group used as its shrinkage prior.
PEER_GROUP_KEYS = (("lang", "source"), ("lang",))
_CONTENT_COLUMNS = ("text", "lang", "source")


def _count_lines(texts: Texts, words: TextSegments) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = texts.split(b"\n")
    n_texts = len(texts.offsets) - 1
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.starts + lines.lengths
    )
    _, distinct_keys = factorize(
        (lines.ids.astype(np.int64) * n_texts + parent_indices(lines.offsets))[has_word]
    )
    n_lines = list_sums(has_word, lines.offsets)
    return n_lines, n_lines - np.bincount(distinct_keys % n_texts, minlength=n_texts)


def _count_repeated_words(words: TextSegments) -> np.ndarray:
    """Count the words in each text that are covered by a trigram occurring more than once in that text."""
    text_ids = parent_indices(words.offsets)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids, _ = factorize(
        (text_ids[starts] * vocab_size + words.ids[starts]) * vocab_size
        + words.ids[starts + 1]
    )
    trigram_ids, _ = factorize(
        bigram_ids.astype(np.int64) * vocab_size + words.ids[starts + 2]
    )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return list_sums(is_repeated, words.offsets)


def text_statistics(column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words = texts.split()
    n_lines, n_dup_lines = _count_lines(texts, words)
    counts = {
        name: texts.count(byte_values) for name, byte_values in BYTE_COUNTS.items()
    }
    starts, n_bytes, code_points = texts.wide_characters()
    ids, distinct = factorize(code_points)
    categories = np.array(
        [unicodedata.category(chr(code_point)) for code_point in distinct.tolist()],
        "U2",
    )
    for name, category in CATEGORIES.items():
        counts[name] += list_sums(
            (categories == category)[ids], starts.searchsorted(texts.offsets)
        )
    extra_bytes = np.bincount(
        words.starts.searchsorted(starts, "right") - 1, n_bytes - 1, len(words.starts)
    )
    return counts | {
        "n_words": np.diff(words.offsets),
        "n_short_words": list_sums(
            words.lengths - extra_bytes <= SHORT_WORD_CHARS, words.offsets
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
    }


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _build_peer_models(
    samples: DataFrame, estimates: DataFrame, language_weight: float
) -> DataFrame:
    """For each ``groups`` pair, shrink the peer group's estimate toward its language-level prior."""
    shrinkage = (language_weight / (language_weight + count("*"))).alias("pull")
    sources = (
        samples.groupBy("groups")
        .agg(shrinkage)
        .selectExpr("*", "groups[0] AS group", "groups[1] AS language")
    )
    priors = estimates.toDF("language", "prior_center", "prior_whitening")
    return shrink_to_prior(
        skew_safe_join(sources.join(estimates, "group"), priors, ["language"]),
        len(FEATURES),
    )


def _score_quality(
    docs: DataFrame, false_alarm_rate: float, language_weight: float
) -> DataFrame:
    group_keys = array(*map(content_key, PEER_GROUP_KEYS)).alias("groups")
    keyed_docs = docs.select(
        doc_id(), content_key(_CONTENT_COLUMNS), group_keys, sanitize_text()
    )
    doc_stats = materialize(
        map_texts(
            keyed_docs,
            text_statistics,
            ", ".join(f"{name} long" for name in STATISTICS),
        )
    )
    feature_vector = when(~_fails_base_rules(), array(*map(expr, FEATURES)))
    doc_features = doc_stats.withColumns(
        {"base_failed": _fails_base_rules(), "point": feature_vector}
    )

    with scratch_tables(docs.sparkSession) as store:
        # Deduplicate before fitting so that a heavily duplicated text cannot dominate its group's estimate.
        samples = store(
            doc_features.filter(~col("base_failed"))
            .select("groups", "point")
            .distinct()
        )
        estimates = fit_mcd(
            store(samples.select(explode("groups").alias("group"), "point")),
            list(FEATURES.values()),
        )
        models = materialize(_build_peer_models(samples, estimates, language_weight))

    max_distance = chi_square_quantile(1 - false_alarm_rate, len(FEATURES)) ** 0.5
    return (
        doc_features.join(
            broadcast_if_small(models, MAX_BROADCAST_MODELS), "groups", "left"
        )
        .withColumn("distance", sqrt(squared_distance(len(FEATURES))))
        .withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))
    )


def assess_quality(
    docs: DataFrame, false_alarm_rate: float = 1e-7, language_weight: float = 3
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` for each document.

    A text fails the base rules if it has fewer than 50 words (including null and empty text) or if more than half of
    its words are in repeated trigrams. All other texts are converted to ``FEATURES`` vectors without truncation. A
    document is rejected if its Mahalanobis distance from the robust estimate for its language and source is above the
    threshold that normally distributed data exceeds with probability ``false_alarm_rate``.

    The same shrinkage rule applies to groups of every size: the language-level estimate contributes
    ``language_weight`` pseudo-observations to each source's estimate. A source with one or two documents is therefore
    scored mostly against its language, and no document is scored against another language. The only document in a
    language has distance 0. Null languages and sources are treated as regular values, duplicate rows get the same
    result, other columns are ignored, and empty input produces empty output.
    """
    scored = _score_quality(docs, false_alarm_rate, language_weight)
    return scored.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def drop_low_quality(
    docs: DataFrame, false_alarm_rate: float = 1e-7, language_weight: float = 3
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    rejected = _score_quality(docs, false_alarm_rate, language_weight).filter(
        ~col("kept")
    )
    return anti_join_documents(docs, rejected, _CONTENT_COLUMNS)
