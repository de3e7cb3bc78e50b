"""Language models for document scoring: byte-level prediction by partial matching (PPM) and a word unigram baseline.

The PPM model is pretrained and uses escape method C with symbol exclusion (Cleary and Witten, 1984; Moffat, 1990). Each
byte is predicted from the longest context in which it was observed. A context with ``total`` observations of
``distinct`` byte values escapes to the next shorter context with probability ``distinct / (total + distinct)``, and
those values are excluded there. After an escape from the empty context, all remaining bytes are equally likely.
``BOUNDARY`` pads the initial contexts and serves as the end-of-text marker.

The context trie is stored as a DataFrame. A node's key is a 1 followed by the bytes of its path, so its parent's key is
``key >> 8``.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    log10,
    max_by,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from spectraloom.llm.event_scores import (
    MAX_BROADCAST_EVENTS,
    EventModel,
    count_events,
    score_events,
)
from spectraloom.llm.texts import Texts
from spectraloom.runtime import materialize, scratch_tables

# UTF-8 never uses this byte.
BOUNDARY = 0xFF
ALPHABET_SIZE = 256
MAX_ORDER = 6


def byte_events(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the trie key (context plus symbol) of every byte and end-of-text marker, with per-text offsets."""
    texts = Texts.of(column, lower=True)
    # Adjacent texts are separated by an end-of-text marker followed by the next text's context padding.
    stream = np.insert(texts.data, np.repeat(texts.offsets, order + 1), BOUNDARY)[1:]
    stream = np.append(stream, np.zeros(8, np.uint8))
    windows = np.ndarray(len(stream) - 8 - 2 * order, ">u8", stream, strides=1)
    text_ends = texts.offsets[1:-1] + (order + 1) * np.arange(len(texts.offsets) - 2)
    keys = np.delete(
        windows, (text_ends[:, None] + np.arange(1, order + 1)).ravel()
    ).astype(np.uint64)
    keys >>= 56 - 8 * order
    keys |= 1 << 8 * (order + 1)
    return keys.view(np.int64), texts.offsets + np.arange(len(texts.offsets))


def word_events(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes, with a zero marking the end of each text, and per-text offsets."""
    word_hashes, offsets = Texts.of(column, lower=True).hash_words()
    return np.insert(word_hashes, offsets[1:], 0).view(np.int64), offsets + np.arange(
        len(offsets)
    )


def _suffix_key(length: Column) -> Column:
    """Return the trie key for the last ``length`` bytes of the path in ``key``."""
    marker_bit = call_function("shiftleft", lit(1).cast("long"), 8 * length)
    return col("key").bitwiseAND(marker_bit - 1).bitwiseOR(marker_bit)


def _explode_suffixes(paths: DataFrame, order: int) -> DataFrame:
    exploded = paths.withColumn("length", explode(sequence(lit(1), lit(order + 1))))
    return exploded.withColumn("node", _suffix_key(col("length")))


def _build_trie(leaves: DataFrame, order: int) -> DataFrame:
    """Return one row per node with its count ``n`` and the ``total`` and ``distinct`` counts of its ``context``."""
    nodes = (
        _explode_suffixes(leaves, order)
        .groupBy(col("node").alias("key"), "length")
        .agg(F.sum("n").alias("n"))
    )
    context_window = Window.partitionBy("context")
    return nodes.withColumn("context", shiftright("key", 8)).withColumns(
        {
            "total": F.sum("n").over(context_window),
            "distinct": count("*").over(context_window),
        }
    )


def _escape_weights(trie: DataFrame) -> DataFrame:
    """Compute log10(escape probability / backoff probability mass remaining after exclusion) for each context.

    Any byte observed in a context is also observed in all its suffixes, so only the context's own bytes are excluded.
    """
    mass = col("total") + col("distinct")
    backoff_nodes = trie.select(
        col("key").alias("suffix"),
        col("n").alias("excluded"),
        mass.alias("shorter_mass"),
    )
    joined = trie.withColumn("suffix", _suffix_key(col("length") - 1)).join(
        backoff_nodes, "suffix", "left"
    )
    escape_prob = F.max(col("distinct") / mass)
    remaining_prob = (F.max("shorter_mass") - F.sum("excluded")) / F.max("shorter_mass")
    by_context = joined.fillna({"excluded": 1, "shorter_mass": ALPHABET_SIZE}).groupBy(
        "context"
    )
    return by_context.agg(log10(escape_prob / remaining_prob).alias("log_escape"))


def train_ppm(docs: DataFrame, order: int = 4) -> EventModel:
    """Train a PPM model by counting each byte in all its contexts of up to ``order`` bytes, after lowercasing A-Z."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    extract_events = partial(byte_events, order=order)
    log_p = log10(col("n") / (col("total") + col("distinct"))).alias("log_p")
    with scratch_tables(docs.sparkSession) as store:
        trie = store(_build_trie(count_events(docs, extract_events), order))
        nodes = materialize(trie.select("key", "length", "n", log_p))
        escapes = materialize(_escape_weights(trie))

    def estimate_log_probs(paths: DataFrame) -> DataFrame:
        suffixes = _explode_suffixes(paths, order).join(
            nodes.select(col("key").alias("node"), "log_p"), "node", "left"
        )
        suffixes = suffixes.withColumn("context", shiftright("node", 8)).join(
            escapes, "context", "left"
        )
        log_match = max_by("log_p", when(isnotnull("log_p"), col("length")))
        log_escape = zeroifnull(F.sum(when(isnull("log_p"), col("log_escape"))))
        return suffixes.groupBy("key").agg(
            (log_escape + coalesce(log_match, lit(-math.log10(ALPHABET_SIZE)))).alias(
                "log_p"
            )
        )

    return EventModel(
        extract_events,
        nodes.filter(col("length") == order + 1).drop("length"),
        estimate_log_probs,
    )


def train_unigrams(docs: DataFrame) -> tuple[EventModel, int]:
    """Train an add-one smoothed unigram model over words and end-of-text markers.

    Out-of-vocabulary words share a single pseudocount. Returns the model and the number of training tokens.
    """
    counts = materialize(count_events(docs, word_events))
    n_tokens, n_distinct = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
    normalizer = n_tokens + n_distinct + 1
    vocab = counts.withColumn("log_p", log10((col("n") + 1) / normalizer))
    return (
        EventModel(
            word_events,
            vocab,
            lambda keys: keys.withColumn("log_p", lit(math.log10(1 / normalizer))),
        ),
        n_tokens,
    )


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    order: int = 4,
    max_broadcast_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Score each document with PPM and unigram models fitted on the ``training`` documents.

    ``score`` is the PPM log10 probability of the text, including its end-of-text marker, and ``bits_per_byte`` is the
    corresponding code length per predicted symbol. The unigram baseline provides ``n_tokens``, ``n_known``,
    ``train_tokens`` and ``base_score``.

    A null or empty text consists of only the end-of-text marker. Texts are never truncated. Duplicate rows are counted
    and scored separately, ids may be null, and other columns are ignored. If ``docs`` is empty, so is the result. If
    ``training`` is empty, every byte costs eight bits.
    """
    unigrams, n_tokens = train_unigrams(training)
    return score_events(
        docs,
        {"words": unigrams, "bytes": train_ppm(training, order)},
        max_broadcast_events,
    ).select(
        "doc_id",
        col("words.n_events").alias("n_tokens"),
        col("words.n_seen").alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        col("words.log_p").alias("base_score"),
        col("bytes.log_p").alias("score"),
        (-col("bytes.log_p") / col("bytes.n_events") / math.log10(2)).alias(
            "bits_per_byte"
        ),
    )
