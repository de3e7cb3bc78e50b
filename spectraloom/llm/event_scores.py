"""Count events in texts, and score texts with an arbitrarily large model of per-event log probabilities.

Events with a relative frequency of at least ``1 / MAX_BROADCAST_EVENTS`` are broadcast and looked up map-side, since
there can be at most ``MAX_BROADCAST_EVENTS`` of them. All other events are looked up with a join. Hot keys are never
shuffled, and the model never has to fit on a single machine.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from spectraloom.llm.arrays import factorize, to_list_array, list_sums, partial_sums
from spectraloom.llm.frames import doc_id, sanitize_text
from spectraloom.llm.texts import Columns, map_texts, stream_blocks
from spectraloom.runtime import materialize

MAX_BROADCAST_EVENTS = 2_000_000
COUNTERS_PER_TASK = 2_000_000

# Maps texts to a flat array of 64-bit event keys and each text's offsets into that array.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class EventModel:
    """``seen`` is a materialized table of ``key, n, log_p``. ``estimate`` adds ``log_p`` to a table of unseen keys."""

    events: EventExtractor
    seen: DataFrame
    estimate: Callable[[DataFrame], DataFrame]


def count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Return event counts over all texts as ``key, n``. Each task pre-aggregates its counts before the shuffle."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block_counts = (
            np.unique(extract_events(block["text"])[0], return_counts=True)
            for block in blocks
        )
        return (
            {"key": keys, "n": counts}
            for keys, counts in partial_sums(block_counts, COUNTERS_PER_TASK)
        )

    return (
        stream_blocks(docs.select(sanitize_text()), count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _collect_frequent_events(
    seen: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted keys and ``log_p`` for events with relative frequency >= ``1 / limit``, then a NaN sentinel."""
    (total,) = seen.agg(zeroifnull(F.sum("n"))).first()
    frequent = (
        seen.filter(col("n") * float(limit) >= total)
        .select("key", "log_p")
        .toArrow()
        .sort_by("key")
    )
    return np.append(frequent["key"].to_numpy(), np.iinfo(np.int64).max), np.append(
        frequent["log_p"].to_numpy(), np.nan
    )


def _look_up(
    keys: np.ndarray, offsets: np.ndarray, lookup: tuple[np.ndarray, np.ndarray]
) -> pa.Array:
    ids, distinct_keys = factorize(keys)
    order = np.argsort(distinct_keys)
    positions = np.empty_like(order)
    positions[order] = np.searchsorted(lookup[0], distinct_keys[order])
    log_p = np.where(
        lookup[0][positions] == distinct_keys, lookup[1][positions], np.nan
    )[ids]
    rare_indices = np.flatnonzero(np.isnan(log_p))
    log_p[rare_indices] = 0
    fields = [
        np.diff(offsets),
        list_sums(log_p, offsets),
        to_list_array(keys[rare_indices], np.searchsorted(rare_indices, offsets)),
    ]
    return pa.StructArray.from_arrays(fields, ["n_events", "log_p", "rare"])


def score_events(
    docs: DataFrame,
    models: Mapping[str, EventModel],
    max_broadcast_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Return each document's ``doc_id`` and a struct of ``n_events, n_seen, log_p`` named after each model."""
    sc = docs.sparkSession.sparkContext
    lookups = {
        name: (
            model.events,
            sc.broadcast(_collect_frequent_events(model.seen, max_broadcast_events)),
        )
        for name, model in models.items()
    }

    def score_frequent_events(texts: pa.Array) -> Columns:
        return {
            name: _look_up(*extract_events(texts), lookup.value)
            for name, (extract_events, lookup) in lookups.items()
        }

    schema = ", ".join(
        f"{name} struct<n_events: long, log_p: double, rare: array<long>>"
        for name in models
    )
    partial_scores = map_texts(
        docs.select(doc_id(), sanitize_text()), score_frequent_events, schema
    )
    scored = partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    for name, model in models.items():
        rare_events = partial_scores.select("row", explode(f"{name}.rare").alias("key"))
        unseen = model.estimate(
            rare_events.select("key").distinct().join(model.seen, "key", "left_anti")
        )
        log_probs = model.seen.unionByName(unseen.withColumn("n", lit(0)))
        sums = struct(
            F.sum("log_p").alias("log_p"), count_if(col("n") == 0).alias("n_unseen")
        )
        total = struct(
            col(f"{name}.n_events").alias("n_events"),
            (col(f"{name}.n_events") - zeroifnull("rest.n_unseen")).alias("n_seen"),
            (col(f"{name}.log_p") + zeroifnull("rest.log_p")).alias("log_p"),
        )
        rare_scores = (
            rare_events.join(log_probs, "key").groupBy("row").agg(sums.alias("rest"))
        )
        scored = (
            scored.join(rare_scores, "row", "left").withColumn(name, total).drop("rest")
        )
    return scored.drop("row")
