"""Mix sources to target weights with hash-based sampling, using only DataFrame operations and no document sort.

Each document has a deterministic pseudo-random hash, ``draw``. A source reaches its target through a number of full
passes plus the documents whose hash is below a threshold. The threshold is found by radix selection: word counts are
aggregated by source and hash prefix, and only the bucket where the budget is exhausted is refined further. Hashes do
not depend on the budget, so the sample for a smaller budget is always a subset of the sample for a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spectraloom.llm.frames import (
    doc_id,
    null_safe_join,
    sanitize_text,
    with_row_struct,
)
from spectraloom.runtime import broadcast_if_small, materialize, scratch_tables

# Hash bits resolved per histogram iteration. A source with a billion documents needs four or five iterations.
BUCKET_BITS = 8
DRAW_BITS = 56


@dataclass(frozen=True)
class Mixture:
    """Configuration for weighted source mixing.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence assigned
    cyclically to the sources in code point order, nulls last. ``budgets`` are the output sizes, as multiples of the
    corpus word count. Each document is sampled at most ``max_copies`` times; a source's shortfall is redistributed to
    the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budgets: Sequence[float] = (1.0,)
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or not self.budgets
            or min(*weights, *self.budgets, self.max_copies) < 0
        ):
            raise ValueError(
                "a mixture needs weights and budgets, and nothing in it may be negative"
            )

    def draw(self) -> Column:
        doc_hash = xxhash64(lit(self.seed), doc_id(), col("text").cast("string"))
        return shiftrightunsigned(doc_hash, 64 - DRAW_BITS).alias("draw")

    def weight(self) -> Column:
        """Return the weight expression for a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            cases = [
                when(col("source").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return coalesce(*cases, lit(0.0))
        source_index = (
            row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
        )
        return lit([float(weight) for weight in self.weights])[
            source_index % len(self.weights)
        ]


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _compute_doc_sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    word_count = regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return materialize(
        docs.select(doc_id(), _source(), mixture.draw(), word_count.alias("size"))
    )


def _allocate_budgets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate each budget across sources by weighted water-filling, using one aggregated row per source.

    Sources saturate in order of capacity per unit weight. Assuming a prefix of them is saturated gives a candidate
    level (words per unit weight) for the rest. A wrong prefix underestimates the level, so the maximum is correct.
    """
    size = col("source_size")
    weight = col("weight")
    capacity = when(weight > 0, mixture.max_copies * size).otherwise(0)
    by_budget = Window.partitionBy("budget")
    preceding = by_budget.orderBy(try_divide(capacity, weight), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_words = col("budget") * F.sum(size).over(by_budget) - zeroifnull(
        F.sum(capacity).over(preceding)
    )
    remaining_weight = F.sum(weight).over(by_budget) - zeroifnull(
        F.sum(weight).over(preceding)
    )
    target = least(capacity, weight * zeroifnull(F.max("level").over(by_budget)))
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", mixture.weight())
        .withColumn(
            "budget",
            explode(lit(sorted({float(budget) for budget in mixture.budgets}))),
        )
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .select("source", "budget", "source_size", target.alias("target"))
    )


def _refine_boundaries(
    doc_sizes: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Narrow each boundary to the sub-bucket, ``draw >> shift``, where the cumulative word count exceeds ``wanted``."""
    bucketed = doc_sizes.select(
        "source", "size", "draw", shiftright("draw", shift).alias("finer")
    )
    bucketed = bucketed.withColumn("bucket", shiftright("finer", BUCKET_BITS))
    if shift + BUCKET_BITS < DRAW_BITS:
        bucketed = null_safe_join(
            bucketed, boundaries, ["source", "bucket"], "left_semi"
        )
    histogram = bucketed.groupBy("source", "bucket", "finer").agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source", "bucket").orderBy("finer")
    ) - col("words")
    remaining_targets = boundaries.select("source", "budget", "bucket", "wanted")
    return (
        null_safe_join(
            histogram.withColumn("before", preceding_words),
            remaining_targets,
            ["source", "bucket"],
        )
        .withColumns({"wanted": col("wanted") - col("before"), "bucket": col("finer")})
        .filter((col("wanted") >= 0) & (col("wanted") < col("words")))
        .select("source", "budget", "bucket", "wanted", "words", "lowest", "highest")
    )


def _build_sampling_plan(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``passes`` and the partial-pass ``threshold`` per source and budget."""
    with scratch_tables(doc_sizes.sparkSession) as store:
        passes = zeroifnull(floor(try_divide("target", "source_size")))
        targets = store(
            _allocate_budgets(doc_sizes, mixture).withColumn("passes", passes)
        )
        remaining_words = col("target") - col("passes") * col("source_size")
        boundaries = targets.select(
            "source", "budget", lit(0).alias("bucket"), remaining_words.alias("wanted")
        )
        for shift in reversed(range(0, DRAW_BITS, BUCKET_BITS)):
            boundaries = store(
                _refine_boundaries(doc_sizes, broadcast_if_small(boundaries), shift)
            )
            if boundaries.filter(col("lowest") < col("highest")).isEmpty():
                break
        # Include the boundary document if that brings the total closer to the target.
        threshold = col("lowest") + (2 * col("wanted") > col("words")).cast("long")
        thresholds = boundaries.select("source", "budget", threshold.alias("threshold"))
        return materialize(
            null_safe_join(targets, thresholds, ["source", "budget"], "left").fillna(
                {"threshold": 0}
            )
        )


def _with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    copies = col("passes") + (col("draw") < col("threshold")).cast("long")
    return null_safe_join(df, broadcast_if_small(plan), ["source"]).withColumn(
        "copies", copies.cast("int")
    )


def mix_decisions(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per document and budget: ``doc_id, size, source_size, target, taken, copies, source, budget``.

    Sizes are word counts, and null or empty text has size 0. Documents are never truncated, so a source's total
    ``taken`` differs from its ``target`` by at most half a document. Duplicate rows are all counted and get the same
    sampling decision. Null sources and ids are treated as regular values, other columns are ignored, and empty input
    produces empty output.
    """
    doc_sizes = _compute_doc_sizes(docs, mixture)
    sampled_words = (col("copies") * col("size")).alias("taken")
    decisions = _with_copies(doc_sizes, _build_sampling_plan(doc_sizes, mixture))
    return decisions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "source",
        "budget",
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the mix for a single budget, emitting each full row ``copies`` times (see ``mix_decisions``)."""
    if len(mixture.budgets) != 1:
        raise ValueError("documents can be mixed for one budget at a time")
    decisions = _with_copies(
        with_row_struct(docs, _source(), mixture.draw()),
        _build_sampling_plan(_compute_doc_sizes(docs, mixture), mixture),
    )
    return decisions.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )
