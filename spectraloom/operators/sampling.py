"""Seeded samples and splits of an exact size.

Randomness comes from a hash of the seed and the row key, so sampling is independent of row order
and partitioning, and is deterministic across task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from spectraloom.functions.numeric import any_of
from spectraloom.layout import HOLDOUT_FRACTION, SEED
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.ordering import with_position
from spectraloom.runtime import collect_bounded, materialize, scratch_tables

MAX_GROUPS = 64

# Number of hash bits still unresolved after each pass of the threshold search.
_UNRESOLVED_BITS = (50, 36, 22, 8, 0)
_MAX_CELLS = 2**14


def sampling_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit hash of the row key. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def sample_rows(
    df: DataFrame, keys: Sequence[str], n_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample ``n_rows`` rows without replacement, or all if there are fewer, using a top-k instead of a full sort."""
    return df.orderBy(sampling_hash(keys, seed, "draw"), *keys).limit(n_rows)


def split_into_batches(
    df: DataFrame, keys: Sequence[str], n_batches: int
) -> list[DataFrame]:
    """Hash-partition rows into batches of roughly equal size, each readable without scanning the others."""
    if n_batches <= 1:
        return [df] * n_batches
    batched = df.withColumn(
        "portion", pmod(sampling_hash(keys, 0, "portion"), n_batches)
    )
    staged = materialize(batched.hint("rebalance", "portion"), ["portion"])
    return [
        staged.where(col("portion") == batch_idx).drop("portion")
        for batch_idx in range(n_batches)
    ]


def _find_hash_thresholds(hashed_df: DataFrame, fraction: Fraction) -> dict[str, int]:
    """Return the ceil(fraction * n)-th smallest hash (``lot``) per ``group``, omitting groups that select no rows."""
    thresholds = {}
    remaining_counts = {}
    candidates = hashed_df
    for bits in _UNRESOLVED_BITS:
        bin_id = shiftright("lot", bits)
        histogram = candidates.groupBy("group", bin_id.alias("cell")).agg(
            count("*").alias("size"), F.max("lot").alias("highest")
        )
        table = collect_bounded(
            histogram, MAX_GROUPS * _MAX_CELLS, "the histogram of a split"
        )
        unresolved_bins = []
        for group, bins in table.sort_by("cell").to_pandas().groupby("group"):
            cumulative_counts = bins["size"].to_numpy().cumsum()
            target_count = remaining_counts.get(
                group, math.ceil(fraction * int(cumulative_counts[-1]))
            )
            last_idx = int(np.searchsorted(cumulative_counts, target_count))
            if cumulative_counts[last_idx] == target_count:
                thresholds[group] = int(bins["highest"].iloc[last_idx])
            elif target_count:
                # The threshold falls inside this bin, so refine it in the next pass.
                unresolved_bins.append(
                    (col("group") == group)
                    & (bin_id == int(bins["cell"].iloc[last_idx]))
                )
                remaining_counts[group] = target_count - int(
                    cumulative_counts[last_idx] - bins["size"].iloc[last_idx]
                )
        if not unresolved_bins:
            return thresholds
        candidates = hashed_df.where(any_of(unresolved_bins))
    raise ValueError("cannot split exactly: several rows at the cut have the same key")


def exact_sample_condition(
    df: DataFrame, row_hash: Column, fraction: Fraction, within: str | None = None
) -> Column:
    """Return a condition that selects exactly ceil(fraction * n) of each group's n rows.

    Instead of sorting, this searches for the hash threshold using fixed-size histograms: one pass
    over the keys for thousands of rows, three or four for billions. The rows themselves are never
    shuffled. A smaller fraction selects a subset of what a larger one selects.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be between 0 and 1, not {fraction}")
    group = col(within) if within else lit("all")
    thresholds = _find_hash_thresholds(
        df.select(group.alias("group"), row_hash.alias("lot")), fraction
    )
    return any_of(
        (row_hash <= cutoff) & (group == name) if within else row_hash <= cutoff
        for name, cutoff in thresholds.items()
    )


def with_split(
    df: DataFrame,
    keys: Sequence[str],
    within: str | None = None,
    test_fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ceil(test_fraction * n) rows of each group, otherwise 'train'.

    ``keys`` must uniquely identify a row. They are scanned several times, so pass a materialized table.
    """
    is_test = exact_sample_condition(
        df, sampling_hash(keys, seed, "test"), test_fraction, within
    )
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def is_validation(
    df: DataFrame, keys: Sequence[str], within: str | None = None, seed: int = SEED
) -> Column:
    """Return a condition that selects a deterministic 20% validation set from the training rows."""
    return exact_sample_condition(
        df, sampling_hash(keys, seed, "validation"), HOLDOUT_FRACTION, within
    )


def with_validation(
    df: DataFrame, keys: Sequence[str], group_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a ``held_out`` flag for the rows that ``is_validation`` selects, supporting any number of groups.

    Thresholds are kept in a DataFrame and found by ranking only the hashes, so no group has to fit in a single task.
    """
    row_hash = sampling_hash(keys, seed, "validation")
    n_held_out = expr(
        f"(count(*) * {HOLDOUT_FRACTION.numerator} + {HOLDOUT_FRACTION.denominator - 1}) div {HOLDOUT_FRACTION.denominator}"
    )
    with scratch_tables(df.sparkSession) as store:
        ranked = with_position(
            df.select(*group_cols, row_hash.alias("_cut")),
            ["_cut"],
            within=group_cols,
            store=store,
        )
        threshold_positions = ranked.groupBy(*group_cols).agg(
            (n_held_out - 1).alias("position")
        )
        thresholds = materialize(
            ranked.join(threshold_positions, [*group_cols, "position"]).drop("position")
        )
    return (
        skew_safe_join(df, thresholds, group_cols)
        .withColumn("held_out", row_hash <= col("_cut"))
        .drop("_cut")
    )
