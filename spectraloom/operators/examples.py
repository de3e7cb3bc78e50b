"""Training examples: parameter rows joined with complete log spectra, and their statistics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from spectraloom.functions import curves
from spectraloom.functions.matrices import NewColumns, curves_to_matrix, map_blocks
from spectraloom.functions.numeric import population_std

ROW_KEY = ["row_id", "kind", "split"]


def get_valid_examples(
    params: DataFrame, spectra: DataFrame, n_modes: int
) -> DataFrame:
    """Join parameter rows with the spectrum rows that are finite at every mode."""
    return params.join(
        spectra.filter(curves.is_complete("log_values", n_modes)), ROW_KEY
    )


def diagnose_rows(params: DataFrame, spectra: DataFrame, n_modes: int) -> DataFrame:
    """Return the failure ``reason`` (null if valid) and ``n_bad_values`` for every row key in either table.

    Spectra are reduced to two scalars before the join, so no array is shuffled.
    """
    n_bad = when(curves.is_complete("log_values", n_modes), 0).otherwise(
        curves.count_non_finite("log_values")
    )
    spectrum_stats = spectra.select(
        *ROW_KEY,
        coalesce(curves.length("log_values"), lit(-1)).alias("length"),
        n_bad.alias("n_bad_values"),
    )
    reason = (
        when(col("length").isNull(), "no_spectrum")
        .when(col("has_params").isNull(), "no_params")
        .when(col("length") != n_modes, "wrong_length")
        .when(col("n_bad_values") > 0, "non_finite")
    )
    return (
        params.select(*ROW_KEY, lit(True).alias("has_params"))
        .join(spectrum_stats, ROW_KEY, "full")
        .select(*ROW_KEY, reason.alias("reason"), "n_bad_values")
    )


def compute_slot_statistics(examples: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Compute summary statistics for every input and every mode, per kind, in one pass.

    Within a kind, rows are keyed by ``side`` ('input' or 'output') and ``slot_idx``. Each has ``n_examples``,
    ``mean_value``, the population ``std_value`` and the ``covariances`` with each input. Partial
    aggregation keeps the shuffle size independent of the number of examples.
    """
    slots = examples.select(
        "kind",
        *inputs,
        posexplode(curves.prepend_parameters("log_values", inputs)).alias(
            "slot", "value"
        ),
    )
    is_input = col("slot") < len(inputs)
    return (
        slots.groupBy("kind", "slot")
        .agg(
            when(is_input, "input").otherwise("output").alias("side"),
            when(is_input, col("slot"))
            .otherwise(col("slot") - len(inputs))
            .alias("slot_idx"),
            count("*").alias("n_examples"),
            greatest(F.min("value"), least(F.max("value"), avg("value"))).alias(
                "mean_value"
            ),
            population_std("value").alias("std_value"),
            array(*[covar_pop(name, "value") for name in inputs]).alias("covariances"),
        )
        .drop("slot")
    )


def standardize(
    examples: DataFrame, statistics: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Standardize examples into ``inputs`` and ``targets`` using the per-kind output of ``compute_slot_statistics``.

    Slots with zero variance are centred but not scaled. Kinds without statistics are dropped.
    """
    divisor = when(col("std_value") > 0, col("std_value")).otherwise(1.0)
    scaler = struct("slot_idx", "mean_value", divisor.alias("divisor"))
    scalers = statistics.groupBy("kind").agg(
        *[
            sort_array(collect_list(when(col("side") == side, scaler))).alias(side)
            for side in ("input", "output")
        ]
    )

    def scale(values: Column, side: str) -> Column:
        return zip_with(
            values,
            side,
            lambda value, slot: (value - slot["mean_value"]) / slot["divisor"],
        )

    # Safe to broadcast: the scalers have one row for each of the two kinds.
    return examples.join(broadcast(scalers), "kind").select(
        *ROW_KEY,
        scale(array(*inputs), "input").alias("inputs"),
        scale(col("log_values"), "output").alias("targets"),
    )


def with_zigzags(spectra: DataFrame, axis: np.ndarray, threshold: float) -> DataFrame:
    """Replace complete ``log_values`` with the zigzag metrics ``n_zigzags``, ``first_mode_idx`` and ``max_kink``.

    A mode's kink is its deviation from the line through its neighbours, in log-log space. A zigzag is a kink between
    two of the opposite sign, all exceeding the threshold. Real features curve in one direction over several modes.
    """
    log_k = np.log(axis)
    weights = (log_k[1:-1] - log_k[:-2]) / (log_k[2:] - log_k[:-2])

    def detect_zigzags(batch: pa.RecordBatch) -> NewColumns:
        values = curves_to_matrix(batch, "log_values", len(axis))
        kinks = (
            values[:, 1:-1] - (1 - weights) * values[:, :-2] - weights * values[:, 2:]
        )
        signs = np.sign(kinks) * (np.abs(kinks) > threshold)
        sign_changes = signs[:, :-1] * signs[:, 1:] < 0
        zigzags = sign_changes[:, :-1] & sign_changes[:, 1:]
        return {
            "n_zigzags": zigzags.sum(axis=1),
            "first_mode_idx": zigzags.argmax(axis=1) + 2,
            "max_kink": np.abs(kinks[:, 1:-1]).max(axis=1, where=zigzags, initial=0),
        }

    return map_blocks(
        spectra,
        detect_zigzags,
        "n_zigzags int, first_mode_idx int, max_kink double",
        ["log_values"],
    )
