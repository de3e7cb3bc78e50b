"""Data quality reports on the prepared train and test sets, for review before spending compute on training."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from spectraloom.functions import curves, numeric
from spectraloom.layout import KINDS, RESIDUAL_WINDOW
from spectraloom.operators.axis import wavenumber, with_wavenumber
from spectraloom.operators.examples import (
    ROW_KEY,
    diagnose_rows,
    compute_slot_statistics,
    with_zigzags,
)
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.plans.inputs import read_prepared_examples, read_prepared_tables
from spectraloom.sources.tables import Folder


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parameter rows, spectrum rows and spectra whose length does not match the axis, per kind and split."""
    data = Folder(spark, data_dir)
    params, spectra = read_prepared_tables(data)
    length = col("length")
    is_spectrum = col("is_spectrum")
    rows = params.select("kind", "split", lit(False).alias("is_spectrum")).unionByName(
        spectra.select(
            "kind",
            "split",
            lit(True).alias("is_spectrum"),
            curves.length("log_values").alias("length"),
        ),
        allowMissingColumns=True,
    )
    return rows.groupBy("kind", "split").agg(
        count_if(~is_spectrum).alias("n_param_rows"),
        count_if(is_spectrum).alias("n_spectrum_rows"),
        F.min(length).alias("min_modes"),
        F.max(length).alias("max_modes"),
        count_if(is_spectrum & ~length.eqNullSafe(len(data.axis()))).alias(
            "n_wrong_length"
        ),
    )


def unusable_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that training must skip: 'no_spectrum', 'no_params', 'wrong_length' or 'non_finite'."""
    data = Folder(spark, data_dir)
    return diagnose_rows(*read_prepared_tables(data), data.n_modes).filter(
        col("reason").isNotNull()
    )


def noisy_spectra(
    spark: SparkSession, data_dir: str, tolerance: float = RESIDUAL_WINDOW
) -> DataFrame:
    """Find stored spectra that oscillate between adjacent modes by more than the emulator's error tolerance.

    This numerical noise passes cleaning because it is finite, but no emulator can fit it, so it puts a lower bound
    on the test error. ``first_k`` is where the oscillation starts and ``max_kink`` is its maximum size, in log10.
    """
    data = Folder(spark, data_dir)
    axis = data.axis()
    complete_spectra = data.read("prepared_spectra").filter(
        curves.is_complete("log_values", len(axis))
    )
    return (
        with_zigzags(complete_spectra, axis, math.log10(1 + tolerance))
        .filter(col("n_zigzags") > 0)
        .withColumn("first_k", wavenumber(axis, "first_mode_idx"))
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test rows whose parameters also occur in the training data, which inflates test scores.

    Duplicates within a kind come from reruns; duplicates across kinds come from splitting each kind independently.
    """
    data = Folder(spark, data_dir)
    params = data.read("prepared_params")
    kind = col("kind")
    train_counts = (
        params.filter(col("split") == "train")
        .groupBy(*data.parameters)
        .agg(
            *[count_if(kind == name).alias(name) for name in KINDS],
            count("*").alias("n_twins"),
            F.min("row_id").alias("first_train_row_id"),
        )
    )
    n_same_kind = coalesce(*[when(kind == name, col(name)) for name in KINDS])
    return skew_safe_join(
        params.filter(col("split") == "test"), train_counts, data.parameters
    ).select(
        "row_id",
        "kind",
        n_same_kind.alias("n_same_kind"),
        (col("n_twins") - n_same_kind).alias("n_other_kind"),
        "first_train_row_id",
    )


def spectra_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored spectrum and wavenumber, with linear-scale values, for plots and ad hoc SQL."""
    data = Folder(spark, data_dir)
    values = (
        data.read("prepared_spectra")
        .filter(curves.length("log_values") == data.n_modes)
        .select(*ROW_KEY, curves.explode_modes("log_values", "log_value"))
        .withColumn("spectrum_value", numeric.pow10("log_value"))
    )
    return with_wavenumber(values, data.axis())


def parameter_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate slope and correlation of each mode's log value against each parameter.

    A parameter that affects no mode of either kind was probably never passed to the solver.
    """
    data = Folder(spark, data_dir)
    statistics = compute_slot_statistics(
        read_prepared_examples(data, split="train"), data.parameters
    )
    kind_window = Window.partitionBy("kind")
    input_statistics = [
        struct(
            lit(name).alias("param"),
            col("covariances")[slot_idx].alias("covariance"),
            F.max(
                when(
                    (col("side") == "input") & (col("slot_idx") == slot_idx),
                    col("std_value"),
                )
            )
            .over(kind_window)
            .alias("input_std"),
        )
        for slot_idx, name in enumerate(data.parameters)
    ]
    return (
        statistics.withColumn("per_input", array(*input_statistics))
        .filter(col("side") == "output")
        .select("kind", "slot_idx", "n_examples", "std_value", inline("per_input"))
        .select(
            "kind",
            "param",
            col("slot_idx").alias("mode_idx"),
            "n_examples",
            try_divide("covariance", col("input_std") ** 2).alias("slope"),
            try_divide("covariance", col("input_std") * col("std_value")).alias(
                "correlation"
            ),
        )
    )
