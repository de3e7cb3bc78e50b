"""PCA compression of spectra, which also shows how many dimensions an emulator has to learn."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    greatest,
    lit,
    size,
    sqrt,
    zip_with,
)

from spectraloom.functions.numeric import pow10
from spectraloom.layout import KINDS, RESIDUAL_WINDOW
from spectraloom.operators.examples import ROW_KEY
from spectraloom.operators.principal_components import (
    Basis,
    fit_bases,
    project,
    reconstruct,
)
from spectraloom.plans.inputs import read_prepared_examples
from spectraloom.plans.preparation import SET_KEY
from spectraloom.runtime import collect_bounded, create_local_df, materialize
from spectraloom.sources.tables import Folder, output_folder

_BASIS_FIELDS = "kind string, means array<double>, components array<array<double>>, variances array<double>"


def load_bases(folder: Folder) -> dict[str, Basis]:
    """Load the PCA bases saved by ``compress_spectra``, keyed by kind."""

    def row_to_basis(row: dict) -> Basis:
        components = np.reshape(row["components"], (-1, len(row["means"])))
        return Basis(np.array(row["means"]), components, np.array(row["variances"]))

    rows = collect_bounded(
        folder.read("spectral_bases"), len(KINDS), "the saved bases"
    ).to_pylist()
    return {row["kind"]: row_to_basis(row) for row in rows}


def restore_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the ``log_values`` of all spectra using only the output folder of ``compress_spectra``."""
    data = Folder(spark, folder)
    return reconstruct(data.read("spectra_coefficients"), load_bases(data))


def compress_spectra(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = RESIDUAL_WINDOW,
) -> DataFrame:
    """Reduce each kind's examples to the fewest principal components that keep the typical relative error in tolerance.

    PCA is fitted on the centred, unscaled training log values, keeping just enough components to reconstruct them
    within an RMSE of log10(1 + tolerance). Writes ``spectral_bases`` and ``spectra_coefficients``.
    Returns each train and test example's coefficients and its reconstruction error from these two tables: the RMSE
    of its log values and its maximum absolute relative residual. Kinds without training examples are omitted.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    examples = materialize(read_prepared_examples(data).select(*ROW_KEY, "log_values"))
    fitted_bases = fit_bases(
        examples.filter(col("split") == "train"),
        data.n_modes,
        math.log10(1 + tolerance),
    )
    basis_rows = [
        (kind, *(values.tolist() for values in basis))
        for kind, basis in fitted_bases.items()
    ]
    out.write("spectral_bases", create_local_df(spark, basis_rows, _BASIS_FIELDS))
    bases = load_bases(out)
    coefficients = out.write("spectra_coefficients", project(examples, bases), SET_KEY)

    # Reconstruct after the join so that only the small coefficient arrays are transferred from this side.
    reconstructed = reconstruct(
        examples.join(coefficients.withColumn("weights", col("coefficients")), ROW_KEY),
        bases,
        "rebuilt",
    )
    errors = reconstructed.withColumn(
        "errors",
        zip_with("rebuilt", "log_values", lambda approx, actual: approx - actual),
    )
    sum_squared_errors = aggregate(
        "errors", lit(0.0), lambda acc, error: acc + error * error
    )
    return errors.select(
        *ROW_KEY,
        size("weights").alias("n_components"),
        col("weights").alias("coefficients"),
        sqrt(sum_squared_errors / data.n_modes).alias("rmse"),
        greatest(pow10(array_max("errors")) - 1, 1 - pow10(array_min("errors"))).alias(
            "max_abs_resid"
        ),
    )
