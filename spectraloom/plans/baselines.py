"""Baseline models for benchmarking the neural network emulator."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, greatest, when

from spectraloom.functions.curves import explode_modes
from spectraloom.functions.matrices import curves_to_matrix
from spectraloom.functions.numeric import pow10, root_mean_square
from spectraloom.layout import KINDS
from spectraloom.operators.examples import compute_slot_statistics
from spectraloom.plans.inputs import read_prepared_examples
from spectraloom.runtime import collect_bounded, create_local_df
from spectraloom.sources.tables import Folder, output_folder

# Parameters are considered collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def mean_baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-mode test residuals for a baseline that predicts the mean training spectrum.

    The residual pred / truth - 1 is linear in 1 / truth, so its mean and extremes can be derived from
    aggregates of the test values. This lets training and evaluation share a single pass.
    """
    train_value, test_value = (
        when(col("split") == split, col("log_value")) for split in ("train", "test")
    )
    log_pred = avg(train_value)
    extreme_residuals = [
        F.abs(pow10(log_pred - agg_fn(test_value)) - 1) for agg_fn in (F.min, F.max)
    ]
    return (
        read_prepared_examples(Folder(spark, data_dir))
        .select("kind", "split", explode_modes("log_values", "log_value"))
        .groupBy("kind", "mode_idx")
        .agg(
            pow10(log_pred).alias("pred"),
            count(test_value).alias("n_test"),
            (pow10(log_pred) * avg(pow10(-test_value)) - 1).alias("mean_resid"),
            greatest(*extreme_residuals).alias("max_abs_resid"),
        )
        .filter(col("mean_resid").isNotNull())
    )


def _solve_normal_equations(
    statistics: pa.Table,
) -> list[tuple[int, float, list[float]]]:
    """Return per-mode intercepts and coefficients from one kind's ``compute_slot_statistics``, or [] if not unique."""
    inputs, outputs = (
        statistics.filter(pc.field("side") == side).sort_by("slot_idx")
        for side in ("input", "output")
    )
    std = inputs["std_value"].to_numpy()
    if not std.size or not std.all() or inputs["n_examples"][0].as_py() <= std.size:
        return []
    correlation = curves_to_matrix(inputs, "covariances", std.size) / np.outer(std, std)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return []
    coefficients = (
        np.linalg.solve(
            correlation, (curves_to_matrix(outputs, "covariances", std.size) / std).T
        ).T
        / std
    )
    intercepts = (
        outputs["mean_value"].to_numpy()
        - coefficients @ inputs["mean_value"].to_numpy()
    )
    return list(zip(range(len(intercepts)), intercepts.tolist(), coefficients.tolist()))


def least_squares_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each mode's log value as a linear function of the parameters, and score it on both splits.

    The first pass computes covariances, giving one small linear system per kind; the second computes the
    errors. Kinds without a unique solution are omitted. Writes ``least_squares_coefficients``.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    examples = read_prepared_examples(data)
    parameters = data.parameters
    statistics = collect_bounded(
        compute_slot_statistics(examples.filter(col("split") == "train"), parameters),
        len(KINDS) * (len(parameters) + data.n_modes),
        "the training statistics",
    )
    coefficient_rows = [
        (kind, *fit)
        for kind in KINDS
        for fit in _solve_normal_equations(statistics.filter(pc.field("kind") == kind))
    ]
    schema = "kind string, mode_idx int, intercept double, coefficients array<double>"
    coefficients = out.write(
        "least_squares_coefficients", create_local_df(spark, coefficient_rows, schema)
    )

    prediction = sum(
        (col("coefficients")[i] * col(name) for i, name in enumerate(parameters)),
        col("intercept"),
    )
    rmse_exprs = [
        root_mean_square(when(col("split") == split, col("error"))).alias(
            f"{split}_rmse"
        )
        for split in ("train", "test")
    ]
    # The coefficients are small enough to broadcast: at most one row per kind and mode.
    scores = (
        examples.select(
            "kind", "split", *parameters, explode_modes("log_values", "log_value")
        )
        .join(broadcast(coefficients), ["kind", "mode_idx"])
        .withColumn("error", prediction - col("log_value"))
        .groupBy("kind", "mode_idx")
        .agg(*rmse_exprs)
    )
    return coefficients.join(scores, ["kind", "mode_idx"])
