"""Inference and evaluation jobs for saved emulators.

Unless a job states otherwise, each example is scored by ``linear_main`` or ``boost_main`` according to its
kind, and residuals are (prediction - truth) / truth. Use ``variant`` to select models other than the main ones.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from spectraloom.emulator.inversion import fit_parameters
from spectraloom.emulator.network import Emulator
from spectraloom.emulator.scoring import (
    ROWS_PER_TASK,
    predict_spectra,
    compute_range_sensitivity,
    score,
)
from spectraloom.emulator.store import load_by_kind, load_emulator, load_emulators
from spectraloom.functions import curves
from spectraloom.functions.numeric import pow10, relative_difference, root_mean_square
from spectraloom.layout import DEFAULT_HALO, PARAMETER_BINS, RESIDUAL_WINDOW, SEED
from spectraloom.operators.axis import with_wavenumber
from spectraloom.operators.design import by_parameter, inside_space
from spectraloom.operators.interpolation import resample_curves
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.percentiles import exact_percentiles
from spectraloom.operators.records import has_both_kinds, pivot_by_kind
from spectraloom.operators.sampling import sample_rows
from spectraloom.operators.solver_points import to_physical_units, get_valid_points
from spectraloom.plans.inputs import (
    read_prepared_examples,
    read_prepared_tables,
    read_sweep_records,
)
from spectraloom.runtime import create_local_df, materialize, repartition_by_row_count
from spectraloom.sources.tables import Folder, output_folder

FITS_PER_TASK = 500


def _score_test_split(data: Folder, variant: str, *metrics: str) -> DataFrame:
    return score(
        read_prepared_examples(data, split="test"),
        load_by_kind(data, variant),
        metrics,
        chosen_by="kind",
    )


def summarize_residuals(
    points: DataFrame,
    group_cols: list[str],
    count_col: str,
    window: float = RESIDUAL_WINDOW,
) -> DataFrame:
    """Aggregate ``resid`` per group: count, mean, maximum absolute value and count within the tolerance ``window``."""
    return points.groupBy(*group_cols).agg(
        count("*").alias(count_col),
        avg("resid").alias("mean_resid"),
        F.max(F.abs("resid")).alias("max_abs_resid"),
        count_if(F.abs("resid") <= window).alias("n_within"),
    )


def summarize_residuals_by_mode(
    scores: DataFrame,
    group_cols: list[str],
    count_col: str,
    window: float = RESIDUAL_WINDOW,
) -> DataFrame:
    """Explode the ``resid`` arrays and apply ``summarize_residuals`` per group and mode."""
    points = scores.select(*group_cols, curves.explode_modes("resid", "resid"))
    return summarize_residuals(points, [*group_cols, "mode_idx"], count_col, window)


def explode_predictions_by_mode(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Explode ``log_pred`` into one row per mode, with ``keys``, ``mode_idx``, ``truth``, ``pred`` and ``resid``."""
    truth = pow10("mode.log_values")
    pred = pow10("mode.log_pred")
    modes = scored.select(
        *keys, curves.explode_modes(arrays_zip("log_values", "log_pred"), "mode")
    )
    resid = relative_difference(pred, truth).alias("resid")
    return modes.select(
        *keys, "mode_idx", truth.alias("truth"), pred.alias("pred"), resid
    )


def _describe_emulator(emulator: Emulator, axis: np.ndarray) -> dict:
    return {
        "inputs": emulator.input_names,
        "hidden_units": emulator.hidden_units,
        "n_modes": emulator.n_modes,
        "modes": axis.tolist(),
    }


def predict_design_spectra(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variant: str = "main",
) -> DataFrame:
    """Predict the linear, boost and non-linear spectra of every design sample without running the solver.

    ``status`` is 'extrapolated' for samples outside the parameter space. Samples with a non-finite
    parameter are 'invalid' and have null spectra. Writes ``predicted_spectra``.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    design = repartition_by_row_count(
        data.read("design_samples"), "sample_id", ROWS_PER_TASK
    )
    status = (
        when(isnull("linear"), "invalid")
        .when(inside_space(data.ranges()), "ok")
        .otherwise("extrapolated")
    )
    predictions = predict_spectra(design, **load_by_kind(data, variant))
    return out.write(
        "predicted_spectra",
        predictions.select(
            "sample_id", status.alias("status"), "linear", "boost", "nonlinear"
        ),
    )


def emulator_reconstruction_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "linear_main",
    n_examples: int = 9,
    seed: int = SEED,
) -> DataFrame:
    """Report truth, prediction and residual by k for a random sample of test spectra, for manual inspection.

    Sampling happens before inference. Writes ``reconstruction_report`` and the
    model metadata.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    emulator = load_emulator(data, model_name)
    axis = data.axis()
    out.report(
        "reconstructed_model",
        model_name=model_name,
        **_describe_emulator(emulator, axis),
    )

    examples = read_prepared_examples(data, emulator.kind, "test")
    # Sample by id without the spectra, then broadcast the ``n_examples`` sampled rows to join their spectra back.
    sampled = (
        sample_rows(examples.drop("log_values"), ["row_id"], n_examples, seed)
        .agg(
            sort_array(collect_list(struct("row_id", *data.parameters))).alias("drawn")
        )
        .select(posexplode("drawn"))
        .select((col("pos") + 1).alias("draw_no"), "col.*")
    )
    spectra = read_prepared_tables(data, emulator.kind, "test")[1]
    scored = score(
        spectra.join(broadcast(sampled), "row_id"),
        emulator,
        ["log_pred"],
        keep_truth=True,
    )
    report = with_wavenumber(
        explode_predictions_by_mode(scored, ["draw_no", "row_id"]), axis
    )
    return out.write("reconstruction_report", report)


def residual_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variant: str = "main",
    window: float = RESIDUAL_WINDOW,
) -> DataFrame:
    """Summarize the residuals of the full test set per wavenumber, and count those within the tolerance ``window``.

    This is the acceptance test for an emulator. Writes ``residual_summary``.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    summary = summarize_residuals_by_mode(
        _score_test_split(data, variant, "resid"), ["kind"], "n_test", window
    )
    return out.write("residual_summary", with_wavenumber(summary, data.axis()))


def residual_percentiles(
    spark: SparkSession, data_dir: str, variant: str = "main"
) -> DataFrame:
    """Compute the exact 68th, 95th and 99th percentiles of the absolute test residuals per kind and wavenumber."""
    data = Folder(spark, data_dir)
    residuals = materialize(
        _score_test_split(data, variant, "resid").select("kind", "resid")
    )
    magnitudes = residuals.select(
        "kind", curves.explode_modes("resid", "resid")
    ).withColumn("value", F.abs("resid"))
    percentiles = exact_percentiles(
        magnitudes, ["kind", "mode_idx"], {"p68": 0.68, "p95": 0.95, "p99": 0.99}
    )
    return with_wavenumber(
        percentiles.withColumnRenamed("n_values", "n_test"), data.axis()
    )


def worst_test_examples(
    spark: SparkSession, data_dir: str, variant: str = "main", n_examples: int = 9
) -> DataFrame:
    """Return the top ``n_examples`` test examples per kind by maximum absolute residual, with their parameters."""
    data = Folder(spark, data_dir)
    scores = _score_test_split(data, variant, "max_abs_resid", "worst_mode_idx")
    # Spark optimizes a filter on row_number into a per-task top-k, so only those rows are shuffled.
    rank = row_number().over(
        Window.partitionBy("kind").orderBy(desc("max_abs_resid"), "row_id")
    )
    ranked = scores.select(
        "kind",
        rank.alias("place"),
        "row_id",
        *data.parameters,
        "max_abs_resid",
        "worst_mode_idx",
    )
    return ranked.filter(col("place") <= n_examples)


def residual_by_parameter(
    spark: SparkSession,
    data_dir: str,
    variant: str = "main",
    n_bins: int = PARAMETER_BINS,
) -> DataFrame:
    """Aggregate test residuals by bins of each parameter's range, to show where the emulators are least accurate."""
    data = Folder(spark, data_dir)
    scores = _score_test_split(data, variant, "rms_resid", "max_abs_resid")
    return (
        by_parameter(
            scores, data.ranges(), n_bins, "kind", "rms_resid", "max_abs_resid"
        )
        .groupBy("kind", "param", col("stratum").cast("int").alias("bin_idx"))
        .agg(
            count("*").alias("n_test"),
            root_mean_square("rms_resid").alias("rms_resid"),
            F.max("max_abs_resid").alias("max_abs_resid"),
        )
    )


def emulator_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every saved emulator on the train and test examples of its kind, and rank them by log RMSE."""
    data = Folder(spark, data_dir)
    models = load_emulators(data)
    catalog = create_local_df(
        spark,
        [(name, model.kind, model.hidden_units) for name, model in models.items()],
        "model_name string, kind string, hidden_units array<int>",
    )
    # Safe to broadcast: the number of models was checked when they were loaded.
    model_examples = read_prepared_examples(data).join(
        broadcast(catalog.select("kind", "model_name")), "kind"
    )
    losses = (
        score(model_examples, models, ["rmse"], chosen_by="model_name")
        .groupBy("model_name", "split")
        .agg(count("*").alias("n_examples"), root_mean_square("rmse").alias("rmse"))
    )
    rank = row_number().over(
        Window.partitionBy("kind", "split").orderBy("rmse", "model_name")
    )
    return losses.join(catalog, "model_name").select(
        "model_name",
        "split",
        "kind",
        "hidden_units",
        "n_examples",
        "rmse",
        rank.alias("place"),
    )


def nonlinear_emulator_accuracy(
    spark: SparkSession,
    data_dir: str,
    variant: str = "main",
    window: float = RESIDUAL_WINDOW,
) -> DataFrame:
    """Evaluate the product of the linear and boost emulators against a new sweep's non-linear spectra, per mode."""
    data = Folder(spark, data_dir)
    samples = (
        pivot_by_kind(read_sweep_records(data))
        .filter(has_both_kinds())
        .select(
            *data.parameters,
            curves.product("linear.spectrum", "boost.spectrum").alias("spectrum"),
        )
    )
    scores = score(samples, load_by_kind(data, variant), ["resid"])
    return with_wavenumber(
        summarize_residuals_by_mode(scores, [], "n_samples", window), data.axis()
    )


def emulator_versus_solver(
    spark: SparkSession, data_dir: str, model_name: str = "linear_main"
) -> DataFrame:
    """Compare the linear emulator with each stored linear solver curve, at the modes that the curve covers.

    These cosmologies and grids were not used in training. Curves outside the parameter space are skipped.
    """
    data = Folder(spark, data_dir)
    cosmologies = data.read("solver_configs").select(
        *["config_id", "omega_b", "omega_cdm", "h", "n_s"],
        log(1e10 * col("a_s")).alias("ln10_10_a_s"),
        *[lit(value).alias(name) for name, value in DEFAULT_HALO.items()],
    )
    ranges = data.ranges()
    cosmologies = cosmologies.filter(
        inside_space([bounds for bounds in ranges if bounds.param != "z"])
    )
    predicate = (col("flavor") == "linear") & inside_space(
        [bounds for bounds in ranges if bounds.param == "z"]
    )
    points = to_physical_units(
        get_valid_points(data.read("solver_points").filter(predicate)), cosmologies
    )
    resampled = resample_curves(points, data.axis()).filter(col("n_covered") > 0)
    metrics = ["mean_resid", "max_abs_resid"]
    scores = score(
        skew_safe_join(resampled, cosmologies, ["config_id"]),
        load_emulator(data, model_name),
        metrics,
    )
    return scores.select(
        "config_id", "solver", "z", col("n_covered").alias("n_modes"), *metrics
    )


def emulator_parameter_response(
    spark: SparkSession, data_dir: str, variant: str = "main"
) -> DataFrame:
    """Measure how each mode's log prediction changes as one parameter varies over its full range.

    Any sensitivity to a parameter that was never passed to the solver is an artifact of the network.
    """
    data = Folder(spark, data_dir)
    ranges = data.ranges()
    test_params = data.read("prepared_params").filter(col("split") == "test")
    repartitioned = repartition_by_row_count(
        test_params, "row_id", ROWS_PER_TASK // (2 * len(ranges))
    )
    return (
        compute_range_sensitivity(
            repartitioned.select("kind", *data.parameters),
            load_by_kind(data, variant),
            "kind",
            ranges,
        )
        .select("kind", "param", curves.explode_modes("delta", "delta"))
        .groupBy("kind", "param", "mode_idx")
        .agg(
            count("*").alias("n_rows"),
            avg("delta").alias("mean_delta"),
            F.max(F.abs("delta")).alias("max_abs_delta"),
        )
    )


def recover_test_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "linear_main",
    n_starts: int = 2,
) -> DataFrame:
    """Fit all parameters except z to each test spectrum, to measure how emulator errors would bias inference.

    ``shifts`` holds the fitted minus the stored values, normalized by parameter range. ``fit_rmse`` and ``stored_rmse``
    are the log-spectrum RMSE for the fitted and the stored parameters. Writes ``recovered_parameters``.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    emulator = load_emulator(data, model_name)
    ranges = {bounds.param: bounds for bounds in data.ranges()}
    examples = repartition_by_row_count(
        read_prepared_examples(data, emulator.kind, "test"), "row_id", FITS_PER_TASK
    )
    fits = fit_parameters(
        examples,
        emulator,
        list(ranges),
        [ranges[name] for name in ranges if name != "z"],
        n_starts,
    )
    shifts = [
        (col("fitted")[index] - col(name)) / (ranges[name].hi - ranges[name].lo)
        for index, name in enumerate(ranges)
    ]
    results = score(fits, emulator, {"stored_rmse": "rmse"}).select(
        "row_id",
        "fitted",
        when(isnotnull("fitted"), array(*shifts)).alias("shifts"),
        "fit_rmse",
        "stored_rmse",
    )
    return out.write("recovered_parameters", results)
