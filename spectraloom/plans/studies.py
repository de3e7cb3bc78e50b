"""Jobs that process study archives. Each study has its own wavenumber axis.

Jobs read the ``archive_files`` table, or an ``archive_dir`` with files under ``<study>/<batch_id>/``. If ``study`` is
given, its files must be directly in ``archive_dir``. Files read from a directory can be of any size. Each job runs a
single plan over all studies and writes tables partitioned by study. ``<output_dir>/studies/<study>`` exposes one
study's partitions and axis, so any other job can use that path as its ``data_dir``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    row_number,
    struct,
    to_json,
    when,
    zeroifnull,
)

from spectraloom.emulator.by_study import (
    fit_by_study,
    load_by_study,
    predict_by_study,
    save_by_study,
)
from spectraloom.emulator.store import prepare_model_folder
from spectraloom.emulator.training import LIGHT_RECIPE, Recipe
from spectraloom.functions import curves
from spectraloom.layout import SEED, order_model_inputs
from spectraloom.operators.axis import axis_literal
from spectraloom.operators.counting import write_and_count
from spectraloom.operators.examples import ROW_KEY
from spectraloom.operators.sampling import sampling_hash
from spectraloom.plans.evaluation import (
    explode_predictions_by_mode,
    summarize_residuals,
)
from spectraloom.plans.preparation import SET_KEY
from spectraloom.plans.sweeps import write_sweep_results
from spectraloom.runtime import run_concurrently, create_local_df, materialize
from spectraloom.solvers.journal import journal
from spectraloom.solvers.stand_in import NamedStandIn
from spectraloom.solvers.sweep import (
    SAMPLES_PER_COMMIT,
    SAMPLES_PER_TASK,
    SWEEP_SETTINGS,
    Calls,
    evaluate_studies,
)
from spectraloom.sources.archive_rows import STATUSES, is_sound, read_archives
from spectraloom.sources.packed_text import AXIS_FILE, read_axis_file
from spectraloom.sources.study_archives import (
    DESIGN_FILE,
    DESIGN_KEY,
    PAIR_KEY,
    filter_design_files,
    validate_designs,
    filter_example_files,
    list_study_files,
    validate_pairs,
    read_pairs,
    compute_valid_means,
)
from spectraloom.sources.tables import SCHEMAS, Folder, output_folder

# Parameters used to configure a Boltzmann solver. The redshift is passed at evaluation time.
COSMOLOGY_PARAMETERS = ("omega_b", "omega_cdm", "h", "n_s", "ln10_10_a_s")

ORIGIN_KEY = ["study", "batch_id", "row_pos"]


class _Inputs(NamedTuple):
    data: Folder
    archives: DataFrame
    studies: DataFrame

    @classmethod
    def of(cls, data: Folder, archive_dir: str | None, study: str | None) -> "_Inputs":
        """Load the job inputs. For a single ``study``, fall back to the axis file if there is no ``studies`` table."""
        if archive_dir:
            archives = list_study_files(data.spark, archive_dir, study)
        else:
            archives = data.read("archive_files").withColumnRenamed("content", "source")
        if study is None:
            return cls(data, archives, data.read("studies"))
        if data.has("studies"):
            studies = data.read("studies")
        else:
            axis = read_axis_file(data.spark, data.file(AXIS_FILE))
            studies = create_local_df(data.spark, [(study, axis)], SCHEMAS["studies"])
        return cls(
            data,
            *(table.filter(col("study") == study) for table in (archives, studies)),
        )


def _report_rejected(
    out: Folder, table_name: str, validation_results: DataFrame, keys: Sequence[str]
) -> None:
    rejected = validation_results.filter(~is_sound()).select(*keys, "status", "reason")
    status_conditions = {status: col("status") == status for status in STATUSES}
    _, counts = write_and_count(
        partial(out.write, table_name), rejected, status_conditions
    )
    out.report(
        table_name, by_cause={cause: count for cause, count in counts.items() if count}
    )


def _write_axes(
    out: Folder, data: Folder, studies: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Write the shared parameter ranges, and ``k_modes`` for each study with at least one valid archive."""
    out.write_ranges(data.ranges())
    modes = studies.join(
        validation_results.filter(is_sound()), "study", "left_semi"
    ).select("study", curves.explode_modes("modes", "k"))
    return out.write_by_study(
        "k_modes", modes.withColumn("mode_idx", col("mode_idx").cast("bigint"))
    )


def _import_pairs(
    inputs: _Inputs, out: Folder, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the prepared tables and report rejected pairs. Returns ``prepared_spectra`` and ``k_modes``."""
    data, labels = inputs.data, inputs.data.labels()
    validation_results = materialize(validate_pairs(pairs, inputs.studies, labels))
    spectra, modes, _ = run_concurrently(
        out.spark,
        lambda: out.write_by_study(
            "prepared_spectra", read_pairs(pairs, validation_results, labels), SET_KEY
        ),
        lambda: _write_axes(out, data, inputs.studies, validation_results),
        lambda: _report_rejected(out, "rejected_pairs", validation_results, PAIR_KEY),
    )
    out.write_by_study(
        "prepared_params", spectra.select("study", *ROW_KEY, *labels), SET_KEY
    )
    return spectra, modes


def audit_archive_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    study: str | None = None,
) -> DataFrame:
    """Read every train and test archive pair in full, regardless of file name prefix, and validate it for training.

    ``status`` is the first match among 'unpaired', 'unreadable', 'missing_array', 'other_axis', 'wrong_shape' and
    'sound' (valid). Valid pairs report their row count, the number of fully finite rows, and those rows' mean per mode.
    Writes ``archive_audit``, which also includes reasons. ``import_example_archives`` loads a prefix's valid pairs.
    """
    inputs = _Inputs.of(Folder(spark, data_dir), archive_dir, study)
    out = output_folder(spark, output_dir)
    pairs = filter_example_files(inputs.archives)
    labels = inputs.data.labels()
    validation_results = materialize(validate_pairs(pairs, inputs.studies, labels))
    audit = validation_results.join(
        compute_valid_means(pairs, validation_results, labels), list(PAIR_KEY), "left"
    ).select(
        *["batch_id", "prefix", "kind", "split", "study", "status", "n_rows"],
        when(is_sound(), zeroifnull("n_usable")).alias("n_usable"),
        *["mean_log", "reason"],
    )
    return out.write("archive_audit", audit).drop("reason")


def import_example_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    study: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Import the valid train and test pairs into each study's prepared tables, leaving values unchanged.

    Only pairs whose file name prefix equals ``prefix`` are read. ``row_id`` is sequential by study, batch, kind, split
    and row position. Pairs that are incomplete, unreadable, or have a mismatched axis or row count are written to
    ``rejected_pairs``.
    """
    inputs = _Inputs.of(Folder(spark, data_dir), archive_dir, study)
    return _import_pairs(
        inputs,
        output_folder(spark, output_dir),
        filter_example_files(inputs.archives, prefix),
    )[0]


def _sample_per_study(examples: DataFrame, n_examples: int, seed: int) -> DataFrame:
    """Return ``ORIGIN_KEY`` and ``draw_no`` for a random sample per study. Only each task's top-k rows are shuffled."""
    window = Window.partitionBy("study").orderBy(
        sampling_hash(ORIGIN_KEY[1:], seed, "draw"), *ORIGIN_KEY[1:]
    )
    return examples.select(
        *ORIGIN_KEY, row_number().over(window).alias("draw_no")
    ).filter(col("draw_no") <= n_examples)


def archives_to_residuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    study: str | None = None,
    recipe: Recipe = LIGHT_RECIPE,
    prefix: str = "",
    n_examples: int = 9,
) -> DataFrame:
    """Import each study's linear pairs, train an emulator on the study's axis, and evaluate it on the full test set.

    Writes the prepared tables, each study's ``linear_main``, ``test_residuals``, ``residual_summary``, a
    ``reconstruction_report`` on ``n_examples`` random test spectra, and ``example_counts``. Returns truth, prediction
    and residual per test example and mode. Studies with fewer than two training examples return no rows.
    """
    inputs = _Inputs.of(Folder(spark, data_dir), archive_dir, study)
    out = prepare_model_folder(spark, output_dir)
    spectra, modes = _import_pairs(
        inputs,
        out,
        filter_example_files(inputs.archives, prefix).filter(col("kind") == "linear"),
    )
    is_valid = curves.is_complete("log_values", curves.length("log_values"))
    train, test = (
        spectra.filter(is_valid & (col("split") == split))
        for split in ("train", "test")
    )
    counts = [
        count_if(is_valid).alias("n_usable"),
        count_if(~is_valid).alias("n_unusable"),
    ]
    model_states, _ = run_concurrently(
        spark,
        lambda: fit_by_study(
            train,
            "linear",
            recipe,
            ORIGIN_KEY[1:],
            order_model_inputs(inputs.data.parameters),
        ),
        lambda: out.write(
            "example_counts", spectra.groupBy("study", "split").agg(*counts)
        ),
    )
    save_by_study(out, "linear_main", model_states, inputs.studies)

    predictions = predict_by_study(
        test, inputs.studies, load_by_study(out, "linear_main")
    )
    points = explode_predictions_by_mode(predictions, ORIGIN_KEY).join(
        modes, ["study", "mode_idx"]
    )
    residuals = out.write_by_study(
        "test_residuals",
        points.select(*ORIGIN_KEY, "mode_idx", "k", "truth", "pred", "resid"),
    )
    summary = summarize_residuals(residuals, ["study", "mode_idx", "k"], "n_test")
    report = residuals.join(_sample_per_study(test, n_examples, SEED), ORIGIN_KEY)
    run_concurrently(
        spark,
        lambda: out.write_by_study(
            "residual_summary", summary.hint("rebalance", "study")
        ),
        lambda: out.write_by_study("reconstruction_report", report),
    )
    return residuals


def sweep_design_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    study: str | None = None,
    solver: Callable | None = None,
    settings: Mapping[str, Any] = SWEEP_SETTINGS,
    parameters: Sequence[str] | Mapping[str, str] = COSMOLOGY_PARAMETERS,
    axis: Sequence[float] | None = None,
    samples_per_task: int = SAMPLES_PER_TASK,
    samples_per_commit: int = SAMPLES_PER_COMMIT,
    given: Sequence[str] = ("z",),
    design_file: str = DESIGN_FILE,
    solver_label: str | None = None,
) -> DataFrame:
    """Call ``solver(settings, k, z)`` for every row of each valid design, on its study's axis or ``axis`` if set.

    The solver's settings hold only the constant ``settings`` and the selected ``parameters``, keyed by file label or,
    for a mapping, by the mapped name. The columns in ``given`` are passed as arguments after the axis. Writes each
    study's axis, ``sweep_results`` with the exact settings of each call, ``failed_samples`` with error messages, and
    ``rejected_designs``. Rerunning an interrupted job with the same arguments solves only the remaining samples.
    """
    inputs = _Inputs.of(Folder(spark, data_dir), archive_dir, study)
    out = output_folder(spark, output_dir)
    data, labels, studies = inputs.data, inputs.data.labels(), inputs.studies
    if axis is not None:
        studies = studies.withColumn("modes", axis_literal(np.array(axis, float)))
    param_aliases = (
        dict(parameters)
        if isinstance(parameters, Mapping)
        else {name: labels[name] for name in parameters}
    )
    solver = solver or NamedStandIn(
        {bounds.param: (bounds.lo, bounds.hi) for bounds in data.ranges()},
        labels | param_aliases,
    )
    calls = Calls(solver, dict(settings), param_aliases, tuple(given))
    solve = partial(
        evaluate_studies,
        studies=studies,
        calls=calls,
        samples_per_task=samples_per_task,
        samples_per_commit=samples_per_commit,
    )

    design_files = filter_design_files(inputs.archives, design_file)
    validation_results = materialize(validate_designs(design_files, studies, labels))
    design, *_ = run_concurrently(
        spark,
        lambda: materialize(
            read_archives(design_files, validation_results, DESIGN_KEY, labels)
        ),
        lambda: _write_axes(out, data, studies, validation_results),
        lambda: _report_rejected(
            out, "rejected_designs", validation_results, DESIGN_KEY
        ),
    )
    setting_cols = {name: lit(value) for name, value in settings.items()} | {
        param_aliases[key]: col(key) for key in param_aliases
    }
    settings_json = to_json(
        struct(*[value.alias(name) for name, value in setting_cols.items()])
    )
    with journal(out, calls.fingerprint(solver_label)) as sweep_journal:
        solved = (
            sweep_journal.results(design, solve, calls.result_fields)
            .drop("axis_key")
            .withColumn("settings", settings_json)
        )
        results = write_sweep_results(out, solved, out.write_by_study)
    out.write_by_study(
        "failed_samples",
        results.filter(col("status") == "failed").select(*ORIGIN_KEY, "error_text"),
    )
    return results.drop("error_text", "settings")
