"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in ``sources.tables.SCHEMAS``. Jobs that write output also take an
``output_dir``, where a rerun overwrites only that job's tables. If it is omitted, they write to a
new directory under ``spark.checkpoint.dir``.
"""

from spectraloom.plans.baselines import least_squares_baseline, mean_baseline_residuals
from spectraloom.plans.comparisons import (
    bind_solver_settings,
    collect_solver_curves,
    compare_solvers,
    missing_evaluation_points,
    resample_solver_curves,
    solver_agreement_limit,
    solver_boost,
    solver_boost_differences,
    solver_curve_completeness,
    solver_difference_summary,
    solver_sigma8,
    solver_variant_sweep,
)
from spectraloom.plans.compression import compress_spectra
from spectraloom.plans.dataset_reports import (
    dataset_shape,
    noisy_spectra,
    parameter_sensitivity,
    spectra_long_form,
    split_leakage,
    unusable_archive_rows,
)
from spectraloom.plans.estimates import (
    approx_distinct_samples,
    approx_solver_difference_quantiles,
    approx_spectrum_bands,
)
from spectraloom.plans.evaluation import (
    emulator_loss_ranking,
    emulator_parameter_response,
    emulator_reconstruction_report,
    emulator_versus_solver,
    nonlinear_emulator_accuracy,
    predict_design_spectra,
    recover_test_parameters,
    residual_by_parameter,
    residual_percentiles,
    residual_summary,
    worst_test_examples,
)
from spectraloom.plans.exchange import (
    design_archive_roundtrip,
    export_packed_text,
    import_design_archives,
    import_example_series,
    spectra_archive_roundtrip,
)
from spectraloom.plans.studies import (
    archives_to_residuals,
    audit_archive_pairs,
    import_example_archives,
    sweep_design_archives,
)
from spectraloom.plans.sweep_audits import (
    bad_values_by_mode,
    failure_causes,
    failure_rate_by_parameter,
    pending_sample_ranges,
    rerun_conflicts,
    sweep_run_summary,
    sweep_sample_status,
)

__all__ = [
    "approx_distinct_samples",
    "approx_solver_difference_quantiles",
    "approx_spectrum_bands",
    "archives_to_residuals",
    "audit_archive_pairs",
    "bad_values_by_mode",
    "bind_solver_settings",
    "collect_solver_curves",
    "compare_solvers",
    "compress_spectra",
    "dataset_shape",
    "design_archive_roundtrip",
    "emulator_loss_ranking",
    "emulator_parameter_response",
    "emulator_reconstruction_report",
    "emulator_versus_solver",
    "export_packed_text",
    "failure_causes",
    "failure_rate_by_parameter",
    "import_design_archives",
    "import_example_archives",
    "import_example_series",
    "least_squares_baseline",
    "mean_baseline_residuals",
    "missing_evaluation_points",
    "noisy_spectra",
    "nonlinear_emulator_accuracy",
    "parameter_sensitivity",
    "pending_sample_ranges",
    "predict_design_spectra",
    "recover_test_parameters",
    "rerun_conflicts",
    "resample_solver_curves",
    "residual_by_parameter",
    "residual_percentiles",
    "residual_summary",
    "solver_agreement_limit",
    "solver_boost",
    "solver_boost_differences",
    "solver_curve_completeness",
    "solver_difference_summary",
    "solver_sigma8",
    "solver_variant_sweep",
    "spectra_archive_roundtrip",
    "spectra_long_form",
    "split_leakage",
    "sweep_design_archives",
    "sweep_run_summary",
    "sweep_sample_status",
    "unusable_archive_rows",
    "worst_test_examples",
]
