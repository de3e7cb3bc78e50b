"""Tests on small synthetic inputs with hand-calculated expected results."""

import math

import numpy as np
import pytest

from spectraloom import plans, streaming
from spectraloom.layout import PARAMETERS
from tests.checking import predict_log_spectrum, rms, collect_rows
from tests.made_up import (
    AXIS,
    HI,
    INF,
    LO,
    NAN,
    TABLES,
    make_timestamp,
    config,
    make_line,
    sample,
    spectrum,
)


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))
    )


def make_points(
    solver: str,
    flavor: str,
    powers: list[float],
    grid=(0.02, 0.05, 0.2, 0.5),
    z: float = 0.5,
) -> list[tuple]:
    return [
        (0, solver, flavor, z, index, k, pk, make_timestamp(0))
        for index, (k, pk) in enumerate(zip(grid, powers))
    ]


def test_audit_reports_for_four_sample_sweep(spark, folder_with):
    design = [
        sample(sample_id, z=z) for sample_id, z in enumerate([0.1, 0.2, 4.9, 4.8])
    ]
    lines = [
        ("linear_rank0.dat", 1, make_line("linear", design[0]), make_timestamp(0)),
        ("linear_rank0.dat", 2, make_line("linear", design[1]), make_timestamp(5)),
        ("boost_rank0.dat", 1, make_line("boost", design[0]), make_timestamp(1)),
        (
            "linear_rank1.dat",
            1,
            make_line("linear", design[0], scale=1.25),
            make_timestamp(7),
        ),
        ("linear_rank1.dat", 2, make_line("linear", design[0]), make_timestamp(8)),
        ("linear_rank1.dat", 3, "1 2 cut", make_timestamp(9)),
    ]
    failures = [
        (2, 1, make_timestamp(2), "a"),
        (2, 1, make_timestamp(2), "a"),
        (2, 1, make_timestamp(3), "b"),
        (0, 5, make_timestamp(0), "c"),
        (1, 5, make_timestamp(0), "c"),
    ]
    samples = [(sample_id, *params) for sample_id, params in enumerate(design)]
    folder = folder_with(
        design_samples=samples, shard_lines=lines, sweep_failures=failures
    )

    expected_summary = [
        (0, 2, 3, 2, 1, 0, make_timestamp(0), make_timestamp(5)),
        (1, 1, 3, 2, 0, 1, make_timestamp(7), make_timestamp(9)),
        (5, 0, 0, 0, 0, 2, None, None),
    ]
    assert (
        collect_sorted_tuples(plans.sweep_run_summary(spark, folder))
        == expected_summary
    )
    expected_statuses = [
        (0, 3, 1, 1, "done"),
        (1, 1, 0, 1, "half"),
        (2, 0, 0, 2, "failed"),
        (3, 0, 0, 0, "missing"),
    ]
    assert (
        collect_sorted_tuples(plans.sweep_sample_status(spark, folder))
        == expected_statuses
    )
    rates_df = plans.failure_rate_by_parameter(spark, folder).filter("param = 'z'")
    assert collect_sorted_tuples(rates_df) == [("z", 0, 2, 2, 1.0), ("z", 9, 2, 1, 0.5)]
    conflicts = collect_sorted_tuples(
        plans.rerun_conflicts(spark, folder).drop("kind", *PARAMETERS)
    )
    assert conflicts == [("linear_rank0.dat", 1, 3, 2, pytest.approx(0.25))]


def test_split_leakage_is_counted_by_kind(spark, folder_with):
    rows = [
        (1, "linear", "test", 0),
        (2, "linear", "test", 1),
        (3, "boost", "train", 0),
        (4, "boost", "train", 0),
    ]
    rows += [(5, "linear", "train", 0), (6, "boost", "test", 1)]
    folder = folder_with(
        prepared_params=[(*key, *sample(sample_id)) for *key, sample_id in rows]
    )
    assert collect_sorted_tuples(plans.split_leakage(spark, folder)) == [
        (1, "linear", 1, 2, 3)
    ]


def test_solver_comparison_when_only_boost_differs(spark, folder_with):
    curves = make_points("a", "linear", [100.0] * 4) + make_points(
        "b", "linear", [100.0] * 4
    )
    curves += make_points("a", "nonlinear", [200.0] * 4) + make_points(
        "b", "nonlinear", [200.0, 201.0, 214.0, 199.0]
    )
    folder = folder_with(solver_configs=[config(0, h=1.0)], solver_points=curves)
    low_k_rms = 0.005 / math.sqrt(2)
    high_k_rms = math.hypot(0.07, 0.005) / math.sqrt(2)

    summary_df = (
        plans.solver_difference_summary(spark, folder)
        .filter("flavor = 'nonlinear'")
        .drop("flavor")
    )
    np.testing.assert_allclose(
        collect_sorted_tuples(summary_df),
        [
            (0, -2, 2, 1, 0.0025, low_k_rms, 0.005),
            (0, -1, 2, 1, 0.0325, high_k_rms, 0.07),
        ],
    )
    limits = collect_sorted_tuples(
        plans.solver_agreement_limit(spark, folder),
        "flavor",
        "n_points",
        "n_beyond",
        "k_limit",
    )
    assert limits == [("linear", 4, 0, 0.5), ("nonlinear", 4, 1, 0.05)]
    boost_differences = collect_sorted_tuples(
        plans.solver_boost_differences(spark, folder)
    )
    np.testing.assert_allclose(
        boost_differences,
        [(-2, 2, low_k_rms, 0, low_k_rms), (-1, 2, high_k_rms, 0, high_k_rms)],
    )


def test_sigma8_for_constant_variance_per_ln_k(spark, folder_with):
    grid = 1e-9 * np.exp([0, 1, 4])
    curves = make_points(
        "b", "linear", 2 * math.pi**2 / grid**3, grid
    ) + make_points("b", "nonlinear", [1.0])
    folder = folder_with(
        solver_points=curves
        + make_points("a", "linear", 8 * math.pi**2 / grid**3, grid)
    )
    assert dict(
        collect_sorted_tuples(plans.solver_sigma8(spark, folder), "solver", "sigma8")
    ) == pytest.approx({"a": 4, "b": 2})


def test_detects_noisy_spectrum_tail(spark, folder_with):
    smooth = np.log10(AXIS)
    noisy = smooth + 0.01 * (-1) ** np.arange(420) * (np.arange(420) >= 400)
    folder = folder_with(
        prepared_spectra=[(1, "linear", "train", smooth), (2, "linear", "train", noisy)]
    )
    actual = collect_sorted_tuples(
        plans.noisy_spectra(spark, folder), "row_id", "n_zigzags", "first_k", "max_kink"
    )
    assert actual == [(2, 18, AXIS[400], pytest.approx(0.02))]


def test_recovers_parameters_from_emulator_predictions(spark, odd_dir, folder_with):
    def predict(params) -> np.ndarray:
        return predict_log_spectrum(
            odd_dir, "linear_small", dict(zip(PARAMETERS, params))
        )

    true_params = np.array([sample(1), sample(2, h=HI[2]), sample(3, n_s=1.3)])
    stored_params = np.array(
        [sample(10 + row_id, z=truth[-1]) for row_id, truth in enumerate(true_params)]
    )
    tables = {
        "prepared_params": [
            (row_id, "linear", "test", *params)
            for row_id, params in enumerate(stored_params)
        ],
        "prepared_spectra": [
            (row_id, "linear", "test", predict(truth))
            for row_id, truth in enumerate(true_params)
        ],
    }
    fits_df = plans.recover_test_parameters(
        spark, folder_with(**tables), model_name="linear_small"
    )
    rows = collect_rows(fits_df.orderBy("row_id"))
    np.testing.assert_allclose(
        [row["shifts"] for row in rows[:2]],
        ((true_params - stored_params) / (HI - LO))[:2],
        atol=1e-5,
    )
    assert rows[2]["fitted"][3] == HI[3]
    for row, truth, stored in zip(rows, true_params, stored_params):
        errors = [
            rms(predict(params) - predict(truth))
            for params in (row["fitted"], stored, truth.clip(LO, HI))
        ]
        assert [row["fit_rmse"], row["stored_rmse"]] == pytest.approx(
            errors[:2], abs=1e-12
        )
        assert row["fit_rmse"] <= errors[2] + 1e-7

    invalid_units = [(*row[:5], None, row[6]) for row in TABLES["emulator_units"]]
    for row in plans.recover_test_parameters(
        spark, folder_with(**tables, emulator_units=invalid_units)
    ).collect():
        assert (
            row.fitted is row.shifts is None
            and math.isnan(row.fit_rmse)
            and math.isnan(row.stored_rmse)
        )


def test_reports_pending_sample_ranges_and_failure_causes(spark, folder_with):
    solved = [("linear", 2), ("boost", 2), ("linear", 4)]
    lines = [
        (
            f"{kind}_rank0.dat",
            sample_id,
            make_line(kind, sample(sample_id)),
            make_timestamp(0),
        )
        for kind, sample_id in solved
    ]
    failures = [
        (1, 0, make_timestamp(5), " No Root: at z=1"),
        (1, 0, make_timestamp(5), " No Root: at z=1"),
        (1, 2, make_timestamp(3), "no root\t"),
    ]
    failures += [(3, 2, None, "NO ROOT:"), (4, 1, None, None), (7, 1, None, " : empty")]
    design = [(sample_id, *sample(sample_id)) for sample_id in (0, 1, 2, 3, 4, 7)]
    folder = folder_with(
        design_samples=design, shard_lines=lines, sweep_failures=failures
    )
    assert collect_sorted_tuples(plans.pending_sample_ranges(spark, folder)) == [
        (0, 1, 2),
        (3, 4, 2),
        (7, 7, 1),
    ]
    expected_causes = [
        ("no root", 3, 2, 2, make_timestamp(3), make_timestamp(5)),
        ("unknown", 2, 2, 1, None, None),
    ]
    assert collect_sorted_tuples(plans.failure_causes(spark, folder)) == expected_causes


def test_counts_each_invalid_value_once_by_mode(spark, folder_with):
    invalid_tokens = [
        {"t8": "nan", "t9": "-inf"},
        {"t8": "-0.0", "t9": "-3"},
        {"t0": "nan", "t9": "Infinity"},
    ]
    lines = [
        ("boost_rank0.dat", n, make_line("boost", sample(0), **tokens), None)
        for n, tokens in enumerate(invalid_tokens)
    ]
    actual = collect_sorted_tuples(
        plans.bad_values_by_mode(spark, folder_with(shard_lines=lines))
    )
    expected_counts = [(1, 0, 1, 0), (0, 2, 0, 1), *[(0, 0, 0, 0)] * 418]
    assert actual == [
        ("boost", mode, AXIS[mode], 3, *counts)
        for mode, counts in enumerate(expected_counts)
    ]


def test_streaming_statistics_and_activity_sessions_for_three_lines(spark, folder_with):
    events = [
        (1, make_timestamp(61)),
        (10, make_timestamp(0)),
        (100, make_timestamp(30)),
    ]
    lines = [
        ("linear_rank0.dat", scale, make_line("linear", sample(0), scale), timestamp)
        for scale, timestamp in events
    ]
    folder = folder_with(shard_lines=lines)
    log_spectrum = np.log10(spectrum("linear", sample(0)))
    statistics = collect_sorted_tuples(
        streaming.stream_mode_statistics(spark, folder).drop("kind")
    )
    expected = [
        (mode, 3, log_pk + 1, math.sqrt(2 / 3), log_pk, log_pk + 2)
        for mode, log_pk in enumerate(log_spectrum)
    ]
    np.testing.assert_allclose(statistics, expected, atol=1e-10)
    expected_sessions = [
        ("linear_rank0.dat", make_timestamp(0), make_timestamp(30), 2),
        ("linear_rank0.dat", make_timestamp(61), make_timestamp(61), 1),
    ]
    assert (
        collect_sorted_tuples(streaming.stream_shard_activity(spark, folder))
        == expected_sessions
    )


def test_flags_invalid_archive_rows_and_explodes_spectra_to_long_form(
    spark, folder_with
):
    log_spectra = {
        1: [2.0] * 420,
        2: [None, -INF, *[0.0] * 418],
        3: [NAN],
        4: None,
        6: [1.0] * 420,
    }
    folder = folder_with(
        prepared_params=[
            (row_id, "boost", "test", *sample(0)) for row_id in range(1, 6)
        ],
        prepared_spectra=[
            (row_id, "boost", "test", values) for row_id, values in log_spectra.items()
        ],
    )
    invalid_rows = [
        (2, "non_finite", 2),
        (3, "wrong_length", 1),
        (4, "wrong_length", None),
        (5, "no_spectrum", None),
    ]
    assert collect_sorted_tuples(
        plans.unusable_archive_rows(spark, folder).drop("kind", "split")
    ) == [*invalid_rows, (6, "no_params", 0)]
    powers = {1: [100] * 420, 2: [None, 0, *[1] * 418], 6: [10] * 420}
    expected = [
        (row_id, mode, AXIS[mode], log_spectra[row_id][mode], powers[row_id][mode])
        for row_id in powers
        for mode in range(420)
    ]
    assert (
        collect_sorted_tuples(
            plans.spectra_long_form(spark, folder).drop("kind", "split")
        )
        == expected
    )


def test_binds_settings_for_both_solvers(spark, folder_with):
    folder = folder_with(
        solver_configs=[config(0, h=0.5, redshifts=[0.8, None, NAN, 1 / 3, 0.8])]
    )
    settings_df = plans.bind_solver_settings(spark, folder)
    assert collect_sorted_tuples(
        settings_df, "solver", "flavor", "hubble", "n_species", "k_max", "use_nonlinear"
    ) == [
        ("a", "linear", 50, 3.046, 2, False),
        ("a", "nonlinear", 50, 3.046, 2, True),
        ("b", "linear", 0.5, 2.03, 5, False),
        ("b", "nonlinear", 0.5, 2.03, 5, True),
    ]
    assert (
        collect_sorted_tuples(settings_df, "tau", "k_pivot", "z_list")
        == [(0.05, 0.05, "0.800000,0.333333,0.800000")] * 4
    )


def test_handles_cosmology_with_incomplete_curves(spark, folder_with):
    grid = (0.01, 0.1, 1.0)
    solver_config = config(
        0, h=0.5, redshifts=[0.5], kh_min=0.01, kh_max=1.0, n_points=3
    )
    curves = make_points("a", "linear", [1.0, 2.0, 4.0], grid) + make_points(
        "a", "nonlinear", [3.0, 3.0], grid
    )
    curves += make_points("b", "linear", [5.0] * 3, grid) + make_points(
        "b", "nonlinear", [7.0], grid, z=2.0
    )
    recomputed_point = (0, "a", "linear", 0.5, 1, 0.1, 0.0, make_timestamp(9))
    folder = folder_with(
        solver_configs=[solver_config], solver_points=[*curves, recomputed_point]
    )

    assert collect_sorted_tuples(
        plans.solver_curve_completeness(spark, folder).drop("config_id")
    ) == [
        ("a", "linear", 0.5, 4, 3, 2, "complete"),
        ("a", "nonlinear", 0.5, 2, 2, 1, "incomplete"),
        ("b", "linear", 0.5, 3, 3, 1, "complete"),
        ("b", "nonlinear", 0.5, 0, 0, 0, "missing"),
        ("b", "nonlinear", 2.0, 1, 1, 1, "unrequested"),
    ]
    missing_keys = [
        ("a", "linear", 1),
        ("a", "nonlinear", 2),
        *[("b", "nonlinear", point) for point in range(3)],
    ]
    expected_missing = [
        (*key, pytest.approx(grid[key[2]]), pytest.approx(grid[key[2]] / 2))
        for key in missing_keys
    ]
    assert (
        collect_sorted_tuples(
            plans.missing_evaluation_points(spark, folder).drop("config_id", "z")
        )
        == expected_missing
    )
    assert collect_sorted_tuples(
        plans.collect_solver_curves(spark, folder).drop("config_id", "z")
    ) == [
        ("a", "linear", 2, [0, 2], [0.005, 0.5], [8, 32]),
        ("a", "nonlinear", 2, [0, 1], [0.005, 0.05], [24, 24]),
        ("b", "linear", 3, [0, 1, 2], list(grid), [5, 5, 5]),
        ("b", "nonlinear", 1, [0], [0.01], [7]),
    ]
    assert collect_sorted_tuples(plans.solver_boost(spark, folder)) == [
        (0, "a", 0.5, 0, 0.01, 3),
        (0, "a", 0.5, 1, 0.1, INF),
    ]
