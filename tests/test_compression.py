import numpy as np
import pytest

from spectraloom import plans
from spectraloom.operators.principal_components import fit_bases
from spectraloom.plans.compression import load_bases, restore_spectra
from spectraloom.sources.tables import Folder
from tests.checking import rms, collect_rows, sql
from tests.made_up import union_tables, make_prepared_rows, sample

RMSE_LIMIT = np.log10(1.0005)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_components_and_reconstruction_errors_match_numpy_svd(
    spark, request, tables, out
):
    folder = request.getfixturevalue(tables)
    all_rows = collect_rows(
        plans.compress_spectra(spark, folder, out).orderBy("row_id")
    )
    restored = {
        row["row_id"]: row["log_values"]
        for row in collect_rows(restore_spectra(spark, out))
    }
    for kind in ("linear", "boost"):
        examples = sql(folder, f"FROM examples WHERE kind = '{kind}' ORDER BY row_id")
        rows = [row for row in all_rows if row["kind"] == kind]
        assert [(row["row_id"], row["split"]) for row in rows] == [
            (row["row_id"], row["split"]) for row in examples
        ]
        log_spectra, is_train = np.array([row["log_values"] for row in examples]), [
            row["split"] == "train" for row in rows
        ]
        centred = log_spectra - log_spectra[is_train].mean(axis=0)
        _, _, axes = np.linalg.svd(centred[is_train])
        n_components = next(
            n
            for n in range(421)
            if rms((centred - centred @ axes[:n].T @ axes[:n])[is_train]) <= RMSE_LIMIT
        )
        coefficients = centred @ axes[:n_components].T
        errors = coefficients @ axes[:n_components] - centred

        assert {row["n_components"] for row in rows} == {n_components}
        np.testing.assert_allclose(
            np.abs([row["coefficients"] for row in rows]),
            np.abs(coefficients),
            atol=1e-7,
        )
        np.testing.assert_allclose(
            [row["rmse"] for row in rows],
            np.sqrt(np.mean(errors**2, axis=1)),
            atol=1e-8,
        )
        np.testing.assert_allclose(
            [row["max_abs_resid"] for row in rows],
            np.abs(10**errors - 1).max(1),
            atol=1e-8,
        )
        np.testing.assert_allclose(
            [restored[row["row_id"]] for row in rows], log_spectra + errors, atol=1e-8
        )


def test_zero_variance_needs_no_components_and_kind_without_training_data_is_skipped(
    spark, folder_with
):
    datasets = (
        make_prepared_rows("linear", "train", [3]),
        make_prepared_rows("linear", "test", [7]),
        make_prepared_rows("boost", "test", [8]),
    )
    test, train = collect_rows(
        plans.compress_spectra(spark, folder_with(**union_tables(*datasets))).orderBy(
            "split"
        )
    )
    assert (
        train["n_components"],
        train["coefficients"],
        train["rmse"],
        train["max_abs_resid"],
    ) == (0, [], 0, 0)
    assert (test["kind"], test["n_components"]) == ("linear", 0) and test[
        "rmse"
    ] > 100 * RMSE_LIMIT


def test_bases_are_fitted_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row: tuple) -> tuple:
        rows_read.add(1)
        return row

    rdd = spark.sparkContext.parallelize(
        [("linear", [1.0 * i, 1.0 * i * i]) for i in range(12)], 3
    ).map(count_row)
    bases = fit_bases(
        spark.createDataFrame(rdd, "kind string, log_values array<double>"),
        2,
        RMSE_LIMIT,
    )
    assert (len(bases["linear"].components), rows_read.value) == (2, 12)


@pytest.mark.parametrize("n_tasks", [1, 7])
def test_basis_is_stable_across_partitions_and_batches_with_large_mean(spark, n_tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    log_spectra = 1e6 + np.random.default_rng(0).normal(size=(40, 5)).cumsum(axis=0)
    rows = [("linear", row) for row in log_spectra.tolist()] + [
        ("boost", log_spectra[0].tolist())
    ]
    rdd = session.sparkContext.parallelize(rows, n_tasks)
    bases = fit_bases(
        session.createDataFrame(rdd, "kind string, log_values array<double>"),
        5,
        RMSE_LIMIT,
    )

    means, components, variances = bases["linear"]
    np.testing.assert_allclose(means, log_spectra.mean(axis=0), rtol=1e-14)
    np.testing.assert_allclose(
        components.T * variances @ components,
        np.cov(log_spectra.T, bias=True),
        atol=1e-8,
    )
    assert bases["boost"].means.tolist() == log_spectra[0].tolist() and not len(
        bases["boost"].components
    )


def test_keeps_duplicate_ids_and_drops_null_keys_and_spectra(spark, folder_with, out):
    tables = union_tables(make_prepared_rows("linear", "train", [1, 2, 2, 3]))
    log_spectra = np.array([row[-1] for row in tables["prepared_spectra"]])
    null_keys = [(None, "linear", "train"), (4, None, "train"), (5, "linear", None)]
    tables["prepared_params"] += [
        (*key, *sample(4)) for key in [*null_keys, (6, "linear", "train")]
    ]
    tables["prepared_spectra"] += [
        *[(*key, log_spectra[0].tolist()) for key in null_keys],
        (6, "linear", "train", None),
    ]
    rows = collect_rows(plans.compress_spectra(spark, folder_with(**tables), out))

    # Join fan-out: two parameter rows and two spectra yield four examples, each matching four coefficient rows.
    assert sorted(row["row_id"] for row in rows) == [1, *[2] * 16, 3]
    means = load_bases(Folder(spark, out))["linear"].means
    np.testing.assert_allclose(
        means, np.average(log_spectra, axis=0, weights=[1, 2, 2, 1]), atol=1e-12
    )


def test_empty_training_set_returns_no_bases(spark):
    assert (
        fit_bases(
            spark.createDataFrame([], "kind string, log_values array<double>"),
            5,
            RMSE_LIMIT,
        )
        == {}
    )
