"""Tests for emulator gradient computation, memory usage and model persistence."""

import numpy as np
import pytest

from spectraloom.emulator import store
from spectraloom.emulator.network import Emulator, Scalers
from spectraloom.emulator.store import load_emulator, load_emulators, save_emulators
from spectraloom.plans.inputs import read_prepared_examples
from spectraloom.runtime import materialize
from spectraloom.sources.tables import Folder
from tests.checking import assert_same_rows, measure_peak_bytes, sql


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return materialize(read_prepared_examples(Folder(spark, odd_dir), "linear"))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    scalers = Scalers(
        rng.normal(size=2),
        rng.uniform(1, 2, 2),
        rng.normal(size=3),
        rng.uniform(1, 2, 3),
    )
    model = Emulator.untrained("linear", ["x", "y"], scalers, [4, 3], seed=0)
    model = model.with_theta(rng.normal(size=model.theta.size))
    inputs = rng.normal(size=(7, 2))
    targets = rng.normal(size=(7, 3))

    def compute_loss(theta: np.ndarray) -> float:
        return np.sum((model.with_theta(theta).log_predict(inputs) - targets) ** 2)

    steps = 1e-6 * np.eye(model.theta.size)
    expected = [
        (compute_loss(model.theta + step) - compute_loss(model.theta - step)) / 2e-6
        for step in steps
    ]
    squared_error, gradient = model.squared_error_gradient(inputs, targets)
    assert squared_error == pytest.approx(compute_loss(model.theta))
    np.testing.assert_allclose(gradient, expected, rtol=1e-5, atol=1e-6)
    assert model.n_weights == 3 * 4 + 5 * 3 + 4 * 3


def test_save_upserts_models_and_preserves_exact_values(spark, odd_dir, out):
    for name, model in [*load_emulators(Folder(spark, odd_dir)).items()] * 2:
        save_emulators(Folder(spark, out), {name: model})
    for table in ("emulators", "emulator_units"):
        statement = f"SELECT model_name, * EXCLUDE (model_name) FROM {table}"
        assert_same_rows(sql(out, statement), sql(odd_dir, statement), absolute=0)


def test_load_rejects_missing_and_oversized_models(spark, odd_dir, monkeypatch):
    with pytest.raises(KeyError, match="no model named other"):
        load_emulator(Folder(spark, odd_dir), "other")
    monkeypatch.setattr(store, "MAX_WEIGHTS", 100)
    with pytest.raises(ValueError, match="too many to broadcast"):
        load_emulator(Folder(spark, odd_dir), "linear_main")


def test_gradient_keeps_one_copy_of_residuals_in_memory():
    rng = np.random.default_rng(0)
    scalers = Scalers(
        np.zeros(2), np.ones(2), rng.normal(size=420), rng.uniform(1, 2, 420)
    )
    model = Emulator.untrained("linear", ["x", "y"], scalers, [4, 3], seed=0)
    inputs = rng.normal(size=(512, 2))
    targets = rng.normal(size=(512, 420))
    for array in (inputs, targets, model.theta, *scalers):
        array.flags.writeable = False

    (squared_error, _), peak_bytes = measure_peak_bytes(
        lambda: model.squared_error_gradient(inputs, targets)
    )
    assert peak_bytes < 1.5 * targets.nbytes
    assert squared_error == pytest.approx(np.sum((scalers.output_mean - targets) ** 2))
