"""Invert an emulator: find the parameters that best reproduce a spectrum. Each row is fitted independently.

Optimizer steps are vectorized across the fits in a block, as the network is several times faster on batched inputs.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spectraloom.emulator.network import Emulator
from spectraloom.functions.matrices import (
    BLOCK_ROWS,
    NewColumns,
    columns_to_matrix,
    matrix_to_curves,
    curves_to_matrix,
    map_blocks,
)
from spectraloom.layout import SEED, ParameterRange

MAX_STEPS = 60
# A fit has converged once a step changes the RMSE by less than this.
TOLERANCE = 2e-8
_FINITE_DIFF_STEP = 1e-6
# Matrix products round rows in a partial tile differently. Padding to full tiles keeps a fit independent of its batch.
# Tile height depends on the CPU's vector width, so this is a multiple of 8, 12, 16 and 24.
_TILE_ROWS = 48

# Takes fit indices and a stack of points for each fit. Returns the residuals of all modes at every point.
ResidualFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[..., None])[..., 0]


def _newton_steps(
    hessian: np.ndarray, gradient: np.ndarray, active_set: np.ndarray
) -> np.ndarray:
    """Return the Newton step that minimizes each quadratic over the coordinates outside the active set."""
    steps = np.zeros_like(gradient)
    n_free = (~active_set).sum(axis=1)
    for size in np.unique(n_free[n_free > 0]):
        fit_idx = np.flatnonzero(n_free == size)
        free_idx = np.nonzero(~active_set[fit_idx])[1].reshape(-1, size)
        reduced_hessian = hessian[
            fit_idx[:, None, None], free_idx[:, :, None], free_idx[:, None, :]
        ]
        steps[fit_idx[:, None], free_idx] = -np.linalg.solve(
            reduced_hessian, gradient[fit_idx[:, None], free_idx, None]
        )[..., 0]
    return steps


def _solve_box_qp(
    hessian: np.ndarray, gradient: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Minimize the convex quadratic around each point over the unit cube, using an active-set method."""
    trials, active_set, fit_idx = (
        points.copy(),
        np.zeros(points.shape, bool),
        np.arange(len(points)),
    )

    def compute_gradients(fit_idx: np.ndarray) -> np.ndarray:
        return gradient[fit_idx] + _batch_matvec(
            hessian[fit_idx], trials[fit_idx] - points[fit_idx]
        )

    for _ in range(4 * points.shape[1]):
        steps = _newton_steps(
            hessian[fit_idx], compute_gradients(fit_idx), active_set[fit_idx]
        )
        step_limits = np.divide(
            (steps > 0) - trials[fit_idx],
            steps,
            out=np.full(steps.shape, np.inf),
            where=steps != 0,
        )
        trials[fit_idx] = np.clip(
            trials[fit_idx]
            + np.fmin(1.0, step_limits.min(axis=1, keepdims=True)) * steps,
            0,
            1,
        )
        kkt_violation = (
            active_set[fit_idx]
            * compute_gradients(fit_idx)
            * np.sign(trials[fit_idx] - 0.5)
        )
        blocked = step_limits.min(axis=1) < 1
        released = ~blocked & (kkt_violation.max(axis=1) > 0)
        active_set[fit_idx[blocked], step_limits[blocked].argmin(axis=1)] = True
        active_set[fit_idx[released], kkt_violation[released].argmax(axis=1)] = False
        if not len(fit_idx := fit_idx[blocked | released]):
            break
    return trials


def _levenberg_marquardt(
    residual_fn: ResidualFn, fit_idx: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Optimize the selected points in place within the unit cube. Returns their RMSE, and NaN for other points."""
    n_points = len(points)
    identity = np.eye(points.shape[1])
    rmse = np.full(n_points, np.nan)
    damping = np.full(n_points, 1e-4)
    hessian = np.empty((n_points, *identity.shape))
    gradient = np.empty_like(points)
    batch_size = max(1, BLOCK_ROWS // len(identity))

    def evaluate(
        fit_idx: np.ndarray, eval_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        residuals = residual_fn(fit_idx, eval_points[:, None])[:, 0]
        return np.sqrt(np.mean(residuals**2, axis=1)), residuals

    def linearize(fit_idx: np.ndarray, residuals: np.ndarray) -> None:
        for start in range(0, len(fit_idx), batch_size):
            batch_idx = fit_idx[start : start + batch_size]
            batch_residuals = residuals[start : start + batch_size]
            jacobian = (
                residual_fn(
                    batch_idx, points[batch_idx, None] + _FINITE_DIFF_STEP * identity
                )
                - batch_residuals[:, None]
            ) / _FINITE_DIFF_STEP
            hessian[batch_idx], gradient[batch_idx] = (
                jacobian @ jacobian.mT,
                _batch_matvec(jacobian, batch_residuals),
            )

    rmse[fit_idx], residuals = evaluate(fit_idx, points[fit_idx])
    accepted = np.ones(len(fit_idx), bool)
    for _ in range(MAX_STEPS):
        if not len(fit_idx):
            break
        # Jacobians dominate the cost, so compute them only at accepted points that need another step.
        linearize(fit_idx[accepted], residuals[accepted])
        ridge = (damping[fit_idx] * hessian[fit_idx].max(axis=(1, 2)) + 1e-30)[
            :, None, None
        ] * identity
        trials = _solve_box_qp(
            hessian[fit_idx] + ridge, gradient[fit_idx], points[fit_idx]
        )
        trial_rmse, residuals = evaluate(fit_idx, trials)
        improvement = rmse[fit_idx] - trial_rmse
        accepted = improvement > 0
        unconverged = ~(np.abs(improvement) < TOLERANCE)
        rmse[fit_idx[accepted]], points[fit_idx[accepted]] = (
            trial_rmse[accepted],
            trials[accepted],
        )
        damping[fit_idx] = np.where(
            accepted, np.maximum(damping[fit_idx] / 6, 1e-12), damping[fit_idx] * 8
        )
        fit_idx, residuals, accepted = (
            fit_idx[unconverged],
            residuals[unconverged],
            accepted[unconverged],
        )
    return rmse


def fit_parameters(
    df: DataFrame,
    emulator: Emulator,
    parameters: Sequence[str],
    free_ranges: Sequence[ParameterRange],
    n_starts: int,
) -> DataFrame:
    """Add the ``fitted`` parameter values and the ``fit_rmse`` between their log prediction and ``log_values``.

    Parameters in ``free_ranges`` are optimized within their bounds, starting from the centre and from additional
    seeded points; their input values are ignored. The others stay fixed. A NaN prediction gives a null ``fitted``
    and a NaN ``fit_rmse``.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(emulator)
    free_idx = [parameters.index(bounds.param) for bounds in free_ranges]
    input_idx = list(map(parameters.index, emulator.input_names))
    lo, hi = np.array([(bounds.lo, bounds.hi) for bounds in free_ranges]).T
    starts = np.vstack(
        [
            np.full(len(free_ranges), 0.5),
            np.random.default_rng(SEED).random((n_starts - 1, len(free_ranges))),
        ]
    )

    def to_parameter_values(base_values: np.ndarray, points: np.ndarray) -> np.ndarray:
        values = np.repeat(base_values[:, None], points.shape[1], axis=1)
        values[..., free_idx] = lo * (1 - points) + hi * points
        return values

    def fit_block(block: pa.RecordBatch) -> NewColumns:
        model = broadcast_model.value
        row_idx = np.arange(len(block))
        base_values = columns_to_matrix(block, parameters)
        targets = curves_to_matrix(block, "log_values", model.n_modes)

        def compute_residuals(fit_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
            inputs = to_parameter_values(
                base_values[fit_idx // n_starts], points
            ).reshape(-1, len(parameters))[:, input_idx]
            log_pred = model.log_predict(
                np.pad(inputs, [(0, -len(inputs) % _TILE_ROWS), (0, 0)])
            )[: len(inputs)]
            return (
                log_pred.reshape(*points.shape[:2], model.n_modes)
                - targets[fit_idx // n_starts, None]
            )

        points = np.tile(starts, (len(block), 1))
        valid = ~np.isnan(
            compute_residuals(row_idx * n_starts, points[::n_starts, None])
        ).any(axis=(1, 2))
        rmse = _levenberg_marquardt(
            compute_residuals, np.flatnonzero(valid.repeat(n_starts)), points
        )
        best_idx = (
            row_idx * n_starts
            + rmse.reshape(-1, n_starts).argsort(axis=1, stable=True)[:, 0]
        )
        fitted = to_parameter_values(base_values, points[best_idx, None])[valid, 0]
        fitted[:, free_idx] = fitted[:, free_idx].clip(lo, hi)
        return {"fitted": matrix_to_curves(fitted, valid), "fit_rmse": rmse[best_idx]}

    return map_blocks(df, fit_block, "fitted array<double>, fit_rmse double")
