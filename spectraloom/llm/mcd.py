"""Minimum covariance determinant (MCD) estimation for any number of groups, without sampling.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest determinant. It is
approximated with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999), which refit to the half nearest the
current estimate. Each step is one aggregation. Moments are summed into narrow distance bins (shells), which are
accumulated nearest first until they cover half the points, with a fractional weight for the last bin. This avoids
sorting or collecting a group's points. Only the estimates are collected to the driver, in bounded batches of groups.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, median

from spectraloom.functions.matrices import (
    NewColumns,
    matrix_to_curves,
    curves_to_matrix,
    map_blocks,
)
from spectraloom.llm.arrays import partial_sums
from spectraloom.operators.sampling import split_into_batches
from spectraloom.runtime import create_local_df, materialize, ship_library

GROUPS_AT_ONCE = 20_000
SHELLS_PER_DOUBLING = 16
N_SHELLS = 48 * SHELLS_PER_DOUBLING
SHELLS_PER_TASK = 50_000
INLIER_SHARE = 0.975

MODEL_FIELDS = "group long, center array<double>, whitening array<double>"


def chi_square_cdf(x: float, dof: int) -> float:
    half = x / 2
    tail = math.erfc(math.sqrt(half)) if dof % 2 else 0.0
    powers = [k / 2 for k in range(dof % 2, dof, 2)]
    return (
        1
        - tail
        - math.exp(-half) * sum(half**power / math.gamma(power + 1) for power in powers)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, using the ``center`` and ``whitening`` columns."""
    components = [
        " + ".join(
            f"whitening[{row * n_dimensions + i}] * (point[{i}] - center[{i}])"
            for i in range(row + 1)
        )
        for row in range(n_dimensions)
    ]
    return expr(" + ".join(f"pow({component}, 2)" for component in components))


class _Estimates(NamedTuple):
    """One estimate per initialization and group, ordered by initialization, then by group."""

    center: np.ndarray
    whitening: np.ndarray
    log_det: np.ndarray

    @classmethod
    def of(
        cls, moments: np.ndarray, floors: np.ndarray, support_fraction: float
    ) -> "_Estimates":
        """Build estimates from the moments of the nearest ``support_fraction`` of each group's points.

        A consistency correction removes the truncation bias for normally distributed data.
        """
        n = len(floors)
        rows, columns = np.triu_indices(n + 1)
        means = np.zeros((len(moments), n + 1, n + 1))
        means[:, rows, columns] = means[:, columns, rows] = moments / moments[:, :1]
        center = means[:, 0, 1:]
        covariance = means[:, 1:, 1:] - center[:, :, None] * center[:, None, :]
        correction = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, n), n + 2
        )
        cholesky = np.linalg.cholesky(correction * covariance + np.diag(floors**2))
        return cls(
            center,
            np.linalg.inv(cholesky),
            2 * np.log(np.diagonal(cholesky, axis1=1, axis2=2)).sum(axis=1),
        )


def _inner_moments(
    points: DataFrame,
    groups: np.ndarray,
    estimates: _Estimates,
    half: bool = False,
    limit: float = math.inf,
) -> np.ndarray:
    """Return the count, sums and cross-products per estimate: summed upper triangles of ``(1, *point)`` outer products.

    Aggregates the group's points within squared distance ``limit``, or only the nearest half if ``half`` is set.
    """
    broadcast = points.sparkSession.sparkContext.broadcast((groups, estimates))
    n = estimates.center.shape[1]
    rows, columns = np.triu_indices(n + 1)

    def bin_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        group_ids, (centers, whitenings, _) = broadcast.value
        for batch in batches:
            coords = curves_to_matrix(batch, "point", n)
            augmented = np.column_stack([np.ones(len(coords)), coords])
            for offset in range(0, len(centers), len(group_ids)):
                model = offset + group_ids.searchsorted(batch["group"].to_numpy())
                sq_dist = np.square(
                    np.einsum("ijk,ik->ij", whitenings[model], coords - centers[model])
                ).sum(axis=1)
                shell = np.minimum(
                    SHELLS_PER_DOUBLING * np.log2(1 + 1e6 * sq_dist), N_SHELLS - 1
                ).astype(int)
                mask = sq_dist <= limit
                yield (model * N_SHELLS + shell)[mask], augmented[mask][
                    :, rows
                ] * augmented[mask][:, columns]

    def sum_by_shell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sums in partial_sums(bin_moments(batches), SHELLS_PER_TASK):
            yield pa.record_batch(
                {
                    "model": keys // N_SHELLS,
                    "shell": keys % N_SHELLS,
                    "moments": matrix_to_curves(sums),
                }
            )

    def merge_shells(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shell_moments = np.zeros((N_SHELLS, len(rows)))
        for batch in batches:
            np.add.at(
                shell_moments,
                batch["shell"].to_numpy(),
                curves_to_matrix(batch, "moments", len(rows)),
            )
        counts = shell_moments[:, 0]
        support_size = counts.sum() // 2 + 1 if half else counts.sum()
        weights = np.clip(
            (support_size - counts.cumsum() + counts) / np.maximum(counts, 1), 0, 1
        )
        yield pa.record_batch(
            {"model": [key[0].as_py()], "moments": [weights @ shell_moments]}
        )

    partials = points.mapInArrow(
        sum_by_shell, "model long, shell long, moments array<double>"
    )
    totals = (
        partials.groupBy("model")
        .applyInArrow(merge_shells, "model long, moments array<double>")
        .toArrow()
    )
    broadcast.destroy()
    return curves_to_matrix(totals.sort_by("model"), "moments", len(rows))


def _fit_groups(points: DataFrame, floors: np.ndarray, tolerance: float) -> DataFrame:
    n = len(floors)
    # Round to reduce the number of distinct values, which keeps the median's aggregation state small.
    medians = [
        median(F.round(col("point")[i] / floor, 1)) * floor
        for i, floor in enumerate(floors.tolist())
    ]
    group_medians = (
        points.groupBy("group")
        .agg(array(*medians).alias("median"))
        .toArrow()
        .sort_by("group")
    )
    groups = group_medians["group"].to_numpy()

    floor_whitening = np.tile(np.diag(1 / floors), (len(groups), 1, 1))
    median_init = _Estimates(
        curves_to_matrix(group_medians, "median", n),
        floor_whitening,
        np.full(len(groups), np.inf),
    )
    mean_init = _Estimates.of(
        _inner_moments(points, groups, median_init), floors, 1.0
    )._replace(log_det=median_init.log_det)
    current = _Estimates(*map(np.concatenate, zip(mean_init, median_init)))
    unconverged = np.ones(2 * len(groups), bool)
    while unconverged.any():
        updated = _Estimates.of(
            _inner_moments(points, groups, current, half=True), floors, 0.5
        )
        improvement = current.log_det - updated.log_det
        for old, new in zip(current, updated):
            old[unconverged] = new[unconverged]
        unconverged &= improvement >= tolerance

    best_indices = current.log_det.round(6).reshape(2, -1).argmin(axis=0) * len(
        groups
    ) + np.arange(len(groups))
    best = _Estimates(*(field[best_indices] for field in current))
    inlier_moments = _inner_moments(
        points, groups, best, limit=chi_square_quantile(INLIER_SHARE, n)
    )
    center, whitening, _ = _Estimates.of(inlier_moments, floors, INLIER_SHARE)
    models = zip(
        groups.tolist(), center.tolist(), whitening.reshape(-1, n * n).tolist()
    )
    return materialize(create_local_df(points.sparkSession, list(models), MODEL_FIELDS))


def fit_mcd(
    points: DataFrame, floors: Sequence[float], tolerance: float = 0.01
) -> DataFrame:
    """Fit a stored table of ``group long, point array<double>``. Returns ``group, center, whitening``.

    ``floors`` are deviations whose squares are added to the variances. They keep the covariance regular in a group of
    any size, and where half a group agrees on a coordinate. There are two starts: the classical estimate, and a ball
    around the coordinate-wise median. Each is concentrated until its log determinant falls by less than ``tolerance``.
    The better one is then refitted to all points within its 97.5% ellipsoid. ``whitening`` is the inverse of the
    covariance's Cholesky factor, row by row.
    """
    ship_library(points.sparkSession)
    n_batches = math.ceil(points.select("group").distinct().count() / GROUPS_AT_ONCE)
    nonempty_batches = (
        batch
        for batch in split_into_batches(points, ["group"], n_batches)
        if not batch.isEmpty()
    )
    models = [
        _fit_groups(batch, np.array(floors), tolerance) for batch in nonempty_batches
    ]
    return (
        reduce(DataFrame.union, models)
        if models
        else create_local_df(points.sparkSession, [], MODEL_FIELDS)
    )


def shrink_to_prior(models: DataFrame, n_dimensions: int) -> DataFrame:
    """Shrink each mean and covariance toward the prior (``prior_center``, ``prior_whitening``) with weight ``pull``."""

    def get_moments(block: pa.RecordBatch, prefix: str) -> np.ndarray:
        whitening = curves_to_matrix(
            block, f"{prefix}whitening", n_dimensions**2
        ).reshape(-1, n_dimensions, n_dimensions)
        covariance = np.linalg.inv(whitening.mT @ whitening).reshape(len(block), -1)
        return np.hstack(
            [curves_to_matrix(block, f"{prefix}center", n_dimensions), covariance]
        )

    def apply_shrinkage(block: pa.RecordBatch) -> NewColumns:
        shrinkage = block["pull"].to_numpy()[:, None]
        shrunk_moments = (1 - shrinkage) * get_moments(
            block, ""
        ) + shrinkage * get_moments(block, "prior_")
        center, covariance = np.hsplit(shrunk_moments, [n_dimensions])
        cholesky = np.linalg.cholesky(
            covariance.reshape(-1, n_dimensions, n_dimensions)
        )
        return {
            "center": center,
            "whitening": np.linalg.inv(cholesky).reshape(len(block), -1),
        }

    input_cols = ["pull", "center", "whitening", "prior_center", "prior_whitening"]
    return map_blocks(
        models,
        apply_shrinkage,
        "center array<double>, whitening array<double>",
        dropped=input_cols,
    )
