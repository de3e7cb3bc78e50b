"""Principal component analysis (PCA) of log spectra: fitting, projection and reconstruction.

Tasks sum cross products locally, so the size of what is shuffled and decomposed depends only on the number of modes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spectraloom.functions.curves import explode_modes
from spectraloom.functions.matrices import matrix_to_curves, curves_to_matrix
from spectraloom.layout import KINDS
from spectraloom.runtime import collect_bounded, ship_library

# Limits a scatter matrix to 200 MB. Each task and the driver hold one matrix per kind.
MAX_MODES = 5_000


class Basis(NamedTuple):
    """A PCA basis: the mean spectrum and unit-length components, one per row, in descending order of variance."""

    means: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def coefficients(self, log_values: np.ndarray) -> np.ndarray:
        return (log_values - self.means) @ self.components.T

    def log_values(self, coefficients: np.ndarray) -> np.ndarray:
        return self.means + coefficients @ self.components


@dataclass
class _Moments:
    """Accumulator for the count, means and scatter matrix (sums of centred cross products) of a set of examples.

    ``sums`` has one column per mode, and either one row per mode or only the last mode's row.
    """

    n_examples: int = 0
    means: np.ndarray | float = 0.0
    sums: np.ndarray | float = 0.0

    def add(self, n_examples: int, means: np.ndarray, sums: np.ndarray) -> None:
        """Merge in partial moments using the Chan-Golub-LeVeque update, which avoids catastrophic cancellation."""
        delta = means - self.means
        weight = n_examples / (self.n_examples + n_examples)
        self.sums += sums
        self.sums += np.outer(delta[-len(sums) :], delta * (self.n_examples * weight))
        self.means += delta * weight
        self.n_examples += n_examples


def _split_by_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        yield from (
            (kind.as_py(), batch.filter(pc.equal(batch["kind"], kind)))
            for kind in batch["kind"].unique()
        )


def _collect_by_kind(df: DataFrame, n_modes: int) -> dict[str, pa.Table]:
    table = collect_bounded(
        df, len(KINDS) * n_modes, "the sums per kind and mode"
    ).sort_by("mode_idx")
    return {
        kind.as_py(): table.filter(pc.equal(table["kind"], kind))
        for kind in table["kind"].unique()
    }


def _centred_products(examples: DataFrame, n_modes: int) -> DataFrame:
    """Compute ``n_examples``, the ``mean`` and the lower-triangular scatter matrix row ``sums`` per kind and mode.

    Tasks centre on their local means, so one pass computes all three. The upper triangle follows by symmetry.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(_Moments)
        for kind, batch in _split_by_kind(batches):
            values = curves_to_matrix(batch, "log_values", n_modes)
            means = values.mean(axis=0)
            centred = values - means
            totals[kind].add(len(batch), means, centred.T @ centred)
        for kind, total in totals.items():
            triangle = [row[: mode + 1] for mode, row in enumerate(total.sums)]
            yield pa.record_batch(
                {
                    "kind": [kind],
                    "n_examples": [total.n_examples],
                    "means": [total.means],
                    "triangle": [triangle],
                }
            )

    def merge_moments(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        kind = key[0].as_py()
        mode = key[1].as_py()
        total = _Moments()
        for batch in batches:
            means, sums = (
                curves_to_matrix(batch, name, mode + 1) for name in ("means", "sums")
            )
            for task_moments in zip(
                batch["n_examples"].to_pylist(), means, sums[:, np.newaxis]
            ):
                total.add(*task_moments)
        merged = {
            "n_examples": [total.n_examples],
            "mean": [total.means[mode]],
            "sums": matrix_to_curves(total.sums),
        }
        yield pa.record_batch({"kind": [kind], "mode_idx": [mode], **merged})

    partial_moments = examples.select("kind", "log_values").mapInArrow(
        compute_moments,
        "kind string, n_examples bigint, means array<double>, triangle array<array<double>>",
    )
    return (
        partial_moments.select(
            "kind", "n_examples", "means", explode_modes("triangle", "sums")
        )
        .withColumn("means", F.slice("means", 1, col("mode_idx") + 1))
        .groupBy("kind", "mode_idx")
        .applyInArrow(
            merge_moments,
            "kind string, mode_idx bigint, n_examples bigint, mean double, sums array<double>",
        )
    )


def fit_bases(examples: DataFrame, n_modes: int, max_rmse: float) -> dict[str, Basis]:
    """Fit the smallest PCA basis per kind that reconstructs its materialized examples within ``max_rmse``.

    A basis may have zero components.
    """
    if n_modes > MAX_MODES:
        raise ValueError(
            f"the products of {n_modes} modes are too many to decompose; at most {MAX_MODES} modes fit"
        )
    ship_library(examples.sparkSession)

    def decompose(products: pa.Table) -> Basis:
        sums = pc.list_flatten(products["sums"]).to_numpy()
        covariance = np.zeros((n_modes, n_modes))
        covariance[np.tri(n_modes, dtype=bool)] = (
            sums / products["n_examples"][0].as_py()
        )
        variances, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
        # Variances are in ascending order, and the dropped ones sum to the mean squared error per spectrum.
        n_dropped = np.count_nonzero(
            np.maximum(variances, 0).cumsum() <= n_modes * max_rmse**2
        )
        components = eigenvectors.T[n_dropped:][::-1]
        signs = np.sign(
            np.take_along_axis(
                components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
            )
        )
        return Basis(
            products["mean"].to_numpy(), components * signs, variances[n_dropped:][::-1]
        )

    products = _collect_by_kind(_centred_products(examples, n_modes), n_modes)
    return {kind: decompose(table) for kind, table in products.items()}


def _transform_with_bases(
    df: DataFrame,
    bases: Mapping[str, Basis],
    in_col: str,
    out_col: str,
    func: Callable[[Basis, np.ndarray], np.ndarray],
) -> DataFrame:
    ship_library(df.sparkSession)
    bases_bc = df.sparkSession.sparkContext.broadcast(dict(bases))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for kind, batch in _split_by_kind(batches):
            matrix = (
                batch[in_col]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(batch[in_col][0]))
            )
            yield batch.drop_columns(in_col).append_column(
                out_col, matrix_to_curves(func(bases_bc.value[kind], matrix))
            )

    output_schema = f"{df.drop(in_col).schema.toDDL()}, {out_col} array<double>"
    return df.filter(col("kind").isin(*bases)).mapInArrow(
        transform_batches, output_schema
    )


def project(examples: DataFrame, bases: Mapping[str, Basis]) -> DataFrame:
    """Replace ``log_values`` with their PCA ``coefficients``. Kinds without a basis are dropped."""
    return _transform_with_bases(
        examples, bases, "log_values", "coefficients", Basis.coefficients
    )


def reconstruct(
    df: DataFrame, bases: Mapping[str, Basis], out_col: str = "log_values"
) -> DataFrame:
    """Replace ``coefficients`` with the reconstructed log spectrum."""
    return _transform_with_bases(df, bases, "coefficients", out_col, Basis.log_values)
