"""Applying emulators to DataFrames, batch or streaming, without a shuffle.

Each task multiplies whole blocks of rows by the broadcast weights and returns only the measures
that were asked for, so a report that needs one number per row never moves a predicted spectrum.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from spectraloom.emulator.network import Emulator
from spectraloom.functions.matrices import (
    NewColumns,
    columns_to_matrix,
    matrix_to_curves,
    curves_to_matrix,
    map_blocks,
)
from spectraloom.layout import RESIDUAL_WINDOW, ParameterRange

# Predictions that make a task of a reasonable length and output size.
ROWS_PER_TASK = 50_000


class _Comparison:
    """A block's predictions beside its truth, which is ``log_values`` or else ``spectrum``."""

    def __init__(self, block: pa.RecordBatch, log_pred: np.ndarray):
        self.block, self.log_pred = block, log_pred

    def _curves(self, name: str) -> np.ndarray:
        return curves_to_matrix(self.block, name, self.log_pred.shape[1])

    @cached_property
    def log_truth(self) -> np.ndarray:
        if "log_values" in self.block.column_names:
            return self._curves("log_values")
        return np.log10(self._curves("spectrum"))

    @cached_property
    def known(self) -> np.ndarray:
        """The modes at which the truth is not null."""
        return ~np.isnan(self.log_truth)

    @cached_property
    def log_error(self) -> np.ndarray:
        return self.log_pred - self.log_truth

    @cached_property
    def resid(self) -> np.ndarray:
        """(prediction - truth) / truth."""
        return np.expm1(np.log(10) * self.log_error)


# What ``score`` can add to a row: each measure's type and how it follows from a comparison.
METRICS = {
    "log_pred": ("array<double>", lambda c: c.log_pred),
    "resid": ("array<double>", lambda c: c.resid),
    "rmse": ("double", lambda c: np.sqrt(np.mean(c.log_error**2, axis=1))),
    "rms_resid": (
        "double",
        lambda c: np.sqrt(np.mean(c.resid**2, axis=1, where=c.known)),
    ),
    "mean_resid": ("double", lambda c: np.mean(c.resid, axis=1, where=c.known)),
    "max_abs_resid": (
        "double",
        lambda c: np.max(np.abs(c.resid), axis=1, where=c.known, initial=0),
    ),
    "worst_mode_idx": ("int", lambda c: np.argmax(np.abs(c.resid), axis=1)),
    "n_outside": ("int", lambda c: np.sum(np.abs(c.resid) > RESIDUAL_WINDOW, axis=1)),
}


def _predict_log_spectra(
    block: pa.RecordBatch, emulators: Mapping[str, Emulator], chosen_by: str | None
) -> np.ndarray:
    if chosen_by is None:
        return sum(
            model.log_predict(columns_to_matrix(block, model.input_names))
            for model in emulators.values()
        )
    choices = block[chosen_by].dictionary_encode()
    models = [emulators[name] for name in choices.dictionary.to_pylist()]
    log_pred = np.empty((block.num_rows, models[0].n_modes))
    for index, model in enumerate(models):
        rows = choices.indices.to_numpy() == index
        log_pred[rows] = model.log_predict(
            columns_to_matrix(block, model.input_names)[rows]
        )
    return log_pred


def score(
    rows: DataFrame,
    emulators: Emulator | Mapping[str, Emulator],
    measures: Sequence[str] | Mapping[str, str],
    chosen_by: str | None = None,
    keep_truth: bool = False,
) -> DataFrame:
    """Predict every row from its parameters, matched by name, and add the named ``MEASURES``.

    A mapping gives the new columns other names. Of several emulators, a row uses the one that its column
    ``chosen_by`` names. Without that column their predictions are multiplied, as a linear and a boost emulator
    give a non-linear spectrum.
    """
    models = (
        {emulators.kind: emulators}
        if isinstance(emulators, Emulator)
        else dict(emulators)
    )
    shared = rows.sparkSession.sparkContext.broadcast(models)
    columns = (
        dict(measures)
        if isinstance(measures, Mapping)
        else {name: name for name in measures}
    )

    def measure(block: pa.RecordBatch) -> NewColumns:
        with np.errstate(all="ignore"):
            comparison = _Comparison(
                block, _predict_log_spectra(block, shared.value, chosen_by)
            )
            return {
                column: METRICS[name][1](comparison) for column, name in columns.items()
            }

    added = ", ".join(
        f"`{column}` {METRICS[name][0]}" for column, name in columns.items()
    )
    return map_blocks(
        rows, measure, added, dropped=[] if keep_truth else ["log_values", "spectrum"]
    )


def predict_spectra(rows: DataFrame, linear: Emulator, boost: Emulator) -> DataFrame:
    """Add the ``linear``, ``boost`` and ``nonlinear`` spectra; null where a parameter is not finite."""
    shared = rows.sparkSession.sparkContext.broadcast(
        {"linear": linear, "boost": boost}
    )
    needed = sorted({*linear.input_names, *boost.input_names})

    def predict(block: pa.RecordBatch) -> NewColumns:
        valid = np.isfinite(columns_to_matrix(block, needed)).all(axis=1)
        with np.errstate(all="ignore"):
            spectra = {
                kind: 10
                ** model.log_predict(columns_to_matrix(block, model.input_names)[valid])
                for kind, model in shared.value.items()
            }
            spectra["nonlinear"] = spectra["linear"] * spectra["boost"]
        return {
            name: matrix_to_curves(matrix, valid) for name, matrix in spectra.items()
        }

    return map_blocks(
        rows,
        predict,
        "linear array<double>, boost array<double>, nonlinear array<double>",
    )


def compute_range_sensitivity(
    rows: DataFrame,
    emulators: Mapping[str, Emulator],
    chosen_by: str,
    ranges: Sequence[ParameterRange],
) -> DataFrame:
    """One row per row and ``param``, with ``delta``: the log prediction at its hi minus that at its lo."""
    shared = rows.sparkSession.sparkContext.broadcast(dict(emulators))

    def predict_at(block: pa.RecordBatch, end: str) -> np.ndarray:
        moved = {
            span.param: pc.if_else(
                pc.equal(block["param"], span.param),
                getattr(span, end),
                block[span.param],
            )
            for span in ranges
        }
        columns = dict(zip(block.column_names, block.columns)) | moved
        return _predict_log_spectra(pa.record_batch(columns), shared.value, chosen_by)

    each = rows.withColumn("param", explode(lit([span.param for span in ranges])))
    return map_blocks(
        each,
        lambda block: {"delta": predict_at(block, "hi") - predict_at(block, "lo")},
        "delta array<double>",
    )
