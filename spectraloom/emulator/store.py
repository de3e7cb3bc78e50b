"""Save and load emulators: one ``emulators`` row per model and one ``emulator_units`` row per unit."""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from spectraloom.emulator.network import Emulator, Scalers
from spectraloom.functions.matrices import matrix_to_curves, curves_to_matrix
from spectraloom.layout import KINDS
from spectraloom.runtime import collect_bounded, run_concurrently
from spectraloom.sources.tables import SCHEMAS, Folder, output_folder

log = logging.getLogger(__name__)

# Loaded models are broadcast, so their size is checked first: at most 800 MB of weights in total.
MAX_MODELS = 1_000
MAX_WEIGHTS = 100_000_000


def build_emulator(header: dict, units: pa.Table) -> Emulator:
    """Build a model from its ``emulators`` row and its ``emulator_units`` rows."""
    scalers = Scalers(*(np.array(header[field]) for field in Scalers._fields))
    n_layers = len(units["layer_idx"].unique())
    widths, parts = [len(header["input_names"])], []
    for layer_idx in range(n_layers):
        layer = units.filter(pc.field("layer_idx") == layer_idx).sort_by("unit_idx")
        parts += [
            curves_to_matrix(layer, "weights", widths[-1]).ravel(),
            layer["bias"].to_numpy(),
        ]
        if layer_idx < n_layers - 1:
            parts += [layer["beta"].to_numpy(), layer["gamma"].to_numpy()]
        widths.append(layer.num_rows)
    if not parts or widths[-1] != len(scalers.output_mean):
        raise ValueError(
            f"model {header['model_name']} needs one unit per mode in its last layer"
        )
    theta = np.concatenate(parts)
    if n_missing := np.isnan(theta).sum():
        log.warning(
            "model %s lacks %d of its numbers and will predict NaN",
            header["model_name"],
            n_missing,
        )
    return Emulator(
        header["kind"],
        tuple(header["input_names"]),
        scalers,
        tuple(widths[1:-1]),
        theta,
    )


def load_emulators(
    folder: Folder, names: Sequence[str] | None = None
) -> dict[str, Emulator]:
    """Load the named models (all by default). Their mode count must match the folder's axis, if it has one."""
    name_filter = lit(True) if names is None else col("model_name").isin(*names)
    units_df = folder.read("emulator_units").filter(name_filter)
    headers, n_weights, n_modes = run_concurrently(
        folder.spark,
        lambda: collect_bounded(
            folder.read("emulators").filter(name_filter), MAX_MODELS, "the saved models"
        ),
        lambda: units_df.agg(F.sum(size("weights") + 1)).first()[0] or 0,
        lambda: folder.n_modes if folder.has("k_modes") else None,
    )
    if missing := set(names or ()) - set(headers["model_name"].to_pylist()):
        raise KeyError(f"{folder.path} has no model named {', '.join(sorted(missing))}")
    if n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"{n_weights} weights are too many to broadcast; restore fewer models at once"
        )
    for name, means in zip(headers["model_name"], headers["output_mean"]):
        if n_modes not in (None, len(means)):
            raise ValueError(
                f"{name} in {folder.path} predicts {len(means)} modes, but the axis has {n_modes}"
            )
    units_table = units_df.toArrow()
    return {
        header["model_name"]: build_emulator(
            header, units_table.filter(pc.field("model_name") == header["model_name"])
        )
        for header in headers.sort_by("model_name").to_pylist()
    }


def load_emulator(
    folder: Folder, name: str, axis: np.ndarray | None = None
) -> Emulator:
    """Load one model. To score spectra from another source, pass their ``axis``, which must match the model's."""
    if axis is not None and not np.array_equal(folder.axis(), axis):
        raise ValueError(f"{name} of {folder.path} was trained on another axis")
    return load_emulators(folder, [name])[name]


def load_by_kind(folder: Folder, variant: str = "main") -> dict[str, Emulator]:
    """Load ``linear_<variant>`` and ``boost_<variant>``, keyed by kind."""
    models = load_emulators(folder, [f"{kind}_{variant}" for kind in KINDS])
    return {kind: models[f"{kind}_{variant}"] for kind in KINDS}


def to_header_row(name: str, emulator: Emulator) -> dict:
    header = {
        "model_name": name,
        "kind": emulator.kind,
        "input_names": emulator.input_names,
    }
    return header | emulator.scalers._asdict()


def to_unit_batches(name: str, emulator: Emulator) -> list[pa.RecordBatch]:
    """Convert a model to ``emulator_units`` rows, one record batch per layer."""
    batches = []
    for layer_idx, layer in enumerate(emulator.astype(np.float64).layers()):
        n_units = len(layer.bias)
        nulls = pa.nulls(len(layer.bias), pa.float64())
        columns = {
            "model_name": pa.repeat(name, n_units),
            "layer_idx": np.full(n_units, layer_idx, np.int32),
            "unit_idx": np.arange(n_units, dtype=np.int32),
            "weights": matrix_to_curves(layer.weights),
            "bias": layer.bias,
            "beta": layer.beta if layer.beta.size else nulls,
            "gamma": layer.gamma if layer.gamma.size else nulls,
        }
        batches.append(pa.record_batch(columns))
    return batches


def prepare_model_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the output folder, failing fast before training if the model tables cannot be written there."""
    folder = output_folder(spark, output_dir)
    for name in ("emulators", "emulator_units"):
        folder.claim_table(name)
    return folder


def save_emulators(
    folder: Folder, emulators: Mapping[str, Emulator], axis: np.ndarray | None = None
) -> None:
    """Write the models, and the axis if provided, to the folder's model tables.

    Previously saved models with other names are preserved.
    """
    spark = folder.spark
    headers = pa.Table.from_pylist(
        [to_header_row(*model) for model in emulators.items()]
    )
    units = pa.Table.from_batches(
        layer for model in emulators.items() for layer in to_unit_batches(*model)
    )
    if axis is not None:
        folder.write_axis(axis)
    # The header makes a model visible to readers, so the units must be written first.
    for name, table in (("emulator_units", units), ("emulators", headers)):
        folder.write_partitions(
            name,
            spark.createDataFrame(table, SCHEMAS[name]).hint("rebalance"),
            "model_name",
        )
