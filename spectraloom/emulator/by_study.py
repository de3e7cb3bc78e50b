"""Train one emulator per study, using the same number of Spark jobs for many studies as for one.

Models are never collected to the driver. Optimizer states live in a table keyed by study, which each job advances and
checkpoints. Each study's task count scales with its number of examples, and its validation rows, batches and sums are
the same as if it were trained alone.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, struct

from spectraloom.emulator.gangs import Gang, update_in_gangs
from spectraloom.emulator.network import Emulator
from spectraloom.emulator.store import build_emulator, to_header_row, to_unit_batches
from spectraloom.emulator.training import (
    Recipe,
    Trained,
    TrainingState,
    first_state,
    progress,
)
from spectraloom.emulator.training_set import (
    SUMS_PER_JOB,
    Layout,
    TrainingSet,
    training_sets,
)
from spectraloom.functions.matrices import (
    BLOCK_ROWS,
    NewColumns,
    columns_to_matrix,
    matrix_to_curves,
    flat_map_rows,
)
from spectraloom.operators.keyed import apply_with_side_input, skew_safe_join
from spectraloom.operators.ordering import with_position
from spectraloom.operators.sampling import with_validation
from spectraloom.runtime import run_concurrently, materialize, scratch_tables
from spectraloom.sources.tables import SCHEMAS, Folder

STUDY_KEY = ["study"]

# Rows per prediction block. Each block is shipped with its own copy of the model.
ROWS_PER_BLOCK = 10_000

_Checkpoint = tuple[Emulator, TrainingState]


def _iter_checkpoints(
    kind: str, recipe: Recipe, data: TrainingSet, reached: _Checkpoint | None
) -> Iterator[_Checkpoint]:
    if reached is None:
        initial_model = Emulator.untrained(
            kind, data.input_names, data.scalers(), recipe.hidden_units, recipe.seed
        )
        yield (reached := first_state(data, initial_model, recipe))
    model, state = reached
    yield from (
        (model, next_state) for next_state in progress(data, model, recipe, state)
    )


def fit_by_study(
    examples: DataFrame,
    kind: str,
    recipe: Recipe,
    keys: Sequence[str],
    inputs: Sequence[str],
    sums_per_job: int = SUMS_PER_JOB,
) -> DataFrame:
    """Run the equivalent of ``fit_emulator`` for each ``study`` with at least two of the materialized examples.

    Returns the final state table for ``save_by_study``. If training diverges for a study, it keeps its best weights
    so far and gets an ``error_text``, while the other studies continue.
    """
    layout = Layout(recipe.replicas)
    checkpoint_fn = partial(_iter_checkpoints, kind, recipe)

    def advance_state(row: dict, gang: Gang) -> dict:
        data = TrainingSet.described(row, inputs, layout).within(gang)
        state, finished, error = data.advance(
            checkpoint_fn, pickle.loads(row["state"]), sums_per_job
        )
        return {
            "state": pickle.dumps(state),
            "finished": finished,
            "error_text": error and str(error),
        }

    split_df = with_validation(examples, keys, STUDY_KEY, recipe.seed)
    initial_cols = {
        "state": lit(pickle.dumps(None)),
        "finished": lit(False),
        "error_text": lit(None).cast("string"),
    }
    with (
        scratch_tables(examples.sparkSession) as store,
        training_sets(
            split_df, STUDY_KEY, keys, inputs, col("held_out"), layout, recipe.seed
        ) as training_sets_df,
    ):
        trainable_df = store(training_sets_df).filter(col("n_fit") > 0)
        states = with_position(
            trainable_df, STUDY_KEY, name="first_seat", length="n_members", store=store
        ).withColumns(initial_cols)
        finished_df = states.limit(0)
        while True:
            n_slots, max_gang_size = states.agg(
                F.max(col("first_seat") + col("n_members")), F.max("n_members")
            ).first()
            if not n_slots:
                return materialize(
                    finished_df.select(*STUDY_KEY, "state", "error_text")
                )
            updated_df = update_in_gangs(
                states, n_slots, max_gang_size, advance_state, store
            )
            finished_df, states = finished_df.union(
                updated_df.filter("finished")
            ), updated_df.filter("NOT finished")


def _deserialize_trained(row: dict) -> Trained:
    return Trained.of(*pickle.loads(row["state"]))


def save_by_study(
    out: Folder, name: str, states: DataFrame, studies: DataFrame
) -> None:
    """Save each study's best model as ``name``, along with the study's ``modes``, and write ``<name>_history``."""

    def iter_units(row: dict) -> Iterator[NewColumns]:
        return (
            dict(zip(layer.schema.names, layer.columns))
            for layer in to_unit_batches(name, _deserialize_trained(row).emulator)
        )

    def iter_header(row: dict) -> Iterator[NewColumns]:
        yield {
            field: [value]
            for field, value in to_header_row(
                name, _deserialize_trained(row).emulator
            ).items()
        }

    def iter_history(row: dict) -> Iterator[NewColumns]:
        yield dict(
            zip(
                ("phase", "epoch", "val_loss"),
                zip(*_deserialize_trained(row).history()),
            )
        )

    history_df = flat_map_rows(
        states,
        [*STUDY_KEY, "error_text"],
        iter_history,
        "phase int, epoch int, val_loss double",
    )
    run_concurrently(
        out.spark,
        lambda: out.write_by_study(
            "emulator_units",
            flat_map_rows(states, STUDY_KEY, iter_units, SCHEMAS["emulator_units"]),
        ),
        lambda: out.write(f"{name}_history", history_df),
    )
    # The header makes a model visible to readers, so the units must be written first.
    with_axis_df = skew_safe_join(states, studies, STUDY_KEY)
    out.write_by_study(
        "emulators",
        flat_map_rows(
            with_axis_df, [*STUDY_KEY, "modes"], iter_header, SCHEMAS["emulators"]
        ),
    )


def load_by_study(folder: Folder, name: str) -> DataFrame:
    """Return one row per study that has the named model, with its header, ``modes`` and ``units`` array."""

    def read_model_table(table: str, extra_fields: str) -> DataFrame:
        reader = folder.spark.read.schema(f"{extra_fields}, {SCHEMAS[table]}").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(folder.table_path(table)).filter(
            col("model_name") == name
        )

    units_df = read_model_table("emulator_units", "study string")
    unit_struct = struct(*units_df.drop(*STUDY_KEY, "model_name").columns)
    headers_df = read_model_table("emulators", "study string, modes array<double>")
    return headers_df.join(
        units_df.groupBy(*STUDY_KEY).agg(collect_list(unit_struct).alias("units")),
        STUDY_KEY,
    )


def predict_by_study(
    examples: DataFrame, studies: DataFrame, models: DataFrame
) -> DataFrame:
    """Add ``log_pred`` to the materialized examples of every study that has a model, batched by ``row_id`` range.

    ``studies`` provides the axes of the examples. The job fails if a model was trained on a different axis.
    """
    side_inputs_df = skew_safe_join(
        models, studies.withColumnRenamed("modes", "axis"), STUDY_KEY
    )

    def predict(block: pa.Table, side_input: pa.Table) -> pa.Table:
        (header,) = side_input.drop_columns("units").to_pylist()
        if header["modes"] != header["axis"]:
            raise ValueError(
                f"{header['model_name']} of study {header['study']} was trained on another axis"
            )
        model = build_emulator(
            header, pa.Table.from_struct_array(side_input["units"][0].values)
        )
        log_pred = [
            model.log_predict(columns_to_matrix(batch, model.input_names))
            for batch in block.to_batches(BLOCK_ROWS)
        ]
        return block.append_column("log_pred", matrix_to_curves(np.vstack(log_pred)))

    batched_df = examples.withColumn("block", expr(f"row_id div {ROWS_PER_BLOCK:d}"))
    return apply_with_side_input(
        batched_df,
        side_inputs_df,
        STUDY_KEY,
        ["block"],
        predict,
        "log_pred array<double>",
    ).drop("block")
