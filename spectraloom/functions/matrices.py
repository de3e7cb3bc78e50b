"""Moving between Arrow columns and NumPy matrices inside tasks, without per-row Python."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spectraloom.runtime import limit_arrow_batch_size, ship_library

# Rows handled at once. A block of spectra and its intermediate results then fit the CPU caches.
BLOCK_ROWS = 512

Block = pa.RecordBatch | pa.Table
NewColumns = Mapping[str, np.ndarray | pa.Array | list]


def columns_to_matrix(block: Block, names: Sequence[str]) -> np.ndarray:
    """The named columns side by side, with NaN for null."""
    return np.column_stack(
        [block[name].to_numpy(zero_copy_only=False) for name in names]
    )


def curves_to_matrix(block: Block, name: str, width: int) -> np.ndarray:
    """An array column as one matrix row per curve, with NaN for null elements."""
    if not pc.all(
        pc.equal(pc.list_value_length(block[name]).fill_null(-1), width), min_count=0
    ).as_py():
        raise ValueError(f"every {name} array must have {width} values")
    return (
        pc.list_flatten(block[name]).to_numpy(zero_copy_only=False).reshape(-1, width)
    )


def matrix_to_curves(
    matrix: np.ndarray, present: np.ndarray | None = None
) -> pa.ListArray:
    """Matrix rows as an array column. Masked elements become null.

    With ``present``, the rows fill its true positions and all other arrays are null.
    """
    if present is None:
        present = np.ones(len(matrix), dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(present) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel()), mask=pa.array(~present)
    )


def _as_arrow(values: np.ndarray | pa.Array | list, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        values = matrix_to_curves(values)
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_blocks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], NewColumns],
    added: str,
    dropped: Sequence[str] = (),
    task_context: AbstractContextManager = nullcontext(),
) -> DataFrame:
    """Add the columns of the DDL string ``added``, which ``compute`` derives block by block.

    Every column of ``rows`` travels to the Python worker, so select what is needed first. Those
    named in ``dropped`` do not travel back. Each task enters ``task_context`` once for all its blocks.
    """
    ship_library(rows.sparkSession)
    limit_arrow_batch_size(rows.sparkSession)
    kept = [field for field in rows.schema if field.name not in dropped]
    new = StructType.fromDDL(added).fields
    new_types = {field.name: to_arrow_type(field.dataType) for field in new}

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, BLOCK_ROWS)
            for batch in batches
            for start in range(0, len(batch), BLOCK_ROWS)
        )
        with task_context:
            for block in blocks:
                computed = compute(block)
                columns = {field.name: block[field.name] for field in kept}
                columns |= {
                    name: _as_arrow(computed[name], kind)
                    for name, kind in new_types.items()
                }
                yield pa.record_batch(columns)

    return rows.mapInArrow(extend, StructType(kept + new))


def flat_map_rows(
    rows: DataFrame,
    kept: Sequence[str],
    expand: Callable[[dict], Iterator[NewColumns]],
    added: str,
) -> DataFrame:
    """Turn each row, such as a file or a model, into any number of blocks with the columns of the DDL ``added``.

    Blocks leave the task as they are made. Each of their rows begins with the ``kept`` columns of its origin.
    """
    ship_library(rows.sparkSession)
    new = StructType.fromDDL(added).fields
    new_types = {field.name: to_arrow_type(field.dataType) for field in new}

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for origin in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            for block in expand(origin.to_pylist()[0]):
                columns = {
                    name: _as_arrow(block[name], kind)
                    for name, kind in new_types.items()
                }
                n_rows = len(columns[new[0].name])
                yield pa.record_batch(
                    {name: pa.repeat(origin[name][0], n_rows) for name in kept}
                    | columns
                )

    return rows.mapInArrow(generate, StructType(rows.select(*kept).schema.fields + new))
