"""Deduplicate point versions and pack them into arrays in a single shuffle.

Superseded versions are dropped incrementally, both before and after the shuffle. Even a heavily duplicated curve is
emitted only a few times per map task, and no task holds all of its versions in memory.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from spectraloom.runtime import ship_library

# Number of versions a task buffers before deduplicating them.
VERSIONS_PER_BATCH = 2**19


def _field_to_numpy(
    versions: pa.StructArray, field: str, fill_value: int
) -> np.ndarray:
    return versions.field(field).cast(pa.int64()).fill_null(fill_value).to_numpy()


def _settle(parts: Sequence[pa.RecordBatch], keys: Sequence[str]) -> pa.RecordBatch:
    """Merge rows by key, keeping the latest version of each point. Keys stay in order of first appearance."""
    rows = pa.concat_batches(parts)
    indexed_keys = pa.table(rows.select(keys)).append_column(
        "_row", [np.arange(len(rows))]
    )
    groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
        [("_row", "min"), ("_row", "list")]
    )
    group_row_idxs = groups["_row_list"].combine_chunks()
    row_group_ids = np.empty(len(rows), np.int64)
    row_group_ids[group_row_idxs.flatten()] = groups["_row_min"].to_numpy()[
        group_row_idxs.value_parent_indices()
    ]

    versions = rows["versions"].flatten()
    version_group_ids = np.repeat(row_group_ids, rows["versions"].value_lengths())
    point_keys = (version_group_ids << 32) + _field_to_numpy(versions, "point_idx", 0)
    sort_order = np.lexsort(
        (_field_to_numpy(versions, "computed_at", -(2**63)), point_keys)
    )
    latest_idxs = sort_order[np.append(np.diff(point_keys[sort_order]) != 0, True)]
    first_row_idxs, offsets = np.unique(
        version_group_ids[latest_idxs], return_index=True
    )
    packed = pa.ListArray.from_arrays(
        np.append(offsets, len(latest_idxs)).astype(np.int32),
        versions.take(latest_idxs),
    )
    return pa.record_batch(
        [*rows.select(keys).take(first_row_idxs).columns, packed], schema=rows.schema
    )


def _deduplicate_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate in chunks, carrying over each chunk's last key so a key with contiguous rows is emitted once."""
    buffer, n_versions = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_versions += len(batch["versions"].flatten())
        if n_versions >= at_once:
            deduplicated = _settle(buffer, keys)
            yield deduplicated[:-1]
            buffer, n_versions = [deduplicated[-1:]], 0
    if buffer:
        yield _settle(buffer, keys)


def pack_latest_versions(
    points: DataFrame, keys: Sequence[str], at_once: int = VERSIONS_PER_BATCH
) -> DataFrame:
    """Return one row per key, with each point's latest row by ``computed_at`` in ``versions``, sorted by ``point_idx``.

    A version is a struct of all non-key columns. The ``keys`` must bound the number of distinct points per group.
    """
    ship_library(points.sparkSession)
    # Add zero to normalize -0.0 to 0.0: Spark treats them as the same key, but Arrow does not.
    normalized = points.withColumns(
        {
            key: col(key) + 0.0
            for key, dtype in points.select(*keys).dtypes
            if dtype == "double"
        }
    )
    version_schema = normalized.drop(*keys).schema
    schema = StructType(
        [
            *normalized.select(*keys).schema,
            StructField("versions", ArrayType(version_schema)),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def wrap_versions(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = np.arange(len(batch) + 1, dtype=np.int32)
        versions = pa.ListArray.from_arrays(
            offsets, batch.select(version_schema.names).to_struct_array()
        )
        return batch.select(keys).append_column("versions", versions).cast(arrow_schema)

    packed = normalized.mapInArrow(
        lambda batches: _deduplicate_batches(
            map(wrap_versions, batches), keys, at_once
        ),
        schema,
    )
    partitioned = packed.repartition(*keys).sortWithinPartitions(*keys)
    return partitioned.mapInArrow(
        lambda batches: _deduplicate_batches(batches, keys, at_once), schema
    )
