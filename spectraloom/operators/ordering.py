"""Exact global row numbering without shuffling a whole group into a single partition."""

from collections import Counter
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    try_add,
)

from spectraloom.runtime import MAX_BROADCAST_ROWS, collect_bounded, materialize

Store = Callable[[DataFrame], DataFrame]


def range_partition(
    df: DataFrame, order_by: Sequence[str], store: Store = materialize
) -> DataFrame:
    """Range-partition rows into sorted partitions of roughly equal size.

    Adds ``_slice``, the partition id, which follows the sort order, and ``_serial``, which increments within it.
    Spark resamples the range boundaries on every evaluation, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return store(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    name: str = "position",
    length: str | None = None,
    store: Store = materialize,
) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order, within each of a small number of groups.

    With a ``length`` column, a row spans that many positions and is assigned the first. A position is the offset
    within a partition plus the sizes of the preceding partitions. Only those sizes are collected to the driver:
    at most one row per shuffle partition plus one per group.
    """
    partitioned = range_partition(df, [*within, *order_by], store)
    if length:
        running_total = F.sum(length).over(
            Window.partitionBy("_slice").orderBy("_serial")
        )
        partitioned = partitioned.withColumn("_serial", running_total - col(length))
    keys = [*within, "_slice"]
    sizes = partitioned.groupBy(*keys).agg(
        F.sum(length or lit(1)).alias("size"), F.min("_serial").alias("first")
    )
    partition_stats = collect_bounded(
        sizes, MAX_BROADCAST_ROWS, "the slices of a numbering"
    ).sort_by("_slice")

    group_totals, shifts = Counter(), []
    for partition in partition_stats.to_pylist():
        group = tuple(partition[key] for key in within)
        shifts.append(group_totals[group] - partition["first"])
        group_totals[group] += partition["size"]
    offsets = partition_stats.select(keys).append_column(
        "_shift", pa.array(shifts, pa.int64())
    )
    return partitioned.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), keys
    ).select(*df.columns, (col("_serial") + col("_shift")).alias(name))


def find_consecutive_runs(df: DataFrame, column: str) -> DataFrame:
    """Return ``first_id`` and ``last_id`` of each maximal run of consecutive, distinct integers (gaps and islands).

    Every id has a lower edge (id) and an upper edge (id + 1). An edge that no two ids share is a run boundary,
    and the n-th lower boundary pairs with the n-th upper boundary, regardless of run length.
    """
    value = col(column)
    edges = df.select(
        value, posexplode(array(value, try_add(value, lit(1)))).alias("side", "edge")
    )
    boundaries = (
        edges.groupBy("edge")
        .agg(
            count("*").alias("n_ids"),
            F.min("side").alias("side"),
            F.min(value).alias("id"),
        )
        .filter(col("n_ids") == 1)
        .select("side", "id")
    )
    return (
        with_position(boundaries, ["id"], within=["side"], name="run")
        .groupBy("run")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .drop("run")
    )
