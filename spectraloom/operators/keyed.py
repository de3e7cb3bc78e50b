"""Keyed operations that keep partitions balanced under data skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spectraloom.runtime import ship_library


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Column, agg_func: Callable
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(agg_func(payload, order).alias("picked"))
    return deduplicated.select(*keys, "picked.*").select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Keep the first row per key. Partial aggregation reduces duplicates to one row per task before the shuffle."""
    return _pick_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Keep the last row per key. Partial aggregation reduces duplicates to one row per task before the shuffle."""
    return _pick_per_key(df, keys, order, max_by)


def skew_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to ``other``, whose join keys must be neither null nor NaN.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffle on both sides.
    It skips this when the join shares its partitioning with an aggregation or a window on the same
    keys, which is the usual case here. Joining on a single struct key keeps the join's shuffles separate.
    """
    join_key = struct(*keys)
    keyed_other = other.withColumn("_key", join_key).drop(*keys)
    return df.join(keyed_other, join_key == col("_key"), how).drop("_key")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 128
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Both inputs are read twice, so materialize them first.

    AQE detects skew from a task's input bytes, not its output rows. Each side of a key is therefore salted into
    blocks of about ``tile_rows`` rows, and each pair of blocks is joined as a tile with its own shuffle key.
    """
    tagged_keys = left.select(*keys, lit(0).alias("_side")).union(
        right.select(*keys, lit(1))
    )
    n_blocks = [ceil(count_if(col("_side") == side) / tile_rows) for side in (0, 1)]
    hot_keys = (
        tagged_keys.groupBy(*keys)
        .agg(array(*n_blocks).alias("_blocks"))
        .where(expr("_blocks[0] * _blocks[1] > 1"))
    )
    tile_key = [*keys, "_block0", "_block1"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, side: int) -> DataFrame:
        n_salts, n_replicas = (
            coalesce(col("_blocks")[index], lit(1)) for index in (side, 1 - side)
        )
        return (
            skew_safe_join(df, hot_keys, keys, "left")
            .withColumn(f"_block{side}", pmod(xxhash64(*df.columns), n_salts))
            .withColumn(f"_block{1 - side}", explode(sequence(lit(0), n_replicas - 1)))
            .drop("_blocks")
            .repartition(n_partitions, *tile_key)
        )

    return (
        add_salt(left, 0).join(add_salt(right, 1), tile_key).drop("_block0", "_block1")
    )


def apply_with_side_input(
    df: DataFrame,
    side_input: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    added_ddl: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to add columns to each block of ``df``, given the single ``side_input`` row matching its ``keys``.

    ``df`` must be materialized, and ``block_cols`` split each key's rows into blocks of bounded size. A side input row,
    such as an axis or a model, is sent once per block instead of once per row, and is never broadcast. This supports
    any number of keys and still distributes a hot key across tasks. Rows without a matching side input row are dropped.
    """
    ship_library(df.sparkSession)
    schema = StructType(
        df.schema.fields + StructType.fromDDL(added_ddl).fields
    ).toNullable()
    block_key = [*keys, *block_cols]
    arrow_schema = to_arrow_schema(schema)
    side_key = [f"_{name}" for name in block_key]
    blocks = (
        df.select(*block_key)
        .distinct()
        .select(*keys, *[col(name).alias(f"_{name}") for name in block_key])
    )
    side_df = skew_safe_join(blocks, side_input, keys)
    if n_partitions:
        df = df.repartition(n_partitions, *block_key)
        side_df = side_df.repartition(n_partitions, *side_key)

    def apply(block: pa.Table, side_row: pa.Table) -> pa.Table:
        if not side_row.num_rows:
            return arrow_schema.empty_table()
        return func(block, side_row.drop_columns(side_key)).cast(arrow_schema)

    return (
        df.groupBy(*block_key)
        .cogroup(side_df.toDF(*side_df.columns).groupBy(*side_key))
        .applyInArrow(apply, schema)
    )
