"""Exact percentiles of groups that are too large for one task.

Spark's built-in ``percentile`` buffers a whole group in memory. Here each target rank is found by
iteratively narrowing a value interval with histograms, so only counts are shuffled and heavily
duplicated values add no extra cost.
"""

from collections.abc import Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    signum,
    when,
)

from spectraloom.functions.numeric import is_finite
from spectraloom.runtime import collect_bounded

MAX_SEARCHES = 100_000


def _histogram_bin(n_bins: int) -> Column:
    """Map ``value`` to an order-preserving bin, always placing ``lo`` and ``hi`` in different bins."""
    value = col("value")
    lo = col("lo")
    hi = col("hi")
    return (
        when((col("size") <= n_bins) | ~is_finite(value), value)
        .when(is_finite(hi - lo), floor((value - lo) / (hi - lo) * n_bins))
        .otherwise(signum(value))
    )


def _narrow_intervals(
    values: DataFrame, searches: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Narrow each search interval to the histogram bin that contains its target rank."""
    interval_key = [*keys, "lo", "hi"]
    histogram = (
        values.join(broadcast(searches.select(*interval_key, "size").distinct()), keys)
        .filter(col("value").between(col("lo"), col("hi")))
        .groupBy(*interval_key, _histogram_bin(n_bins).alias("cell"))
        .agg(
            count("*").alias("held"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumn(
            "before",
            F.sum("held").over(Window.partitionBy(*interval_key).orderBy("cell"))
            - col("held"),
        )
    )
    n_below = col("below") + col("before")
    return (
        histogram.join(broadcast(searches), interval_key)
        .filter((n_below <= col("rank")) & (col("rank") < n_below + col("held")))
        .withColumns(
            {
                "lo": col("least"),
                "hi": col("greatest"),
                "below": n_below,
                "size": col("held"),
            }
        )
        .select(*searches.columns)
    )


def exact_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    n_bins: int = 1024,
) -> DataFrame:
    """Return each group's ``n_values`` and one interpolated percentile of ``value`` per named fraction.

    The number of groups must be small, but each may be of any size. Non-null values are scanned about
    log(group size) times, in base ``n_bins``, so pass a DataFrame derived from a materialized table.
    """
    keys = list(keys)
    values = values.select(*keys, "value").filter(col("value").isNotNull())
    group_size = count("*").alias("n_values")
    group_stats = values.groupBy(*keys).agg(
        group_size, F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    group_stats = collect_bounded(group_stats, MAX_SEARCHES, "the percentile groups")

    positions = {
        name: fraction * (col("n_values") - 1) for name, fraction in fractions.items()
    }
    ranks = [
        bound(position) for position in positions.values() for bound in (floor, ceil)
    ]
    searches = (
        values.sparkSession.createDataFrame(group_stats)
        .withColumns({"below": lit(0).cast("bigint"), "size": col("n_values")})
        .withColumn("rank", explode(array_distinct(array(*ranks))))
    )
    found = col("lo") == col("hi")
    while True:
        state = collect_bounded(
            searches.withColumn("found", found), MAX_SEARCHES, "the percentile ranks"
        )
        searches = values.sparkSession.createDataFrame(state.drop_columns("found"))
        if pc.all(state["found"], min_count=0).as_py():
            break
        searches = searches.filter(found).unionByName(
            _narrow_intervals(values, searches.filter(~found), keys, n_bins)
        )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(col("rank") == bound(position), col("lo")))
            for bound in (floor, ceil)
        )
        return when(lower == upper, lower).otherwise(
            lower + (position - floor(position)) * (upper - lower)
        )

    return searches.groupBy(*keys, "n_values").agg(
        *[interpolate(position).alias(name) for name, position in positions.items()]
    )
