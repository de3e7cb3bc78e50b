"""Single-pass approximate aggregations using mergeable sketches whose size is independent of data volume."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from spectraloom.functions.curves import explode_modes
from spectraloom.functions.numeric import decade
from spectraloom.operators.axis import with_wavenumber
from spectraloom.plans.comparisons import compute_point_differences
from spectraloom.plans.inputs import read_sweep_records
from spectraloom.sources.tables import Folder

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# HyperLogLog distinct counts use 2^16 registers, for a standard error of 0.4 percent.
DISTINCT_SKETCH_BITS = 16


def _approx_quantiles(
    value: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]


def approx_spectrum_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and central 95 percent interval of a sweep's spectra, per kind and wavenumber."""
    data = Folder(spark, data_dir)
    bands = (
        read_sweep_records(data)
        .select("kind", explode_modes("spectrum", "value"))
        .groupBy("kind", "mode_idx")
        .agg(
            count("*").alias("n_records"),
            *_approx_quantiles(
                col("value"), {"q025": 0.025, "q500": 0.5, "q975": 0.975}
            ),
        )
    )
    return with_wavenumber(bands, data.axis())


def approx_solver_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 of the solvers' absolute relative difference, per flavor and decade of k."""
    return (
        compute_point_differences(Folder(spark, data_dir))
        .groupBy("flavor", decade("k").alias("k_decade"))
        .agg(
            count("*").alias("n_points"),
            *_approx_quantiles(F.abs("diff"), {"q50": 0.5, "q95": 0.95, "q99": 0.99}),
        )
    )


def approx_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sample count per shard, with a rollup per kind under file name '*'.

    Unlike the record count, this progress metric is not inflated by reruns.
    """
    data = Folder(spark, data_dir)
    shard_sketches = (
        read_sweep_records(data, with_spectrum=False)
        .groupBy("kind", "file_name")
        .agg(
            count("*").alias("n_records"),
            hll_sketch_agg(xxhash64(*data.parameters), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    return (
        shard_sketches.withColumn("file_name", explode(array("file_name", lit("*"))))
        .groupBy("kind", "file_name")
        .agg(
            F.sum("n_records").alias("n_records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_samples"),
        )
    )
