"""Incrementally compare solvers as their points arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from spectraloom.functions.numeric import relative_difference
from spectraloom.layout import SOLVERS
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.solver_points import to_physical_units, get_valid_points
from spectraloom.runtime import scratch_tables
from spectraloom.sources.batched_table import History, KeyedTable
from spectraloom.sources.tables import Folder, output_folder
from spectraloom.streaming.running import run_stream

# Relative tolerance for treating two wavenumbers as equal.
K_TOLERANCE = 1e-9

CONFIGS_PER_BUCKET = 4096

_RESULT_KEY = ["config_id", "z"]


def _pointwise_summary(points: DataFrame, configs: DataFrame) -> DataFrame:
    """Aggregate solver differences per config and redshift, over points with matching index and wavenumber."""
    pivoted = (
        to_physical_units(get_valid_points(points), configs)
        .groupBy(*_RESULT_KEY, "point_idx")
        .agg(
            *[
                F.max(when(col("solver") == solver, col(col_name))).alias(
                    f"{col_name}_{solver}"
                )
                for solver in SOLVERS
                for col_name in ("k", "pk")
            ]
        )
    )
    rel_diff = relative_difference("pk_b", "pk_a")
    return (
        pivoted.filter(F.abs(col("k_b") - col("k_a")) <= K_TOLERANCE * col("k_a"))
        .groupBy(*_RESULT_KEY)
        .agg(
            count("*").alias("n_pairs"),
            avg(rel_diff).alias("mean_diff"),
            F.max(F.abs(rel_diff)).alias("max_abs_diff"),
        )
    )


def stream_solver_differences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``nonlinear_differences`` per config and redshift, handling late, duplicate and recomputed points.

    Any point may be recomputed at any time, so all points are stored in the ``seen_points`` table rather than in
    executor memory. Each micro-batch upserts only the affected keys, using the latest version of each of their
    points, and reads only their config buckets. Results with no remaining pairs are filtered out.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    configs = data.read("solver_configs")
    points = data.stream("solver_points").filter(col("flavor") == "nonlinear")
    history = History(out, "seen_points", expr(f"config_id div {CONFIGS_PER_BUCKET}"))
    results = KeyedTable(
        out,
        "nonlinear_differences",
        _pointwise_summary(points, configs).schema,
        _RESULT_KEY,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as materialize:
            incoming = materialize(batch_df)
            history.add(incoming, batch_id)
            keys = incoming.select(*_RESULT_KEY).distinct()
            prior = skew_safe_join(
                history.near(incoming, batch_id), keys, _RESULT_KEY, "left_semi"
            )
            results.upsert(
                keys.join(
                    _pointwise_summary(incoming.union(prior), configs),
                    _RESULT_KEY,
                    "left",
                ),
                batch_id,
            )

    run_stream(
        points.writeStream.foreachBatch(upsert_batch),
        out,
        "nonlinear_differences",
        interval,
    )
    return results.read().filter(col("n_pairs").isNotNull())
