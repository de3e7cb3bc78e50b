"""Tests for query plan properties that affect scalability, such as shuffles, skew and join strategy."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lpad, when
from pyspark.sql.classic.dataframe import DataFrame

from spectraloom import plans
from spectraloom.cli import JOBS
from spectraloom.functions.matrices import map_blocks
from spectraloom.operators.interpolation import resample_curves
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.sampling import with_split
from tests.checking import assert_same_rows, expected_rows, get_final_plan
from tests.made_up import AXIS, TABLES

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_skewed_join_partition_is_split_despite_adjacent_aggregation(
    spark, session_settings
):
    skewed_df = spark.range(0, 300_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lookup_df = (
        spark.range(300_000)
        .groupBy(F.abs("id").alias("key"))
        .agg(count("*").alias("weight"))
    )
    skew_conf = NO_BROADCASTS | {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(skew_conf):
        totals_df = (
            skew_safe_join(skewed_df, lookup_df, ["key"], "left")
            .groupBy("key")
            .agg(F.sum(col("id") * col("weight")))
        )
        assert "skew=true" in get_final_plan(totals_df.agg(F.max(totals_df[1])))


def test_exact_split_does_not_shuffle(spark):
    assert count_shuffles(get_final_plan(with_split(spark.range(1000), ["id"]))) == 0


@pytest.mark.parametrize(
    "job",
    ["solver_boost", "dataset_shape", "bad_values_by_mode", "approx_spectrum_bands"],
)
def test_job_shuffles_exactly_once(spark, odd_dir, job):
    assert count_shuffles(get_final_plan(JOBS[job](spark, odd_dir))) == 1


@pytest.mark.parametrize(
    "job",
    [
        "parameter_sensitivity",
        "mean_baseline_residuals",
        "solver_agreement_limit",
        "missing_evaluation_points",
    ],
)
def test_relational_jobs_run_in_jvm_and_use_equi_joins(
    spark, odd_dir, session_settings, job
):
    with session_settings(NO_BROADCASTS):
        plan = get_final_plan(JOBS[job](spark, odd_dir))
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_ranking_applies_top_n_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(plans.worst_test_examples(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        "compare_solvers",
        "solver_agreement_limit",
        "resample_solver_curves",
        "solver_sigma8",
    ],
)
def test_job_handles_sparse_point_indices(spark, folder_with, job):
    sparse_points = [
        (*row[:4], row[4] * 50_000, *row[5:]) for row in TABLES["solver_points"]
    ]
    folder = folder_with(solver_points=sparse_points)
    assert_same_rows(JOBS[job](spark, folder), expected_rows(folder, job))


def test_resampling_prunes_points_before_a_single_shuffle(spark, capsys):
    points_df = spark.range(0, 200_000, 1, 2).selectExpr(
        *["0L AS config_id", "'a' AS solver", "'linear' AS flavor", "0D AS z"],
        *[
            "int(id * 7919 % 200000) AS point_idx",
            "exp(point_idx / 1e4 - 15) AS k",
            "k * k AS pk",
        ],
    )
    resampled_df = resample_curves(points_df, AXIS)
    assert count_shuffles(get_final_plan(resampled_df)) == 1
    resampled_df.explain("formatted")
    (n_shuffled,) = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert float(n_shuffled) < 3_000
    assert resampled_df.first().spectrum == pytest.approx(AXIS**2, rel=1e-12, abs=0)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame that is checkpointed or written as Parquet or text."""
    captured_plans = []

    def capture_plans(target_class: type, method: str, get_df) -> None:
        original = getattr(target_class, method)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(
                get_df(self)._jdf.queryExecution().executedPlan().toString()
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method, wrapper)

    capture_plans(DataFrame, "checkpoint", lambda df: df)
    for method in ("parquet", "text"):
        capture_plans(DataFrameWriter, method, lambda writer: writer._df)
    return captured_plans


def test_compare_solvers_scans_and_deduplicates_points_once(
    spark, odd_dir, written_plans
):
    plans.compare_solvers(spark, odd_dir)
    assert len(re.findall("FileScan.*computed_at", "\n".join(written_plans))) == 1


def test_map_blocks_limits_batch_bytes_for_long_lines(spark):
    def get_batch_bytes(batch):
        return {"n_bytes": [batch.get_total_buffer_size()] * len(batch)}

    lines_df = (
        spark.newSession()
        .range(0, 3_000, 1, 1)
        .select(lpad("id", 10_000, " ").alias("line_text"))
    )
    n_lines, n_bytes = (
        map_blocks(lines_df, get_batch_bytes, "n_bytes bigint")
        .agg(count("*"), F.max("n_bytes"))
        .first()
    )
    assert n_lines == 3_000 and n_bytes < 2_000_000
