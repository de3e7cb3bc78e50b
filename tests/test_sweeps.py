"""Tests for solver sweeps. Solvers are defined inside each test so they are pickled by value for the workers."""

import json
import os
import signal
import time
import uuid
from pathlib import Path

import numpy as np
import pytest

from spectraloom import plans
from tests.checking import (
    assert_same_rows,
    report,
    collect_rows,
    sql,
)
from tests.made_up import TABLES, config, sample


def with_call_logging(solver, log_dir: Path):
    """Wrap a solver to log the settings of each call to a separate JSON file."""

    def wrapper(settings, *args):
        (log_dir / f"{uuid.uuid4()}.call").write_text(json.dumps(settings))
        return solver(settings, *args)

    return wrapper


def read_logged_calls(log_dir: Path) -> list[dict]:
    return [json.loads(path.read_text()) for path in log_dir.glob("*.call")]


def read_journal_samples(spark, output_dir: str) -> list[dict]:
    """Wait for an interrupted sweep's running tasks to finish, then return its journal records."""
    while (
        spark.sparkContext._jsc.sc()
        .taskScheduler()
        .runningTasksByExecutors()
        .toString()
        != "Map(driver -> 0)"
    ):
        time.sleep(0.1)
    return sql(output_dir, f"FROM '{output_dir}/sweep_journal/*/*/part-*.parquet'")


def test_sweep_keeps_solver_a_results_when_solver_b_raises(spark, folder_with, out):
    def solver_b(settings, redshifts, k):
        if settings["hubble"] > 0.75:
            raise ArithmeticError("no convergence")
        return np.ones((len(redshifts), len(k)))

    folder = folder_with(solver_configs=[config(0), config(1, h=0.8)])
    points = collect_rows(
        plans.solver_variant_sweep(spark, folder, out, solver_b=solver_b)
    )
    assert {(row["config_id"], row["b_linear"]) for row in points} == {
        (0, 1),
        (1, None),
    }
    assert all(row["a_nonlinear"] > 0 for row in points)
    (failed_config,) = spark.read.parquet(f"{out}/skipped_configs.parquet").collect()
    assert (failed_config.config_id, failed_config.error_text) == (
        1,
        "ArithmeticError: no convergence",
    )


def test_compare_solvers_reports_dropped_points_and_skipped_configs(
    spark, odd_dir, out
):
    overlay_df = plans.compare_solvers(spark, odd_dir, out)
    n_dropped = len(sql(odd_dir, "FROM latest_points")) - len(
        sql(odd_dir, "FROM usable_points")
    )
    assert report(out, "comparison") == {
        "dropped_points": n_dropped,
        "skipped_configs": 3,
    }
    differences_df = spark.read.parquet(f"{out}/solver_differences.parquet")
    assert_same_rows(
        differences_df,
        collect_rows(
            overlay_df.select("config_id", "z", "point_idx", "k", "rel_diff").dropna()
        ),
    )
