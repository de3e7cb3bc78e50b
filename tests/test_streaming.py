"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.conf import RuntimeConfig

from spectraloom import streaming
from tests.checking import assert_same_rows, collect_rows
from tests.made_up import TABLES, add_file, make_timestamp, make_line, sample


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commit = max(
        Path(output_dir).glob("checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", streaming.__all__)
def test_out_of_order_input_with_restarts_matches_single_batch(
    spark, odd_dir, folder_with, out, name
):
    job = getattr(streaming, name)
    table = "solver_points" if "solver" in name else "shard_lines"
    rows = random.Random(3).sample(TABLES[table], len(TABLES[table]))
    folder = folder_with(**{table: rows[0::3]})
    job(spark, folder, out)
    add_file(folder, table, rows[1::3])
    job(spark, folder, out)
    delete_last_commit(out)
    add_file(folder, table, rows[2::3])
    assert_same_rows(job(spark, folder, out), collect_rows(job(spark, odd_dir)))


def test_difference_without_pairs_is_deleted_and_not_restored_by_stale_points(
    spark, folder_with, out
):
    points = [row for row in TABLES["solver_points"] if row[0] == 0 and row[3] == 2.5]
    min_timestamp = min(row[-1] for row in points)
    initial_points = [row for row in points if row[-1] == min_timestamp]
    folder = folder_with(solver_points=initial_points)
    assert streaming.stream_solver_differences(spark, folder, out).first().n_pairs == 7
    for batch in ([row for row in points if row[-1] > min_timestamp], initial_points):
        add_file(folder, "solver_points", batch)
        assert streaming.stream_solver_differences(spark, folder, out).count() == 0


def test_pairing_distributes_skewed_sample_across_tasks(spark, folder_with, out):
    texts = {kind: make_line(kind, sample(0)) for kind in ("linear", "boost")}
    lines = [
        (f"{kind}_rank0.dat", line_no, text, make_timestamp(0))
        for kind, text in texts.items()
        for line_no in range(260)
    ]
    pairs_df = streaming.stream_pair_kinds(spark, folder_with(shard_lines=lines), out)
    assert (
        pairs_df.select("linear_line", "boost_line").distinct().count()
        == pairs_df.count()
        == 260**2
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(out).glob("paired_spectra/*/*.parquet")
        )
        < 260**2 / 2
    )


def test_stream_does_not_modify_shared_session_config(spark, odd_dir, monkeypatch):
    modified_confs = []
    original_set = RuntimeConfig.set
    monkeypatch.setattr(
        RuntimeConfig,
        "set",
        lambda conf, *args: modified_confs.append(conf) or original_set(conf, *args),
    )
    streaming.stream_sweep_progress(spark, odd_dir)
    assert modified_confs and spark.conf not in modified_confs
