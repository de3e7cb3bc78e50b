"""Tests for deduplicating points to their latest version while packing them into arrays."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from spectraloom.operators import versions
from spectraloom.operators.versions import pack_latest_versions
from spectraloom.runtime import create_local_df

FIELDS = "solver string, z double, point_idx int, computed_at int, pk double"


@pytest.mark.parametrize("at_once", [1, 50, 10**6])
def test_keeps_latest_version_of_each_point(spark, session_settings, at_once):
    rng = random.Random(0)
    expected = defaultdict(dict)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([0.0, -0.0, 1.5]),
            rng.randrange(30),
            computed_at,
            pk,
        )
        for computed_at in range(1_000)
        for pk in [rng.choice([None, rng.random()])]
    ]
    for solver, z, point_idx, *rest in rows:
        expected[solver, z][point_idx] = (point_idx, *rest)
    points_df = create_local_df(spark, rng.sample(rows * 2, 2_000), FIELDS).repartition(
        3
    )
    with session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        packed_rows = pack_latest_versions(
            points_df, ["solver", "z"], at_once
        ).collect()
    assert len(packed_rows) == len(expected)
    for solver, z, latest_versions in packed_rows:
        assert list(map(tuple, latest_versions)) == sorted(expected[solver, z].values())


def test_empty_input_returns_no_rows(spark):
    assert pack_latest_versions(
        create_local_df(spark, [], FIELDS), ["solver", "z"]
    ).isEmpty()


def test_deduplication_buffer_stays_bounded_for_repeated_curve_updates(monkeypatch):
    def make_batch(timestamp: int) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "key": [0],
                "versions": [
                    [{"point_idx": i, "computed_at": timestamp} for i in range(10)]
                ],
            }
        )

    def count_and_deduplicate(batches, keys, deduplicate=versions._settle):
        buffer_sizes.append(sum(len(batch["versions"].flatten()) for batch in batches))
        return deduplicate(batches, keys)

    buffer_sizes = []
    monkeypatch.setattr(versions, "_settle", count_and_deduplicate)
    result = pa.Table.from_batches(
        versions._deduplicate_batches(
            map(make_batch, range(2_000)), ["key"], at_once=500
        )
    )
    assert result.to_pylist() == make_batch(1_999).to_pylist()
    assert max(buffer_sizes) == 510
