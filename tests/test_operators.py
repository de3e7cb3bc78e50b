"""Tests for distributed operators against single-machine reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from spectraloom.operators.counting import write_and_count
from spectraloom.operators.interpolation import align_series, resample_curves
from spectraloom.operators.ordering import find_consecutive_runs, with_position
from spectraloom.operators.percentiles import exact_percentiles
from spectraloom.operators.sampling import (
    sample_rows,
    sampling_hash,
    exact_sample_condition,
    split_into_batches,
    with_split,
)
from spectraloom.operators.solver_points import pack_valid_pieces
from spectraloom.runtime import (
    collect_bounded,
    create_local_df,
    broadcast_if_small,
    materialize,
)
from spectraloom.sources.tables import Folder
from tests.checking import assert_same_rows, count_jobs, get_final_plan, collect_rows
from tests.made_up import AXIS, INF


def ids(df) -> set[int]:
    return set(df.select("id").toArrow()["id"].to_pylist())


def test_positions_follow_sort_order_within_each_group(spark):
    rng = np.random.default_rng(0)
    rows = [
        ("big" if i % 7 else "small", f"rank{rng.integers(12)}", i * 1_000_003)
        for i in range(3000)
    ]
    df = create_local_df(
        spark, rows, "kind string, name string, line bigint"
    ).repartition(5)
    numbered_df = with_position(df, ["name", "line"], within=["kind"])
    expected = [
        (*row, i)
        for kind in ("big", "small")
        for i, row in enumerate(sorted(r for r in rows if r[0] == kind))
    ]
    assert sorted(map(tuple, numbered_df.collect())) == expected


def test_finds_runs_of_consecutive_ids(spark):
    runs = [
        (-(2**63), -(2**63)),
        (-2, 5000),
        (5002, 5002),
        (5004, 5005),
        (2**63 - 2, 2**63 - 1),
    ]
    rows = [(i,) for first, last in runs for i in range(first, last + 1)]
    runs_df = find_consecutive_runs(
        create_local_df(spark, rows, "id bigint").repartition(4), "id"
    )
    assert sorted(map(tuple, runs_df.collect())) == runs


@pytest.mark.parametrize("n_rows", [0, 1, 5, 6, 200_001])
def test_split_selects_rows_with_lowest_sampling_hashes(spark, n_rows):
    df = spark.range(n_rows).withColumn("lot", sampling_hash(["id"], 42, "test"))
    expected_df = df.orderBy("lot").limit(math.ceil(n_rows / 5))
    assert ids(with_split(df, ["id"]).filter("split = 'test'")) == ids(expected_df)


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(90_004).withColumn(
        "kind", when(col("id") < 3, "rare").otherwise("common")
    )
    test_df = with_split(df, ["id"], "kind").filter("split = 'test'")
    assert dict(test_df.groupBy("kind").count().collect()) == {
        "rare": 1,
        "common": 18_001,
    }
    assert ids(test_df) == ids(
        with_split(df.repartition(7), ["id"], "kind").filter("split = 'test'")
    )
    assert ids(test_df) != ids(
        with_split(df, ["id"], "kind", seed=1).filter("split = 'test'")
    )
    assert abs(np.mean(list(ids(test_df))) - 45_000) < 1_000


def test_smaller_samples_are_subsets_of_larger_samples(spark):
    df = spark.range(101)
    hash_col = sampling_hash(["id"], 0, "nesting")
    samples = [
        ids(df.filter(exact_sample_condition(df, hash_col, Fraction(eighths, 8))))
        for eighths in (0, 1, 4, 8)
    ]
    assert list(map(len, samples)) == [0, 13, 51, 101]
    assert samples[1] < samples[2] < samples[3]


def test_split_rejects_rows_with_identical_keys(spark):
    with pytest.raises(ValueError, match="same key"):
        with_split(spark.range(10).withColumn("key", lit(1)), ["key"])


def test_sample_rows_is_capped_at_input_size_and_independent_of_partitioning(spark):
    assert ids(sample_rows(spark.range(4), ["id"], 9)) == {0, 1, 2, 3}
    assert ids(sample_rows(spark.range(500), ["id"], 9)) == ids(
        sample_rows(spark.range(500).repartition(3), ["id"], 9)
    )


def test_each_row_is_assigned_to_exactly_one_batch(spark):
    batches = [
        ids(batch_df) for batch_df in split_into_batches(spark.range(300), ["id"], 3)
    ]
    assert sorted(i for batch in batches for i in batch) == list(range(300))
    assert min(map(len, batches)) > 60


@pytest.mark.parametrize("n_cells", [32, 10_000], ids=["several passes", "one pass"])
def test_percentiles_are_exact_despite_ties_and_outliers(spark, n_cells):
    rng = np.random.default_rng(1)
    groups = {
        "heavy tail": np.exp(rng.normal(0, 3, 3000)),
        "a third tied": np.concatenate([rng.random(2000), np.full(1000, 0.6)]),
        "infinite ends": np.concatenate(
            [rng.normal(size=500), [INF, -INF, 1.7e308, -1.7e308]]
        ),
        "single": np.array([2.5]),
    }
    names = np.repeat(list(groups), [len(values) for values in groups.values()])
    values_df = spark.createDataFrame(
        pa.table({"name": names, "value": np.concatenate(list(groups.values()))})
    )
    fractions = {"p05": 0.05, "p68": 0.68, "p99": 0.99}
    expected = [
        {"name": name, "n_values": len(group)}
        | {key: float(np.quantile(group, p)) for key, p in fractions.items()}
        for name, group in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(values_df.repartition(4), ["name"], fractions, n_cells),
        expected,
    )


def test_interpolation_follows_power_law_without_extrapolating(spark):
    rows = [
        (1, "base", i, k, 1.0) for i, k in enumerate([0.5, 1.0, 10.0, 100.0, 1000.0])
    ]
    rows += [
        (1, "other", 0, 1.0, 1.0),
        (1, "other", 1, 100.0, 10_000.0),
        (2, "other", 0, 1000.0, 5.0),
    ]
    points_df = create_local_df(
        spark, rows, "key int, series string, point_idx int, k double, pk double"
    )
    pieces_df = pack_valid_pieces(
        points_df.withColumn("computed_at", lit(0)), ["key", "series"]
    )
    aligned_rows = (
        align_series(pieces_df, ["key"], "base", ["other"]).orderBy("k").collect()
    )
    assert [row.other for row in aligned_rows] == [
        None,
        1.0,
        pytest.approx(100.0, rel=1e-13),
        10_000.0,
        None,
    ]


def test_alignment_is_independent_of_chunk_size(spark, odd_dir):
    def align_curves(piece_points: int, pieces_per_cell: int):
        pieces_df = pack_valid_pieces(
            Folder(spark, odd_dir).read("solver_points"), piece_points=piece_points
        )
        series_df = pieces_df.withColumn("series", concat_ws("_", "solver", "flavor"))
        other_series = ["a_linear", "b_linear", "b_nonlinear"]
        return align_series(
            series_df, ["config_id", "z"], "a_nonlinear", other_series, pieces_per_cell
        )

    unchunked_rows = collect_rows(align_curves(2**30, 4))
    for sizes in [(1, 1), (2, 3)]:
        assert_same_rows(align_curves(*sizes), unchunked_rows, absolute=0)


def test_alignment_matches_numpy_interp_for_dense_and_sparse_grids(spark):
    grids = {
        "base": np.geomspace(1e-3, 10, 300),
        "dense": np.geomspace(0.1, 0.2, 2000),
        "sparse": np.array([0.01, 5]),
    }
    rows = [
        (1, name, i, k, 2 + np.sin(9 * k), 0)
        for name, grid in grids.items()
        for i, k in enumerate(grid.tolist())
    ]
    points_df = create_local_df(
        spark,
        rows,
        "key int, series string, point_idx int, k double, pk double, computed_at int",
    )
    pieces_df = pack_valid_pieces(points_df, ["key", "series"], piece_points=16)
    aligned = (
        align_series(pieces_df, ["key"], "base", ["dense", "sparse"], pieces_per_cell=2)
        .orderBy("k")
        .toArrow()
    )
    assert aligned["previous_k"].to_pylist() == [None, *grids["base"][:-1]]
    for name in ("dense", "sparse"):
        log_curve = np.log(grids[name]), np.log(2 + np.sin(9 * grids[name]))
        expected = np.exp(
            np.interp(np.log(grids["base"]), *log_curve, left=np.nan, right=np.nan)
        )
        np.testing.assert_allclose(aligned[name].to_numpy(), expected, rtol=1e-12)


def test_packing_keeps_latest_point_version_only_if_valid(spark):
    versions = [
        (0, 1.0, 5.0, 1),
        (0, 1.5, 4.0, 2),
        (1, 2.0, 5.0, 1),
        *[(1, None, 5.0, 2)] * 2,
        (2, 3.0, -1.0, 1),
    ]
    versions += [*[(2, 3.0, 7.0, 2)] * 2, (3, 4.0, 0.0, 1)]
    points_df = create_local_df(
        spark, versions, "point_idx int, k double, pk double, computed_at int"
    ).repartition(3)
    pieces = pack_valid_pieces(points_df, [], piece_points=3).orderBy("piece").collect()
    assert list(map(tuple, pieces)) == [
        (0, [0, 2], [1.5, 3.0], [4.0, 7.0], 1),
        (1, [], [], [], 1),
    ]


def test_resampling_dense_curve_matches_interpolation_over_all_points(spark):
    k = np.unique(np.concatenate([np.geomspace(3e-4, 20, 5000), AXIS[100:110]]))
    pk = np.random.default_rng(2).uniform(1, 2, len(k))
    rows = [(0, "a", "linear", 0.0, i, *point) for i, point in enumerate(zip(k, pk))]
    schema = "config_id bigint, solver string, flavor string, z double, point_idx int, k double, pk double"
    points_df = create_local_df(spark, rows, schema)
    (curve,) = collect_rows(resample_curves(points_df, AXIS))
    expected = np.exp(np.interp(np.log(AXIS), np.log(k), np.log(pk), left=np.nan))
    assert curve["n_covered"] == np.sum(AXIS >= 3e-4)
    np.testing.assert_allclose(np.array(curve["spectrum"], float), expected, rtol=1e-15)


def test_resampling_separates_curves_with_null_keys_and_duplicate_points(spark):
    # Cluster all points around one mode so that adjacent curves share an axis interval.
    keys = [
        (0, "a", "linear", 0.0),
        (0, "a", "linear", 1.0),
        (0, "a", None, None),
        (0, None, None, 1.0),
        (None,) * 4,
    ]
    below = AXIS[200] * np.linspace(0.99, 0.999, 5)
    above = AXIS[200] * np.linspace(1.001, 1.01, 5)
    grids = [
        np.append(below, above),
        above,
        below,
        np.append(below, above),
        AXIS[200:201],
    ]
    powers = [
        np.random.default_rng(seed).uniform(1, 2, len(k))
        for seed, k in enumerate(grids)
    ]
    rows = [
        (*key, i, *point)
        for key, *curve in zip(keys, grids, powers)
        for i, point in enumerate(zip(*curve))
    ]
    rows += rows[::3] + [(*keys[0], None, above[0], 99.0)]
    schema = "config_id bigint, solver string, flavor string, z double, point_idx int, k double, pk double"

    curves = {
        tuple(row[:4]): row
        for row in resample_curves(
            create_local_df(spark, rows[::-1], schema), AXIS
        ).collect()
    }
    assert [curves[key].n_covered for key in keys] == [1, 0, 0, 1, 1] and len(
        curves
    ) == len(keys)
    for key, k, pk in zip(keys, grids, powers):
        expected = np.exp(
            np.interp(np.log(AXIS), np.log(k), np.log(pk), left=np.nan, right=np.nan)
        )
        np.testing.assert_allclose(
            np.array(curves[key].spectrum, float), expected, rtol=1e-15
        )
    assert resample_curves(create_local_df(spark, [], schema), AXIS).isEmpty()


def test_collect_and_broadcast_respect_row_limits(spark, session_settings):
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_bounded(spark.range(6), 5, "ids")
    with session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_final_plan(
            spark.range(9).join(broadcast_if_small(spark.range(5), 5), "id")
        )
        assert "Broadcast" not in get_final_plan(
            spark.range(9).join(broadcast_if_small(spark.range(6), 5), "id")
        )


@pytest.mark.parametrize("n_rows", [0, 100])
def test_write_and_count_runs_a_single_job(spark, n_rows):
    df = spark.range(100).filter(lit(bool(n_rows)))
    conditions = {"even": col("id") % 2 == 0, "negative": col("id") < 0}
    (written_df, counts), n_jobs = count_jobs(
        spark, lambda: write_and_count(materialize, df, conditions)
    )
    assert (written_df.count(), counts, n_jobs) == (
        n_rows,
        {"even": n_rows // 2, "negative": 0},
        1,
    )
