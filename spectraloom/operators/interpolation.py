"""Interpolation of tabulated curves at other wavenumbers.

An exact match on k returns the tabulated value. Otherwise the value is interpolated linearly in log k and
log pk between the nearest points on either side. There is no extrapolation: values outside a curve's range are null.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    coalesce,
    col,
    exp,
    explode_outer,
    expr,
    inline,
    lag,
    lead,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from spectraloom.functions.matrices import NewColumns, map_blocks
from spectraloom.operators.solver_points import CURVE_KEY, POINT_KEY, aggregate_curves

PIECES_PER_CELL = 8


def _interpolate_between(left: Column, right: Column) -> Column:
    weight = try_divide(log(col("k") / left["k"]), log(right["k"] / left["k"]))
    interpolated = left["pk"] * exp(weight * (log(right["pk"]) - log(left["pk"])))
    return when(left["k"] == col("k"), left["pk"]).otherwise(interpolated)


def _assign_to_cells(
    pieces: DataFrame, keys: Sequence[str], base: str, pieces_per_cell: int
) -> DataFrame:
    """Partition each group's k range into cells where a few pieces start, and replicate pieces to cells that need them.

    Adds ``cell`` and its ``bounds``. A piece is assigned to every cell from the previous piece's start to the next
    piece's start, adding at most two extra pieces per series to a cell. Cells are planned on one narrow row per piece.
    """
    piece_key = [*keys, "series", "piece"]
    home_cell = col("home")
    # Among pieces that start at the same k, the base piece sorts last so that its first point lies in its own cell.
    by_start = Window.partitionBy(*keys).orderBy(
        "start", col("series") == base, "series", "piece"
    )
    by_series = Window.partitionBy(*keys, "series").orderBy("place")
    first_cell = coalesce(lag(home_cell).over(by_series), home_cell)
    last_cell = coalesce(
        lead(home_cell).over(by_series),
        F.max(home_cell).over(Window.partitionBy(*keys)),
    )
    assignments = (
        pieces.filter(size("point_idxs") > 0)
        .select(*piece_key, array_min("k_values").alias("start"))
        .withColumn("place", row_number().over(by_start) - 1)
        .withColumn("end", lead("start", pieces_per_cell).over(by_start))
        .withColumn("home", expr(f"place div {pieces_per_cell:d}"))
        .withColumn("cells", sequence(first_cell, last_cell))
        .select(
            *piece_key, "place", "start", "end", explode_outer("cells").alias("cell")
        )
    )
    bounds = when(col("place") == col("cell") * pieces_per_cell, struct("start", "end"))
    return pieces.join(assignments, piece_key).withColumn(
        "bounds", F.max(bounds).over(Window.partitionBy(*keys, "cell"))
    )


def align_series(
    pieces: DataFrame,
    keys: Sequence[str],
    base: str,
    others: Sequence[str],
    pieces_per_cell: int = PIECES_PER_CELL,
) -> DataFrame:
    """Interpolate the ``others`` at every point of the ``base`` series with the same ``keys``.

    Takes the materialized output of ``pack_valid_pieces`` with a ``series`` column. Returns the keys, ``point_idx``,
    ``k``, the base's ``previous_k`` and one value column per series. Pieces are shuffled as arrays and exploded only
    within their cell, where a single sort finds all neighbours. Cell size is bounded regardless of curve length or
    differences between the grids.
    """
    series = [base, *others]
    k = col("k")
    bounds = col("bounds")
    points = inline(arrays_zip("point_idxs", "k_values", "pk_values")).alias(
        "point_idx", "k", "pk"
    )
    in_cell = (k >= bounds["start"]) & (bounds["end"].isNull() | (k < bounds["end"]))
    df = _assign_to_cells(pieces, keys, base, pieces_per_cell).select(
        *keys, "series", "cell", "bounds", points
    )
    df = df.withColumn("wanted", (col("series") == base) & in_cell)
    # On ties in k the base sorts last, which makes the exact match its left neighbour.
    by_k = Window.partitionBy(*keys, "cell").orderBy("k", "wanted")
    neighbours = {
        f"left_{name}": expr(f"lag(`{name}`) ignore nulls").over(by_k)
        for name in series
    }
    neighbours |= {
        f"right_{name}": expr(f"lead(`{name}`) ignore nulls").over(by_k)
        for name in others
    }
    return (
        df.withColumns(
            {name: when(col("series") == name, struct("k", "pk")) for name in series}
        )
        .withColumns(neighbours)
        .filter("wanted")
        .select(
            *keys,
            "point_idx",
            "k",
            col(f"left_{base}.k").alias("previous_k"),
            col("pk").alias(base),
            *[
                _interpolate_between(col(f"left_{name}"), col(f"right_{name}")).alias(
                    name
                )
                for name in others
            ],
        )
    )


def _is_interior_point(batch: pa.RecordBatch, gaps: np.ndarray) -> np.ndarray:
    """Return a mask of the points whose previous and next points belong to the same curve and gap."""
    same_group = gaps[1:] == gaps[:-1]
    for name in CURVE_KEY:
        same_group &= (
            pc.equal(batch[name][1:], batch[name][:-1])
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
    return np.append(False, same_group) & np.append(same_group, False)


def _keep_bracketing_points(points: DataFrame, axis: np.ndarray) -> DataFrame:
    """Keep each curve's first and last point between adjacent modes; no other point affects the interpolation.

    The only shuffle is by curve, so aggregating the result needs no further shuffle. Tasks drop interior points
    beforehand, which prevents a very long curve from skewing its partition.
    """

    def assign_gaps(batch: pa.RecordBatch) -> NewColumns:
        gaps = np.searchsorted(axis, batch["k"].to_numpy())
        return {"gap": gaps, "enclosed": _is_interior_point(batch, gaps)}

    sorted_points = points.filter(col("point_idx").isNotNull()).sortWithinPartitions(
        *POINT_KEY
    )
    candidates = map_blocks(
        sorted_points, assign_gaps, "gap int, enclosed boolean"
    ).filter(~col("enclosed"))
    endpoints = [
        struct(
            *[
                agg_func(name, "point_idx").alias(name)
                for name in ("point_idx", "k", "pk")
            ]
        )
        for agg_func in (min_by, max_by)
    ]
    return (
        candidates.repartition(*CURVE_KEY)
        .groupBy(*CURVE_KEY, "gap")
        .agg(array_distinct(array(*endpoints)).alias("ends"))
        .select(*CURVE_KEY, inline("ends"))
    )


def resample_curves(points: DataFrame, axis: np.ndarray) -> DataFrame:
    """Return one row per curve with its ``spectrum`` resampled onto the axis and ``n_covered``, its non-null count.

    Points are first reduced to at most two bracketing points per mode, which bounds the size of each aggregated row.
    """
    log_axis = np.log(axis)

    def resample(batch: pa.RecordBatch) -> NewColumns:
        splits = np.cumsum(batch["n_points"].to_numpy())[:-1]
        wavenumbers, powers = (
            np.split(batch[name].flatten().to_numpy(), splits)
            for name in ("k_values", "pk_values")
        )
        spectra = np.full((batch.num_rows, len(axis)), np.nan)
        for spectrum, k, pk in zip(spectra, wavenumbers, powers):
            in_range = slice(axis.searchsorted(k[0]), axis.searchsorted(k[-1], "right"))
            right_idxs = k.searchsorted(axis[in_range])
            interpolated = np.exp(np.interp(log_axis[in_range], np.log(k), np.log(pk)))
            spectrum[in_range] = np.where(
                k[right_idxs] == axis[in_range], pk[right_idxs], interpolated
            )
        out_of_range = np.isnan(spectra)
        return {
            "spectrum": np.ma.array(spectra, mask=out_of_range),
            "n_covered": (~out_of_range).sum(axis=1),
        }

    curves = aggregate_curves(_keep_bracketing_points(points, axis)).drop("point_idxs")
    return map_blocks(
        curves,
        resample,
        "spectrum array<double>, n_covered int",
        dropped=["n_points", "k_values", "pk_values"],
    )
