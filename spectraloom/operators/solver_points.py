"""Operators for solver output points and the evaluation points requested by configs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    isnull,
    lag,
    least,
    lit,
    log,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from spectraloom.functions.numeric import (
    is_finite,
    is_positive,
    log_level,
    to_physical_power,
    to_physical_wavenumber,
)
from spectraloom.layout import FLAVORS, SOLVERS
from spectraloom.operators.keyed import skew_safe_join
from spectraloom.operators.versions import pack_latest_versions

CURVE_KEY = ["config_id", "solver", "flavor", "z"]
POINT_KEY = [*CURVE_KEY, "point_idx"]

# Point indices per piece. Curves are split into pieces so a whole curve need not fit in one row or task.
PIECE_POINTS = 16_384
_POINTS_PER_BLOCK = 64


def latest_value(column: str, condition: Column | None = None) -> Column:
    """Return an aggregate expression for a column's latest value among rows matching the optional condition."""
    return max_by(
        column,
        "computed_at" if condition is None else when(condition, col("computed_at")),
    )


def get_latest_points(points: DataFrame) -> DataFrame:
    """Deduplicate points, keeping the latest version even if its values are invalid."""
    # Rows with the same timestamp are exact duplicates, so k and pk always come from the same version.
    return points.groupBy(*POINT_KEY).agg(
        latest_value("k").alias("k"), latest_value("pk").alias("pk")
    )


def is_valid_point() -> Column:
    return is_positive("k") & is_positive("pk")


def get_valid_points(points: DataFrame) -> DataFrame:
    """Keep the points whose latest version has a finite, positive k and pk."""
    return get_latest_points(points).filter(is_valid_point())


def _with_h(df: DataFrame, configs: DataFrame) -> DataFrame:
    return skew_safe_join(
        df, configs.filter(is_positive("h")).select("config_id", "h"), ["config_id"]
    )


def _convert_if_scaled(**converted: Column) -> dict[str, Column]:
    return {
        name: when(col("solver") == "a", value).otherwise(col(name))
        for name, value in converted.items()
    }


def to_physical_units(
    points: DataFrame, configs: DataFrame, keep_h: bool = False
) -> DataFrame:
    """Convert solver a's points to 1/Mpc and Mpc^3. Drop all points of configs without a valid h."""
    converted = _convert_if_scaled(
        k=to_physical_wavenumber("k", "h"), pk=to_physical_power("pk", "h")
    )
    physical_points = _with_h(points, configs).withColumns(converted)
    return physical_points if keep_h else physical_points.drop("h")


def pack_valid_pieces(
    points: DataFrame, keys: Sequence[str] = CURVE_KEY, piece_points: int = PIECE_POINTS
) -> DataFrame:
    """Deduplicate and filter like ``get_valid_points``, packing one row per curve and ``piece`` in the same shuffle.

    Each row has the possibly empty arrays ``point_idxs``, ``k_values`` and ``pk_values``, sorted by point index, and
    ``n_dropped``, the number of points whose latest version is invalid. Points are packed map-side, before the shuffle.
    """
    piece = expr(f"point_idx div {piece_points:d}").alias("piece")
    versions = points.select(
        *keys,
        piece,
        "point_idx",
        "computed_at",
        "k",
        "pk",
        is_valid_point().alias("usable"),
    )
    valid_versions = col("kept")
    return (
        pack_latest_versions(versions, [*keys, "piece"])
        .withColumn("kept", F.filter("versions", lambda version: version["usable"]))
        .select(
            *keys,
            "piece",
            valid_versions["point_idx"].alias("point_idxs"),
            valid_versions["k"].alias("k_values"),
            valid_versions["pk"].alias("pk_values"),
            (size("versions") - size(valid_versions)).alias("n_dropped"),
        )
    )


def pieces_to_physical_units(pieces: DataFrame, configs: DataFrame) -> DataFrame:
    """Convert packed pieces like ``to_physical_units``, looking up h once per piece."""
    converted = _convert_if_scaled(
        k_values=transform("k_values", lambda k: to_physical_wavenumber(k, "h")),
        pk_values=transform("pk_values", lambda pk: to_physical_power(pk, "h")),
    )
    return _with_h(pieces, configs).withColumns(converted).drop("h")


def aggregate_curves(points: DataFrame) -> DataFrame:
    """Return one row per curve, with ``point_idxs``, ``k_values`` and ``pk_values`` sorted by point index."""
    sorted_points = sort_array(collect_list(struct("point_idx", "k", "pk")))
    return (
        points.groupBy(*CURVE_KEY)
        .agg(sorted_points.alias("points"))
        .select(
            *CURVE_KEY,
            size("points").alias("n_points"),
            col("points.point_idx").alias("point_idxs"),
            col("points.k").alias("k_values"),
            col("points.pk").alias("pk_values"),
        )
    )


def integrate_curves(points: DataFrame, integrand: Column) -> DataFrame:
    """Return each curve's ``n_points``, ``k_min``, ``k_max`` and trapezoidal ``integral`` over ln k.

    Pieces are integrated separately and the gaps between them added afterwards, to avoid collecting a whole curve.
    """

    def trapezoid_area(left: Column, right: Column) -> Column:
        return zeroifnull(
            (left["value"] + right["value"]) / 2 * log(right["k"] / left["k"])
        )

    point = struct("k", integrand.alias("value"))
    piece_window = Window.partitionBy(*CURVE_KEY, "piece").orderBy("point_idx")
    curve_window = Window.partitionBy(*CURVE_KEY).orderBy("piece")
    return (
        points.withColumns(
            {"point": point, "piece": expr(f"point_idx div {PIECE_POINTS}")}
        )
        .withColumn(
            "area", trapezoid_area(lag("point").over(piece_window), col("point"))
        )
        .groupBy(*CURVE_KEY, "piece")
        .agg(
            count("*").alias("size"),
            F.sum("area").alias("area"),
            F.min("point").alias("first"),
            F.max("point").alias("last"),
        )
        .withColumn("gap", trapezoid_area(lag("last").over(curve_window), col("first")))
        .groupBy(*CURVE_KEY)
        .agg(
            F.sum("size").cast("int").alias("n_points"),
            F.min("first.k").alias("k_min"),
            F.max("last.k").alias("k_max"),
            F.sum(col("area") + col("gap")).alias("integral"),
        )
    )


def requested_redshifts() -> Column:
    """Return the distinct finite, non-negative values of a config's ``redshifts``."""
    valid_redshifts = F.filter("redshifts", lambda z: is_finite(z) & (z >= 0))
    return array_distinct(transform(valid_redshifts, lambda z: F.abs(z)))


def has_grid() -> Column:
    """Return whether a config defines a log-spaced grid in physical units. Never null."""
    has_valid_bounds = (
        is_positive("kh_min") & is_positive("kh_max") & (col("kh_min") < col("kh_max"))
    )
    return (
        is_positive("h")
        & has_valid_bounds
        & col("n_points").isNotNull()
        & (col("n_points") >= 2)
    )


def _explode_literals(values: Sequence[str]) -> Column:
    return explode(lit(list(values)))


def explode_requested_curves(configs: DataFrame) -> DataFrame:
    """Explode each config into one row per requested ``z``, ``solver`` and ``flavor``."""
    return (
        configs.withColumn("z", explode(requested_redshifts()))
        .drop("redshifts")
        .withColumn("solver", _explode_literals(SOLVERS))
        .withColumn("flavor", _explode_literals(FLAVORS))
    )


def find_missing_points(configs: DataFrame, existing_points: DataFrame) -> DataFrame:
    """Return the requested points missing from ``existing_points``, with their wavenumbers ``kh`` and ``k``.

    Grids are joined in blocks of 64 points, with one bitmask of existing points per block, and exploded
    after the join. This keeps the join small while still distributing a large grid across many tasks.
    """
    point_idx = col("point_idx")
    block_start = col("start")
    last_idx = col("n_points") - 1
    masks = existing_points.groupBy(
        *CURVE_KEY, (point_idx - point_idx % _POINTS_PER_BLOCK).alias("start")
    ).agg(bit_or(expr(f"shiftleft(1L, point_idx % {_POINTS_PER_BLOCK})")).alias("mask"))
    requested_blocks = explode_requested_curves(configs.filter(has_grid())).withColumn(
        "start", explode(sequence(lit(0), last_idx, lit(_POINTS_PER_BLOCK)))
    )
    kh = log_level(point_idx, col("kh_min"), col("kh_max"), col("n_points"))
    n_partitions = int(configs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        requested_blocks.repartition(n_partitions, *CURVE_KEY, "start")
        .join(masks, [*CURVE_KEY, "start"], "left")
        .withColumn(
            "point_idx",
            explode(
                sequence(
                    block_start, least(last_idx, block_start + (_POINTS_PER_BLOCK - 1))
                )
            ),
        )
        .filter(isnull("mask") | (getbit("mask", point_idx - block_start) == 0))
        .select(*POINT_KEY, kh.alias("kh"), to_physical_wavenumber(kh, "h").alias("k"))
    )
