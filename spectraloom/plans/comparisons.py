"""Jobs that run, validate and compare two solvers across many cosmologies.

Stored points are matched by key and wavenumber, never by position. Only the latest version of each
point is used.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat_ws,
    cos,
    count,
    count_distinct,
    floor,
    lit,
    min_by,
    sin,
    sqrt,
    when,
    zeroifnull,
)

from spectraloom.functions.numeric import (
    decade,
    divide,
    is_positive,
    relative_difference,
    root_mean_square,
)
from spectraloom.layout import FLAVORS, SOLVER_TOLERANCE, SOLVERS
from spectraloom.operators.counting import count_by_category
from spectraloom.operators.interpolation import align_series, resample_curves
from spectraloom.operators.solver_points import (
    CURVE_KEY,
    aggregate_curves,
    to_physical_units,
    integrate_curves,
    latest_value,
    find_missing_points,
    pieces_to_physical_units,
    explode_requested_curves,
    pack_valid_pieces,
    get_valid_points,
)
from spectraloom.plans.inputs import read_physical_points
from spectraloom.runtime import run_concurrently, materialize
from spectraloom.solvers.comparison import (
    CONFIGS_PER_TASK,
    SERIES,
    PhysicalSolver,
    ScaledSolver,
    overlay_points,
    skip_reason,
    solve_configs,
    solver_settings,
    with_nonlinear_difference,
)
from spectraloom.solvers.stand_in import physical_stand_in, scaled_stand_in
from spectraloom.sources.tables import Folder, output_folder


def bind_solver_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``solver_settings``: the inputs for each cosmology, solver and flavor, including invalid configs."""
    configs = Folder(spark, data_dir).read("solver_configs")
    return output_folder(spark, output_dir).write(
        "solver_settings", solver_settings(configs)
    )


def solver_variant_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    solver_a: ScaledSolver = scaled_stand_in,
    solver_b: PhysicalSolver | None = physical_stand_in,
    configs_per_task: int = CONFIGS_PER_TASK,
) -> DataFrame:
    """Run every cosmology through both solvers and flavors, and overlay the results on solver a's grid.

    Solver a's curves are returned even if ``solver_b`` is None or fails. Writes
    ``variant_points``, the ``solver_settings`` used, and ``skipped_configs`` with the reason for
    each config that could not be run or whose solver raised an exception.
    """
    configs = Folder(spark, data_dir).read("solver_configs")
    out = output_folder(spark, output_dir)
    results = materialize(solve_configs(configs, solver_a, solver_b, configs_per_task))
    failed = (
        results.select("config_id", lit("solver_error").alias("reason"), "error_text")
        .dropna()
        .distinct()
    )
    skipped = configs.select("config_id", skip_reason().alias("reason")).dropna()
    points, skipped, _ = run_concurrently(
        spark,
        lambda: out.write("variant_points", overlay_points(results)),
        lambda: out.write(
            "skipped_configs", skipped.unionByName(failed, allowMissingColumns=True)
        ),
        lambda: out.write(
            "solver_settings", solver_settings(configs.filter(skip_reason().isNull()))
        ),
    )
    out.report("variant_sweep", skipped_configs=count_by_category(skipped, "reason"))
    return points


def missing_evaluation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the points requested by the configs that have no valid result yet."""
    data = Folder(spark, data_dir)
    return find_missing_points(
        data.read("solver_configs"), get_valid_points(data.read("solver_points"))
    )


def solver_curve_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested or returned curve as missing, unrequested, complete or incomplete."""
    data = Folder(spark, data_dir)
    returned = (
        data.read("solver_points")
        .groupBy(*CURVE_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("point_idx").alias("n_distinct"),
            count_distinct("computed_at").alias("n_versions"),
            F.max("point_idx").alias("last_idx"),
        )
    )
    requested = explode_requested_curves(data.read("solver_configs")).select(
        *CURVE_KEY, "n_points", lit(True).alias("asked")
    )
    is_complete = (col("n_distinct") == col("n_points")) & (
        col("last_idx") < col("n_points")
    )
    status = (
        when(col("n_rows") == 0, "missing")
        .when(col("asked").isNull(), "unrequested")
        .when(is_complete, "complete")
        .otherwise("incomplete")
    )
    count_cols = ["n_rows", "n_distinct", "n_versions"]
    return (
        returned.join(requested, CURVE_KEY, "full")
        .fillna(0, count_cols)
        .select(*CURVE_KEY, *count_cols, status.alias("status"))
    )


def collect_solver_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate valid points into ``solver_curves``, one sorted curve per row, in physical units."""
    curves = aggregate_curves(read_physical_points(Folder(spark, data_dir)))
    return output_folder(spark, output_dir).write("solver_curves", curves)


def solver_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each solver's ratio of non-linear to linear power. Invalid values yield null, NaN or infinity."""
    is_linear, is_nonlinear = (col("flavor") == flavor for flavor in FLAVORS)
    return (
        Folder(spark, data_dir)
        .read("solver_points")
        .groupBy("config_id", "solver", "z", "point_idx")
        .agg(
            latest_value("k", is_linear).alias("k"),
            divide(
                latest_value("pk", is_nonlinear), latest_value("pk", is_linear)
            ).alias("boost"),
            (bool_or(is_linear) & bool_or(is_nonlinear)).alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
    )


def resample_solver_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every curve onto the shared axis in physical units. Values outside a curve's range are null."""
    data = Folder(spark, data_dir)
    return resample_curves(read_physical_points(data), data.axis())


def solver_sigma8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma8, the RMS fluctuation in spheres of 8 Mpc/h, for each curve with at least two valid points.

    Curves are not extrapolated; ``k_min`` and ``k_max`` give the integration range.
    """
    data = Folder(spark, data_dir)
    points = to_physical_units(
        get_valid_points(data.read("solver_points")),
        data.read("solver_configs"),
        keep_h=True,
    )
    x = 8 * col("k") / col("h")
    # Use the Taylor series near zero, where the closed-form top-hat window suffers catastrophic cancellation.
    top_hat = when(x < 1e-3, 1 - x**2 / 10).otherwise(3 * (sin(x) - x * cos(x)) / x**3)
    variances = integrate_curves(
        points, col("k") ** 3 * col("pk") * top_hat**2 / (2 * math.pi**2)
    )
    return (
        variances.filter(col("n_points") >= 2)
        .withColumn("sigma8", sqrt("integral"))
        .drop("integral")
    )


def _materialize_pieces(data: Folder) -> DataFrame:
    return materialize(pack_valid_pieces(data.read("solver_points")))


def _build_overlay(pieces: DataFrame, configs: DataFrame) -> DataFrame:
    aligned = align_series(
        pieces_to_physical_units(pieces, configs).withColumn(
            "series", concat_ws("_", "solver", "flavor")
        ),
        keys=["config_id", "z"],
        base="a_nonlinear",
        others=[name for name in SERIES if name != "a_nonlinear"],
    )
    return with_nonlinear_difference(aligned)


def compare_solvers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overlay both solvers' stored curves at solver a's non-linear points, with their relative difference.

    Writes ``solver_overlay``, the narrower ``solver_differences``, and a report counting points dropped for
    invalid values and configs skipped for an invalid h.
    """
    data = Folder(spark, data_dir)
    out = output_folder(spark, output_dir)
    configs = data.read("solver_configs")
    pieces, n_skipped = run_concurrently(
        spark,
        lambda: _materialize_pieces(data),
        configs.filter(~is_positive("h")).count,
    )
    overlay, (n_dropped,) = run_concurrently(
        spark,
        lambda: out.write("solver_overlay", _build_overlay(pieces, configs)),
        pieces.agg(zeroifnull(F.sum("n_dropped"))).first,
    )
    out.write(
        "solver_differences", overlay.drop(*SERIES).filter(col("rel_diff").isNotNull())
    )
    out.report("comparison", dropped_points=n_dropped, skipped_configs=n_skipped)
    return overlay


def solver_boost_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the solvers' non-linear difference into linear and boost differences, per decade of k.

    A difference in the boost points to the non-linear model rather than to the cosmological settings.
    """
    data = Folder(spark, data_dir)
    boost_a, boost_b = (
        divide(f"{solver}_nonlinear", f"{solver}_linear") for solver in SOLVERS
    )
    return (
        _build_overlay(_materialize_pieces(data), data.read("solver_configs"))
        .dropna(subset=SERIES)
        .groupBy(decade("k").alias("k_decade"))
        .agg(
            count("*").alias("n_points"),
            root_mean_square("rel_diff").alias("rms_nonlinear_diff"),
            root_mean_square(relative_difference("b_linear", "a_linear")).alias(
                "rms_linear_diff"
            ),
            root_mean_square(relative_difference(boost_b, boost_a)).alias(
                "rms_boost_diff"
            ),
        )
    )


def compute_point_differences(data: Folder) -> DataFrame:
    """Compute ``diff``, solver b's relative difference, at each point of solver a within the range of b's curve."""
    pieces = pieces_to_physical_units(
        _materialize_pieces(data), data.read("solver_configs")
    )
    aligned = align_series(
        pieces.withColumnRenamed("solver", "series"),
        keys=["config_id", "flavor", "z"],
        base="a",
        others=["b"],
    )
    return aligned.filter(col("b").isNotNull()).withColumn(
        "diff", relative_difference("b", "a")
    )


def solver_difference_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize solver differences across all cosmologies by flavor, integer redshift bin and decade of k."""
    return (
        compute_point_differences(Folder(spark, data_dir))
        .groupBy(
            "flavor",
            floor("z").cast("int").alias("z_floor"),
            decade("k").alias("k_decade"),
        )
        .agg(
            count("*").alias("n_points"),
            count_distinct("config_id").alias("n_configs"),
            avg("diff").alias("mean_diff"),
            root_mean_square("diff").alias("rms_diff"),
            F.max(F.abs("diff")).alias("max_abs_diff"),
        )
    )


def solver_agreement_limit(
    spark: SparkSession, data_dir: str, tolerance: float = SOLVER_TOLERANCE
) -> DataFrame:
    """Find the ``k_limit`` up to which the solvers agree at every point, per cosmology, flavor and redshift.

    The limit is null if they disagree at the lowest compared wavenumber.
    """
    k_out_of_tolerance = when(F.abs("diff") > tolerance, col("k"))
    # Each row already has previous_k, which avoids a second pass over the curve.
    k_limit = when(F.min(k_out_of_tolerance).isNull(), F.max("k")).when(
        F.min(k_out_of_tolerance) > F.min("k"), min_by("previous_k", k_out_of_tolerance)
    )
    return (
        compute_point_differences(Folder(spark, data_dir))
        .groupBy("config_id", "flavor", "z")
        .agg(
            count("*").alias("n_points"),
            count(k_out_of_tolerance).alias("n_beyond"),
            F.max(F.abs("diff")).alias("max_abs_diff"),
            k_limit.alias("k_limit"),
        )
    )
