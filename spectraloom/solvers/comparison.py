"""Run cosmology configs through two solvers, each in a linear and a non-linear flavor."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spectraloom.functions.curves import format_decimals
from spectraloom.functions.numeric import (
    all_of,
    is_finite,
    is_positive,
    relative_difference,
)
from spectraloom.layout import FLAVORS, SOLVERS
from spectraloom.operators.solver_points import has_grid, requested_redshifts
from spectraloom.runtime import ship_library, repartition_by_row_count
from spectraloom.solvers.isolation import describe_failure

# Both solvers take one flavor's settings, all redshifts and wavenumbers, and return one curve per redshift.
# Solver a works in h-scaled units and also returns the grid it used; solver b is evaluated on that grid.
ScaledSolver = Callable[
    [Mapping[str, Any], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]
PhysicalSolver = Callable[[Mapping[str, Any], np.ndarray, np.ndarray], np.ndarray]

# Fixed settings: the pivot scale and each solver's maximum k in 1/Mpc, and solver a's species count.
K_PIVOT = 0.05
K_MAX = {"a": 2.0, "b": 5.0}
EFFECTIVE_SPECIES = 3.046

CONFIGS_PER_TASK = 500

SERIES = [f"{solver}_{flavor}" for solver in SOLVERS for flavor in FLAVORS]
_SHARED_SETTINGS = ("omega_b", "omega_cdm", "n_s", "a_s", "tau", "m_nu", "n_ncdm")


def _settings_variants() -> Column:
    """Build an array of a config's four settings structs, in ``SERIES`` order."""

    def build_variant(solver: str, flavor: str) -> Column:
        return struct(
            lit(solver).alias("solver"),
            lit(flavor).alias("flavor"),
            (100 * col("h") if solver == "a" else col("h")).alias("hubble"),
            *_SHARED_SETTINGS,
            (lit(EFFECTIVE_SPECIES) if solver == "a" else col("n_ur")).alias(
                "n_species"
            ),
            lit(K_PIVOT).alias("k_pivot"),
            lit(K_MAX[solver]).alias("k_max"),
            lit(flavor == "nonlinear").alias("use_nonlinear"),
            format_decimals("redshifts").alias("z_list"),
        )

    return array(
        *[build_variant(solver, flavor) for solver in SOLVERS for flavor in FLAVORS]
    )


def solver_settings(configs: DataFrame) -> DataFrame:
    """Return one row per config, solver and flavor with the exact settings passed to the solver."""
    return configs.select("config_id", inline(_settings_variants()))


def skip_reason() -> Column:
    """Return the reason a config must be skipped, or null if it is runnable."""
    is_valid_cosmology = is_finite("n_s") & all_of(
        map(is_positive, ("h", "omega_b", "omega_cdm", "a_s"))
    )
    return (
        when(~is_valid_cosmology, "bad_cosmology")
        .when(~has_grid(), "bad_grid")
        .when(coalesce(array_size(requested_redshifts()), lit(0)) == 0, "no_redshifts")
    )


def _solve_config(
    config: dict, solver_a: ScaledSolver, solver_b: PhysicalSolver | None
) -> list[dict]:
    """Solve a config and return one row of curves per redshift. On failure, completed curves are kept."""
    redshifts = np.array(config["redshifts"])
    h = config["h"]
    requested_kh = np.geomspace(config["kh_min"], config["kh_max"], config["n_points"])
    k, powers, error_text = None, {}, None
    try:
        for series, settings in zip(SERIES, config["variants"]):
            if settings["solver"] == "a":
                kh, scaled_power = map(
                    np.asarray,
                    solver_a(settings, redshifts.copy(), requested_kh.copy()),
                )
                if k is not None and not np.array_equal(kh * h, k):
                    raise ValueError("solver a gave its two flavors on different grids")
                k, power = kh * h, scaled_power / h**3
            elif solver_b is not None:
                power = np.array(
                    solver_b(settings, redshifts.copy(), k.copy()), dtype=np.float64
                )
            else:
                break
            if power.shape != (len(redshifts), len(k)):
                raise ValueError(
                    f"{series} needs one curve of {len(k)} points per redshift, got {power.shape}"
                )
            powers[series] = power
    except Exception as error:
        error_text = describe_failure(error)
    base_row = {
        "config_id": config["config_id"],
        "k": k if powers else None,
        "error_text": error_text,
    }
    return [
        base_row | {"z": z} | {name: power[i] for name, power in powers.items()}
        for i, z in enumerate(redshifts)
    ]


def solve_configs(
    configs: DataFrame,
    solver_a: ScaledSolver,
    solver_b: PhysicalSolver | None,
    configs_per_task: int = CONFIGS_PER_TASK,
) -> DataFrame:
    """Return one row per runnable config and redshift: ``k``, the four series in physical units, ``error_text``.

    Each solver is called once per config and flavor, for all redshifts. Every action on the result
    reruns the solvers, so write it to storage before using it.
    """
    ship_library(configs.sparkSession)
    array_fields = ", ".join(f"{name} array<double>" for name in ["k", *SERIES])
    schema = StructType.fromDDL(
        f"config_id bigint, z double, {array_fields}, error_text string"
    )
    arrow_schema = to_arrow_schema(schema)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for config in batch.to_pylist():
                for row in _solve_config(config, solver_a, solver_b):
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)

    inputs = repartition_by_row_count(
        configs.where(skip_reason().isNull()), "config_id", configs_per_task
    ).select(
        *["config_id", "h", "kh_min", "kh_max", "n_points"],
        requested_redshifts().alias("redshifts"),
        _settings_variants().alias("variants"),
    )
    return inputs.mapInArrow(solve_partition, schema)


def with_nonlinear_difference(overlay: DataFrame) -> DataFrame:
    """Select each point's four series in order and add ``rel_diff``, the non-linear difference of b relative to a."""
    rel_diff = relative_difference("b_nonlinear", "a_nonlinear")
    return overlay.select(
        "config_id", "z", "point_idx", "k", *SERIES, rel_diff.alias("rel_diff")
    )


def overlay_points(curves: DataFrame) -> DataFrame:
    """Explode the curves from ``solve_configs`` into one row per point."""
    exploded = posexplode(
        arrays_zip(*[coalesce(name, array()).alias(name) for name in ["k", *SERIES]])
    )
    points = curves.select("config_id", "z", exploded.alias("point_idx", "point"))
    return with_nonlinear_difference(
        points.select("config_id", "z", "point_idx", "point.*")
    )
