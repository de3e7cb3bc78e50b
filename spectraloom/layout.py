"""Parameter definitions, column names and defaults shared by all jobs."""

import math
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple


class ParameterRange(NamedTuple):
    """A parameter's column name, its inclusive bounds and its array name in archive files."""

    param: str
    lo: float
    hi: float
    file_label: str | None = None


# The cosmological parameters in the order used by tables and packed text, with the default ranges
# for data directories that have no ``param_space``.
DEFAULT_RANGES = (
    ParameterRange("omega_b", 0.01865, 0.02625, "omega_b"),
    ParameterRange("omega_cdm", 0.05, 0.255, "omega_cdm"),
    ParameterRange("h", 0.64, 0.82, "h"),
    ParameterRange("n_s", 0.84, 1.1, "n_s"),
    ParameterRange("ln10_10_a_s", 1.61, 3.91, "ln10^{10}A_s"),
    ParameterRange("c_min", 2.0, 4.0, "c_min"),
    ParameterRange("eta_0", 0.5, 1.0, "eta_0"),
    ParameterRange("z", 0.0, 5.0, "z"),
)
PARAMETERS = tuple(param_range.param for param_range in DEFAULT_RANGES)

# The same parameters, in the input order of newly trained networks.
MODEL_INPUTS = (
    "z",
    "h",
    "eta_0",
    "c_min",
    "omega_b",
    "n_s",
    "ln10_10_a_s",
    "omega_cdm",
)

# Column names that jobs use alongside the parameters. A parameter that collides with one is renamed.
RESERVED_COLUMNS = frozenset("""
    archive_no axis_key bad_position batch batch_id block boost bucket coefficients count delta draw_no error error_text
    failed file_name first fit_rmse fitted found held_out intercept kind line_no line_text linear log_pred log_value
    log_values max_abs_resid mode_idx model_name n_boost n_failures n_linear n_records n_tokens n_twins origin origin_no
    param picked place position rank reason record_no rejected_text resid rms_resid rmse round route row_id row_pos
    sample_id settings shard slot spectrum split status stored study study_key unit_values value verdict written_at
    """.split())

# Default halo parameters for cosmologies that do not specify any.
DEFAULT_HALO = {"c_min": 3.0, "eta_0": 0.75}

# A sweep stores two kinds of spectrum. The boost is the ratio of the non-linear to the linear spectrum.
KINDS = ("linear", "boost")

# A comparison runs two solvers in two flavors. Solver a returns results in h-scaled units.
SOLVERS = ("a", "b")
FLAVORS = ("linear", "nonlinear")

# The shared wavenumber axis in 1/Mpc, as (start, stop, points) of each log-spaced segment.
AXIS_SEGMENTS = (
    (1e-5, 1e-4, 20),
    (1e-4, 1e-3, 40),
    (1e-3, 1e-2, 60),
    (1e-2, 1e-1, 80),
    (1e-1, 1.0, 100),
    (1.0, 10.0, 120),
)
N_MODES = sum(points for _, _, points in AXIS_SEGMENTS)

SEED = 42

# The fraction of rows held out for testing, and of the training rows held out for validation.
HOLDOUT_FRACTION = Fraction(1, 5)

# The relative error tolerance for an emulator.
RESIDUAL_WINDOW = 0.0005

# The maximum relative difference at which two solvers are considered to agree.
SOLVER_TOLERANCE = 0.01

# The number of equal-width bins per parameter range in reports.
PARAMETER_BINS = 10


def build_parameter_space(ranges: Iterable[Sequence]) -> list[ParameterRange]:
    """Validate (name, lo, hi[, file_label]) tuples and assign each parameter a valid, unique column name.

    Any name is accepted. A name that is not a plain identifier, is reserved, or differs from an earlier one only by
    case is stored as ``param_<position>``. The original name remains the default file label.
    """
    space, used_names = [], set(RESERVED_COLUMNS)
    for position, (name, lo, hi, label) in enumerate(
        ParameterRange(*spec) for spec in ranges
    ):
        if not (math.isfinite(hi - lo) and lo < hi):
            raise ValueError(
                f"{name} needs a finite range with lo below hi, not [{lo}, {hi}]"
            )
        column = (
            name
            if re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
            and name.lower() not in used_names
            else None
        )
        while column is None or column.lower() in used_names:
            column = f"{column}_" if column else f"param_{position}"
        used_names.add(column.lower())
        space.append(
            ParameterRange(
                column, float(lo), float(hi), name if label is None else label
            )
        )
    if not space or len({param_range.file_label for param_range in space}) < len(space):
        raise ValueError(
            "a parameter space needs at least one parameter, and none twice"
        )
    return space


def order_model_inputs(parameters: Sequence[str]) -> tuple[str, ...]:
    """Return a new network's input order: ``MODEL_INPUTS`` for the default parameters, otherwise as given."""
    return MODEL_INPUTS if set(parameters) == set(MODEL_INPUTS) else tuple(parameters)
