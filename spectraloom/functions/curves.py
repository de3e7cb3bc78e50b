"""Column expressions for curves, which are arrays with one double per mode."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_size,
    coalesce,
    concat,
    format_string,
    lit,
    posexplode,
    transform,
    zip_with,
)

from spectraloom.functions import numeric
from spectraloom.functions.numeric import ColumnOrName


def length(curve: ColumnOrName) -> Column:
    """Return the number of elements, or null for a null array, regardless of the session configuration."""
    return array_size(curve)


def is_complete(curve: ColumnOrName, n_modes: int | Column) -> Column:
    """Return whether the curve has exactly ``n_modes`` values, all finite. Never returns null."""
    # Unlike forall, these functions support codegen. NaN sorts above infinity, and
    # array_contains returns null instead of false when an element is null.
    all_finite = (array_max(curve) < math.inf) & ~array_contains(curve, -math.inf)
    return coalesce((length(curve) == n_modes) & all_finite, lit(False))


def count_non_finite(curve: ColumnOrName) -> Column:
    return length(F.filter(curve, lambda value: ~numeric.is_finite(value)))


def log10(curve: ColumnOrName) -> Column:
    return transform(curve, numeric.log10)


def pow10(curve: ColumnOrName) -> Column:
    return transform(curve, numeric.pow10)


def product(first: ColumnOrName, second: ColumnOrName) -> Column:
    return zip_with(first, second, lambda left, right: left * right)


def prepend_parameters(curve: ColumnOrName, parameters: Sequence[str]) -> Column:
    """Concatenate the named parameter columns and the curve into one array."""
    return concat(array(*parameters), curve)


def explode_modes(curve: ColumnOrName, name: str) -> Column:
    """Explode the curve into one row per element, with the columns ``mode_idx`` and ``name``."""
    return posexplode(curve).alias("mode_idx", name)


def format_decimals(values: ColumnOrName, decimals: int = 6) -> Column:
    """Format the finite values as a comma-separated string with a fixed number of decimal places."""
    finite_values = F.filter(values, numeric.is_finite)
    return array_join(
        transform(finite_values, lambda x: format_string(f"%.{decimals}f", x)), ","
    )
