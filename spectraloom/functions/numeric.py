"""Scalar column expressions on doubles.

Spark sorts NaN above every number, raises on division by zero and returns null for the logarithm of
zero. These helpers provide the floating-point semantics needed for spectra, including in ANSI mode.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    floor,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite values greater than zero. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & (value > 0) & (value < math.inf)


def is_within(value: ColumnOrName, lo: Column | float, hi: Column | float) -> Column:
    """Return true for values in the finite, closed interval [lo, hi]. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & value.between(lo, hi)


def divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide with floating-point semantics, treating any zero divisor as +0.0."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def log10(value: ColumnOrName) -> Column:
    """Return the base-10 logarithm, with -Infinity for zero and NaN for negative values."""
    value = as_column(value)
    return (
        when(value > 0, F.log10(value))
        .when(value == 0, -math.inf)
        .when(value < 0, math.nan)
    )


def decade(value: ColumnOrName) -> Column:
    """Return the order of magnitude of a positive value, floor(log10(value))."""
    return floor(F.log10(value)).cast("int")


def pow10(exponent: ColumnOrName) -> Column:
    return F.pow(10.0, as_column(exponent))


def relative_difference(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the signed relative difference (value - base) / base."""
    return divide(as_column(value) - as_column(base), base)


def root_mean_square(value: ColumnOrName) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    value = as_column(value)
    return sqrt(avg(value * value))


def population_std(value: ColumnOrName) -> Column:
    """Aggregate function: return the population standard deviation, exactly 0 if all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation, or null if either column is constant."""
    return try_divide(covar_pop(x, y), population_std(x) * population_std(y))


def linear_level(index: Column, lo: Column, hi: Column, n_levels: int) -> Column:
    """Return level ``index`` of ``n_levels`` evenly spaced levels. The endpoints are exactly lo and hi."""
    if n_levels < 2:
        return lo
    return when(index == n_levels - 1, hi).otherwise(
        lo + index * (hi - lo) / (n_levels - 1)
    )


def log_level(index: Column, lo: Column, hi: Column, n_levels: Column) -> Column:
    """Return level ``index`` of ``n_levels`` log-spaced levels from lo to hi, inclusive."""
    return lo * F.pow(hi / lo, index / (n_levels - 1))


def stratum_index(value: Column, lo: Column, hi: Column, n_strata: int) -> Column:
    """Return the index of the equal-width stratum of [lo, hi] that contains the value, or -1 if none does."""
    index = least(floor((value - lo) / (hi - lo) * n_strata), lit(n_strata - 1))
    return when(is_within(value, lo, hi), index).otherwise(-1)


def to_physical_wavenumber(scaled_k: ColumnOrName, h: ColumnOrName) -> Column:
    """Convert h/Mpc to 1/Mpc."""
    return as_column(scaled_k) * as_column(h)


def to_physical_power(scaled_power: ColumnOrName, h: ColumnOrName) -> Column:
    """Convert (Mpc/h)^3 to Mpc^3."""
    return divide(scaled_power, F.pow(as_column(h), 3.0))
