import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, transform, zip_with

from spectraloom.functions import curves, numeric
from spectraloom.functions.matrices import matrix_to_curves, curves_to_matrix
from tests.made_up import INF, NAN


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, session_settings):
    with session_settings({"spark.sql.ansi.enabled": request.param}):
        yield lambda column: spark.range(1).select(column).first()[0]


def double_array(*values):
    return array(*map(lit, values)).cast("array<double>")


def test_log10_follows_ieee_754(evaluate):
    log_values = evaluate(curves.log10(double_array(100, 0, -0.0, -1, NAN, INF, None)))
    np.testing.assert_equal(log_values, [2, -INF, -INF, NAN, NAN, INF, None])


def test_pow10_inverts_log10(evaluate):
    assert evaluate(
        curves.pow10(curves.log10(double_array(3e-7, 0, 42)))
    ) == pytest.approx([3e-7, 0, 42], rel=1e-14)


def test_division_by_zero_returns_infinity_or_nan(evaluate):
    quotients = evaluate(
        zip_with(
            double_array(2, 1, 0, -1, None),
            double_array(1, 0, 0, -0.0, 0),
            numeric.divide,
        )
    )
    np.testing.assert_equal(quotients, [2, INF, NAN, -INF, None])


def test_relative_difference_is_signed(evaluate):
    differences = evaluate(
        zip_with(
            double_array(101, 99), double_array(100, 100), numeric.relative_difference
        )
    )
    assert differences == pytest.approx([0.01, -0.01])


def test_is_complete_requires_expected_length_and_finite_values(evaluate):
    invalid_curves = [double_array(1, value) for value in (None, NAN, INF, -INF)] + [
        double_array(1),
        double_array(None, None),
        double_array(),
    ]
    results = evaluate(
        transform(
            array(double_array(1, -2), *invalid_curves, lit(None)),
            lambda x: curves.is_complete(x, 2),
        )
    )
    assert results == [True] + [False] * 8


def test_converts_to_physical_units(evaluate):
    assert evaluate(numeric.to_physical_wavenumber(lit(2.0), lit(0.5))) == 1
    assert evaluate(numeric.to_physical_power(lit(1.0), lit(0.5))) == 8


def test_stratum_index_includes_both_bounds(evaluate):
    values = double_array(2, 2.19, 2.21, 4, 4.01, NAN, -INF, None)
    strata = evaluate(
        transform(values, lambda x: numeric.stratum_index(x, lit(2.0), lit(4.0), 10))
    )
    assert strata == [0, 0, 1, 9, -1, -1, -1, -1]


def test_format_decimals_skips_non_finite_values(evaluate):
    assert (
        evaluate(curves.format_decimals(double_array(0, None, 0.8, NAN, 0.8)))
        == "0.000000,0.800000,0.800000"
    )


def test_matrix_roundtrips_through_arrow():
    matrix = np.arange(6.0).reshape(2, 3)
    assert matrix_to_curves(matrix, np.array([True, False, True])).to_pylist() == [
        [0, 1, 2],
        None,
        [3, 4, 5],
    ]
    batch = pa.record_batch({"curve": matrix_to_curves(matrix)})
    assert curves_to_matrix(batch.slice(1), "curve", 3).tolist() == [[3, 4, 5]]


def test_curves_to_matrix_rejects_ragged_curves():
    with pytest.raises(ValueError, match="2 values"):
        curves_to_matrix(
            pa.record_batch({"curve": [[1.0], [2.0, 3.0, 4.0]]}), "curve", 2
        )
