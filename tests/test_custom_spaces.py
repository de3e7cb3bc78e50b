"""Tests for custom parameter spaces."""

import os
from pathlib import Path

import numpy as np
import pytest
from spectraloom.layout import PARAMETERS, build_parameter_space
from tests.checking import report, sql
from tests.made_up import HI, LO

RANGES = dict(zip(PARAMETERS, zip(LO, HI))) | {
    "m_nu": (0, 0.3),
    "tau": (0.03, 0.09),
    "w": (-1.3, -0.7),
}


def test_assigns_valid_column_names_and_rejects_invalid_ranges():
    space = build_parameter_space(
        [
            ("h", 0, 1),
            ("H", 0, 1),
            ("ln10^{10}A.s", 0, 1),
            ("kind", 0, 1),
            ("param_1", 0, 1, "x"),
        ]
    )
    assert [param_range.param for param_range in space] == [
        "h",
        "param_1",
        "param_2",
        "param_3",
        "param_4",
    ]
    assert [param_range.file_label for param_range in space] == [
        "h",
        "H",
        "ln10^{10}A.s",
        "kind",
        "x",
    ]
    assert build_parameter_space(space) == space
    for invalid_ranges in (
        [],
        [("h", 1, 1)],
        [("h", 0, np.inf)],
        [("h", 0, 1), ("h", 0, 2)],
    ):
        with pytest.raises(ValueError):
            build_parameter_space(invalid_ranges)
