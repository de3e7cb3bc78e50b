from pathlib import Path

import numpy as np
import pytest

from spectraloom import plans
from spectraloom.layout import PARAMETERS
from tests.checking import assert_same_rows, expected_rows, sql
from tests.made_up import AXIS, LABELS, TABLES


def make_parameter_arrays(n_rows: int) -> dict[str, np.ndarray]:
    return {
        LABELS[name]: np.arange(n_rows) + i / 8
        for i, name in reversed(list(enumerate(PARAMETERS)))
    }


def test_design_roundtrips_and_rerun_overwrites_archives(spark, odd_dir, out):
    plans.design_archive_roundtrip(spark, odd_dir, out, rows_per_archive=2)
    imported_df = plans.design_archive_roundtrip(
        spark, odd_dir, out, rows_per_archive=7
    )
    assert_same_rows(
        imported_df, expected_rows(odd_dir, "design_archive_roundtrip"), absolute=0
    )
    archives = [
        np.load(path) for path in sorted(Path(out, "design_archives").glob("*.npz"))
    ]
    assert [len(archive["ln10^{10}A_s"]) for archive in archives] == [
        7,
        7,
        7,
        7,
        len(TABLES["design_samples"]) - 28,
    ]
    assert archives[0].files == [LABELS[name] for name in PARAMETERS]


def test_import_filters_by_kind_and_split(spark, odd_dir, out):
    imported_df = plans.spectra_archive_roundtrip(
        spark, odd_dir, out, rows_per_archive=40, kind="boost", split="train"
    )
    all_rows = expected_rows(odd_dir, "spectra_archive_roundtrip")
    assert_same_rows(
        imported_df,
        [row for row in all_rows if (row["kind"], row["split"]) == ("boost", "train")],
        0,
    )
    archive = np.load(
        Path(out, "spectra_archives", "linear_logpower_train-00000001.npz")
    )
    assert np.array_equal(archive["modes"], AXIS)
    assert archive["features"].shape == (40, 420)
