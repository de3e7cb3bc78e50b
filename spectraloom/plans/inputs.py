"""Input readers shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spectraloom.operators.examples import get_valid_examples
from spectraloom.operators.records import (
    LINE_KEY,
    parse_clean_records,
    filter_shard_lines,
)
from spectraloom.operators.solver_points import to_physical_units, get_valid_points
from spectraloom.runtime import materialize
from spectraloom.sources.packed_text import parse_lines
from spectraloom.sources.tables import Folder
from spectraloom.sources.text_folders import SHARD_STEM, name_pattern, read_lines

SHARD_PATTERN = name_pattern(SHARD_STEM)


def read_sweep_lines(
    data: Folder, text_dir: str | None = None, pattern: str = SHARD_PATTERN
) -> DataFrame:
    """Read file name, line number and text from ``shard_lines``, or from matching files in ``text_dir`` if given."""
    lines = (
        data.read("shard_lines")
        if text_dir is None
        else read_lines(data.spark, text_dir, pattern)
    )
    return lines.select(*LINE_KEY, "line_text")


def read_sweep_records(data: Folder, with_spectrum: bool = True) -> DataFrame:
    """Parse a folder's ``shard_lines`` and return the clean records."""
    return parse_clean_records(
        read_sweep_lines(data), data.n_modes, data.parameters, with_spectrum
    )


def parse_and_materialize(
    data: Folder, text_dir: str | None, stem: str, n_modes: int, strict: bool = False
) -> DataFrame:
    """Parse the files matching ``stem`` in ``shard_lines`` or ``text_dir``, and materialize only the parsed result."""

    def parse(lines: DataFrame) -> DataFrame:
        return parse_lines(
            filter_shard_lines(lines, stem), n_modes, data.parameters, strict=strict
        )

    if text_dir is None:
        return materialize(parse(read_sweep_lines(data)))
    return read_lines(data.spark, text_dir, name_pattern(stem), parse)


def read_prepared_tables(
    data: Folder, kind: str | None = None, split: str | None = None
) -> list[DataFrame]:
    """Read the prepared parameter and spectrum tables, optionally filtered by kind and split."""
    predicate = lit(True)
    for column, value in (("kind", kind), ("split", split)):
        if value is not None:
            predicate &= col(column) == value
    return [
        data.read(name).filter(predicate)
        for name in ("prepared_params", "prepared_spectra")
    ]


def read_prepared_examples(
    data: Folder, kind: str | None = None, split: str | None = None
) -> DataFrame:
    """Join the prepared tables and keep the rows whose log spectrum is finite at every mode of the folder's axis."""
    return get_valid_examples(*read_prepared_tables(data, kind, split), data.n_modes)


def read_physical_points(data: Folder) -> DataFrame:
    """Read the latest version of each solver point, keeping valid points and converting them to physical units."""
    return to_physical_units(
        get_valid_points(data.read("solver_points")), data.read("solver_configs")
    )
