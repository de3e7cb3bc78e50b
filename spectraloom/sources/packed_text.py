"""The packed text format: one line per sample, with its parameters followed by one value per mode.

There is no header or ID column. ``#`` starts a comment, and tokens are separated by runs of spaces
and tabs. Lines are parsed with Arrow's string kernels, because the JVM takes several times as
long to validate and convert 19-digit numbers.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from spectraloom.functions.matrices import (
    NewColumns,
    columns_to_matrix,
    matrix_to_curves,
    curves_to_matrix,
    map_blocks,
)
from spectraloom.sources import files

# Accepted numeric literals, matched case-insensitively.
NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)"
)

NUMBER_FORMAT = "%.18e"

AXIS_FILE = "k_modes.txt"

# Line validation results in order of precedence. A line gets the first one that applies.
VERDICTS = ("blank", "wrong_width", "bad_token", "non_finite", "non_positive", "clean")


def passes(check: str) -> Column:
    """True for parsed lines that pass this check and all earlier checks in ``VERDICTS``."""
    return col("verdict").isin(*VERDICTS[VERDICTS.index(check) + 1 :])


def is_record() -> Column:
    """True for parsed lines with the expected number of tokens, all of them numeric."""
    return passes("bad_token")


def is_clean() -> Column:
    """True for records with finite parameters and finite, positive values."""
    return col("verdict") == "clean"


def _tokenize(text: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return each line's tokens, their count, and whether they are already validated as numeric."""
    is_canonical = pc.match_substring_regex(
        text, f"^{NUMBER_PATTERN}(?: {NUMBER_PATTERN})*$", ignore_case=True
    )
    if is_canonical.false_count:
        needs_normalization = pc.invert(is_canonical)
        normalized = pc.replace_substring_regex(
            text.filter(needs_normalization), r"(?s)[ \t]*#.*|[ \t]+", " "
        )
        text = pc.replace_with_mask(
            text, needs_normalization, pc.ascii_trim(normalized, " ")
        )
    tokens = pc.split_pattern(text, " ")
    counts = pc.if_else(pc.equal(text, ""), 0, pc.list_value_length(tokens))
    return tokens, counts.to_numpy(), is_canonical.to_numpy(zero_copy_only=False)


def _parse_block(text: pa.Array, parameters: Sequence[str], n_modes: int) -> NewColumns:
    width = len(parameters) + n_modes
    tokens, n_tokens, is_canonical = _tokenize(text)
    has_valid_width = n_tokens == width

    is_bad_token = np.zeros((len(text), width), dtype=bool)
    needs_check = has_valid_width & ~is_canonical
    is_numeric = pc.match_substring_regex(
        tokens.filter(needs_check).flatten(), f"^{NUMBER_PATTERN}$", ignore_case=True
    )
    is_bad_token[needs_check] = ~is_numeric.to_numpy(zero_copy_only=False).reshape(
        -1, width
    )
    record_mask = has_valid_width & ~is_bad_token.any(axis=1)

    values = np.full((len(text), width), np.nan)
    record_tokens = tokens.flatten().filter(
        np.repeat(record_mask, np.maximum(n_tokens, 1))
    )
    values[record_mask] = record_tokens.cast(pa.float64()).to_numpy().reshape(-1, width)
    is_non_positive = values <= 0
    is_non_positive[:, : len(parameters)] = False

    token_errors = [is_bad_token, ~np.isfinite(values), is_non_positive]
    line_errors = [mask.any(axis=1) for mask in token_errors]
    verdict = np.select(
        [n_tokens == 0, ~has_valid_width, *line_errors], VERDICTS[:-1], VERDICTS[-1]
    )
    bad_position = np.select(
        line_errors, [mask.argmax(axis=1) for mask in token_errors]
    )
    clean_mask = verdict == "clean"
    return {
        "verdict": verdict,
        "n_tokens": n_tokens,
        "bad_position": pa.array(bad_position, mask=clean_mask | ~has_valid_width),
        **{
            name: pa.array(values[:, i], mask=~record_mask)
            for i, name in enumerate(parameters)
        },
        "spectrum": matrix_to_curves(
            values[record_mask, len(parameters) :], record_mask
        ),
        "rejected_text": text.take(pa.array(np.arange(len(text)), mask=clean_mask)),
    }


def parse_lines(
    lines: DataFrame,
    n_modes: int,
    parameters: Sequence[str],
    with_spectrum: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Replace ``line_text`` with parsed columns. Works on batch and streaming DataFrames, without a shuffle.

    Every line gets a ``verdict``, ``n_tokens`` and ``bad_position``, the index of the first invalid token.
    Records also get their parameters and ``spectrum``; lines that are not clean keep their text as
    ``rejected_text``. With ``strict``, a wrong token count or a non-numeric token fails the job.
    """
    source_cols = [name for name in lines.columns if name != "line_text"]
    new_fields = [
        "verdict string",
        "n_tokens int",
        "bad_position int",
        "rejected_text string",
    ]
    new_fields += [f"`{name}` double" for name in parameters]
    new_fields += ["spectrum array<double>"] if with_spectrum else []

    def parse_batch(batch: pa.RecordBatch) -> NewColumns:
        parsed = _parse_block(batch["line_text"].fill_null(""), parameters, n_modes)
        malformed_indices = np.flatnonzero(
            np.isin(parsed["verdict"], ["wrong_width", "bad_token"])
        )
        if strict and len(malformed_indices):
            row_idx = malformed_indices[0]
            raise ValueError(
                f"{parsed['verdict'][row_idx]} at {batch.select(source_cols).slice(row_idx, 1).to_pydict()}: "
                f"expected {len(parameters) + n_modes} numbers in {parsed['n_tokens'][row_idx]} tokens"
            )
        return parsed

    return map_blocks(lines, parse_batch, ", ".join(new_fields), dropped=["line_text"])


def scientific_lines(matrix: np.ndarray) -> list[str]:
    """Format each row as ``NUMBER_FORMAT`` values separated by single spaces."""
    template = " ".join([NUMBER_FORMAT] * matrix.shape[1])
    return [template % tuple(row) for row in matrix.tolist()]


def format_shortest_lines(matrix: np.ndarray) -> pa.Array:
    """Like ``scientific_lines``, but use the shortest representation that round-trips exactly."""
    return pc.binary_join(matrix_to_curves(matrix).cast(pa.list_(pa.string())), " ")


def format_lines(
    records: DataFrame,
    n_modes: int,
    parameters: Sequence[str],
    formatter: Callable[[np.ndarray], list[str] | pa.Array] = scientific_lines,
) -> DataFrame:
    """Replace the parameters and ``spectrum`` with a ``line_text`` column that round-trips exactly."""

    def format_batch(batch: pa.RecordBatch) -> NewColumns:
        values = np.hstack(
            [
                columns_to_matrix(batch, parameters),
                curves_to_matrix(batch, "spectrum", n_modes),
            ]
        )
        return {"line_text": formatter(values)}

    return map_blocks(
        records, format_batch, "line_text string", dropped=[*parameters, "spectrum"]
    )


def write_axis_file(spark: SparkSession, path: str, axis: np.ndarray) -> None:
    """Write the wavenumbers, one per line."""
    files.write_bytes(
        spark, path, "".join(f"{NUMBER_FORMAT % k}\n" for k in axis).encode()
    )


def read_axis_file(spark: SparkSession, path: str) -> np.ndarray:
    axis = np.loadtxt(files.read_bytes(spark, path).decode().splitlines(), ndmin=1)
    if axis.ndim != 1 or not (
        np.isfinite(axis).all() and (np.diff(axis, prepend=0) > 0).all()
    ):
        raise ValueError(
            f"{path} must hold one positive wavenumber per line, in rising order"
        )
    return axis
