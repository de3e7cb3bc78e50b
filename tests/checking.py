"""Test helpers for computing expected job output independently and comparing results."""

import json
import math
import tracemalloc
from collections.abc import Callable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spectraloom import statements
from spectraloom.layout import PARAMETERS
from spectraloom.sources.tables import SCHEMAS


def run_duckdb_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against a folder's tables and the shared CTEs such as ``examples``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.is_file() or any(path.rglob("*.parquet")):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path if path.is_file() else path / '**/*.parquet'}'"
                )
        return pa.table(connection.sql(statements.prepend_ctes(statement)))


def sql(folder: str, statement: str) -> list[dict]:
    return run_duckdb_sql(folder, statement).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_parameter_values(row: dict) -> tuple:
    return tuple(row[name] for name in PARAMETERS)


def drop_fields(rows: list[dict], *names: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in names}
        for row in rows
    ]


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float columns first, rounding floats so that numerical noise does not affect order."""
    exact, rounded = [], []
    for value in row.values():
        first = (
            value[0] if isinstance(value, list | np.ndarray) and len(value) else value
        )
        if isinstance(first, float):
            rounded.append(f"{first + 0.0:.7e}")
        else:
            exact.append(
                str(first.timestamp() if hasattr(first, "timestamp") else first)
            )
    return exact, rounded


def _values_match(left, right, absolute: float) -> bool:
    if isinstance(left, list) and isinstance(right, list | np.ndarray):
        return len(left) == len(right) and all(
            _values_match(a, b, absolute) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=absolute) or (
            math.isnan(left) and math.isnan(right)
        )
    return left is right if left is None or right is None else left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], absolute: float = 1e-12
) -> None:
    """Assert that the rows match in any order, comparing floats to ten significant digits or within ``absolute``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(left) == list(right)
        diff_cols = [
            name
            for name in left
            if not _values_match(left[name], right[name], absolute)
        ]
        assert (
            not diff_cols
        ), f"{_sort_key(left)}: {[(n, str(left[n])[:200], str(right[n])[:200]) for n in diff_cols]}"


@cache
def _load_saved_network(folder: str, name: str) -> tuple[dict, list[dict]]:
    (header,) = sql(folder, f"FROM emulators WHERE model_name = '{name}'")
    fields = ", ".join(
        f"list({field} ORDER BY unit_idx) AS {field}"
        for field in ("weights", "bias", "beta", "gamma")
    )
    layers = sql(
        folder,
        f"SELECT {fields} FROM emulator_units WHERE model_name = '{name}' GROUP BY layer_idx ORDER BY layer_idx",
    )
    return header, [
        {field: np.array(values) for field, values in layer.items()} for layer in layers
    ]


def predict_log_spectrum(folder: str, name: str, row: dict) -> np.ndarray:
    """Compute a saved model's prediction for one row directly from its stored weights."""
    header, layers = _load_saved_network(folder, name)
    x = (
        np.array([row[column] for column in header["input_names"]])
        - header["input_mean"]
    ) / header["input_std"]
    for layer in layers[:-1]:
        z = layer["weights"] @ x + layer["bias"]
        x = (
            layer["gamma"] + (1 - layer["gamma"]) / (1 + np.exp(-layer["beta"] * z))
        ) * z
    return (layers[-1]["weights"] @ x + layers[-1]["bias"]) * header[
        "output_std"
    ] + header["output_mean"]


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_jobs(spark: SparkSession, action: Callable) -> tuple:
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    return action(), scheduler.numTotalJobs() - jobs_before


def measure_peak_bytes(action: Callable) -> tuple:
    """Run ``action`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def expected_rows(folder: str, job: str) -> list[dict]:
    """Return the rows produced by a job's reference SQL statement."""
    return sql(folder, f"FROM ({statements.get_statements_by_job()[job]})")


def report(folder: str, name: str) -> dict:
    return json.loads(Path(folder, f"{name}.json").read_text())


def read_text_lines(folder: Path, pattern: str) -> list[str]:
    """Read the lines of all files matching ``pattern``, in file name order."""
    return [
        line
        for path in sorted(folder.glob(pattern))
        for line in path.read_text("utf-8").split("\n")[:-1]
    ]
