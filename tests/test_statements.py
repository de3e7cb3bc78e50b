"""Tests that each job with a reference SQL statement matches that statement's result in DuckDB."""

import pyarrow as pa
import pytest

from spectraloom import statements
from spectraloom.cli import JOBS
from tests.checking import assert_same_rows, run_duckdb_sql

STATEMENTS = statements.get_statements_by_job()


def type_names(table: pa.Table) -> list[str]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {dtype.value_type}"
            if pa.types.is_list(dtype)
            else str(dtype).partition("[")[0]
        )

    return [f"{field.name} {format_type(field.type)}" for field in table.schema]


@pytest.fixture(scope="module")
def results(spark, odd_dir, sample_dir, side_by_side):
    def run_job_and_sql(job: str, tables: str) -> tuple[pa.Table, pa.Table]:
        folder = {"odd": odd_dir, "sample": sample_dir}[tables]
        return JOBS[job](spark, folder).toArrow(), run_duckdb_sql(
            folder, STATEMENTS[job]
        )

    return side_by_side(run_job_and_sql)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(results, request, job, tables):
    actual, expected = results[request.node].result()
    assert expected.num_rows > 0
    assert type_names(actual) == type_names(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
