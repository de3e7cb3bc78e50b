"""Reference implementations of the jobs in plain DuckDB SQL.

The ``sql`` folder next to a job's module has one statement per deterministic job, written without
regard for scalability. Tests compare each job's output against its statement. Statements may reference
the tables and the shared CTEs under ``plans/sql/common``.
"""

import re
from importlib.resources import files


def _read_sql_files(path: str) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__package__).joinpath(path).iterdir()
        if file.name.endswith(".sql")
    }


def _needed(statement: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of the shared CTEs a statement transitively depends on, in topological order."""
    direct_deps = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement) if name in ctes
    ]
    return list(
        dict.fromkeys(
            dep for name in direct_deps for dep in [*_needed(ctes[name], ctes), name]
        )
    )


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    ctes = _read_sql_files("plans/sql/common")
    cte_clauses = [
        f"{name} AS MATERIALIZED (\n{ctes[name]})" for name in _needed(statement, ctes)
    ]
    return (
        "WITH "
        + ",\n".join([*cte_clauses, f"result AS (\n{statement})"])
        + "\nSELECT * FROM result"
    )


def get_statements_by_job() -> dict[str, str]:
    """Return a self-contained SQL statement for each job that has one, keyed by job name."""
    statements = _read_sql_files("plans/sql") | _read_sql_files("streaming/sql")
    return {name: prepend_ctes(statements[name]) for name in sorted(statements)}
