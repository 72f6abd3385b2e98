"""Reference SQL that defines each job's expected output, for validating the jobs with DuckDB.

The statements are stored in ``sql`` folders next to the jobs, are named after them, and read the
input tables as views. A first line of ``-- uses: a, b`` declares dependencies on other statements.
"""

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_spec(name: str) -> bool:
    """Return whether the job has a SQL spec. SQL cannot express estimates or fitted models."""
    return name in _load_statements()


def build_spec_sql(name: str) -> str:
    """Build the spec query, with its transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].splitlines()[0]
    direct_deps = (
        first_line.removeprefix(DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(DEPENDENCY_PREFIX)
        else []
    )
    all_deps = [
        resolved
        for dep in direct_deps
        for resolved in _resolve_dependencies(dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))
