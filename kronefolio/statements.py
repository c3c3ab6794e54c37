"""Reference SQL for the queries, in DuckDB's dialect.

Each package keeps its statements in its ``sql`` directory. They favour clarity over speed and are not run by any job;
the tests compare every query with its statement. A ``-- uses:`` line lists the statements that a file depends on.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return name in _files()


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the source tables, with its dependencies as CTEs."""
    *cte_names, query_name = _resolve_dependencies(name)
    if not cte_names:
        return _read_sql(query_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(query_name)})"


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the statement and its transitive dependencies in topological order."""
    lines = (
        line.removeprefix(_USES_PREFIX)
        for line in _read_sql(name).splitlines()
        if line.startswith(_USES_PREFIX)
    )
    deps = [
        dep
        for line in lines
        for direct_dep in line.split(",")
        for dep in _resolve_dependencies(direct_dep.strip())
    ]
    return list(dict.fromkeys([*deps, name]))
