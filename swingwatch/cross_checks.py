"""Reference SQL queries for cross-checking job results with DuckDB.

Each query lives in the ``sql`` directory next to its job and assumes the job's default options.
It reads the input tables through views of the same name. A first line such as ``-- uses: star``
declares dependencies on other queries, which are included as CTEs.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_cross_checks() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_statements())


def build_cross_check_sql(name: str) -> str:
    """Build runnable SQL for the named query, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    header = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.rglob("sql/*.sql")
    }
