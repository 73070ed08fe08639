"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

Each NAME.sql file is a single SELECT over the dataset's tables. A first line of the form
"-- uses: a, b" declares dependencies, exposing a.sql and b.sql as the CTEs a and b.
"""

from __future__ import annotations

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses: "


def load_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(", ")
        ):
            statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}
