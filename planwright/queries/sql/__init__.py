"""Reference implementations of the queries in plain DuckDB SQL.

The statements are written for clarity rather than scale, and the tests validate the Spark results against them.
A file declares dependencies with `-- uses: a, b` on its first line, and can then select from them by name.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a statement with its dependencies inlined as CTEs, so that it requires only the base tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    dependencies: dict[str, str] = {}
    if first_line.startswith(_USES_PREFIX):
        for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
            dependencies |= _resolve_dependencies(dependency.strip())
    return dependencies | {name: sql}
