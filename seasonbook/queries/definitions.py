"""DuckDB SQL reference definitions of the queries, over views named after the input tables.

A file may start with `-- uses: a, b` to declare dependencies on `a.sql` and `b.sql`.
"""

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_definition(query: Callable) -> str | None:
    """Return a query's SQL definition as a self-contained statement, or `None` if it has none."""
    return named_definition(query.__name__) if query.__name__ in _SQL_FILES else None


def named_definition(name: str) -> str:
    """Return the SQL in `<name>.sql` with its dependencies included as CTEs."""
    *dependencies, (_, body) = _with_dependencies(name).items()
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if dependencies else body


def _with_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its transitive dependencies, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            sql_by_name |= _with_dependencies(dependency)
    return sql_by_name | {name: sql}
