"""DuckDB reference queries for validating job results on small datasets.

Each query is a ``.sql`` file next to its job. A ``-- uses: a, b`` line declares dependencies on
other such files, whose results can then be referenced by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def resolve_statements(name: str, folder: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Return the statement in ``<name>.sql`` and all its dependencies, in topological order."""
    (path,) = folder.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            statements |= resolve_statements(dependency)
    return statements | {name: sql}


def duckdb_sql(name: str, folder: Path = _PACKAGE_DIR) -> str:
    """Build a self-contained query for ``name`` that runs against views of the input tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in resolve_statements(name, folder).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
