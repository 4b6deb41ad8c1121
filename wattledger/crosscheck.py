"""Reference SQL queries for validating job results with DuckDB.

Each `.sql` file is stored next to the job it validates and is named for what it computes. It reads the
input tables by name and may depend on other queries, declared in a `-- uses: first, second` line.
The queries favour clarity over scalability and use brute force where that is simplest.
"""

from __future__ import annotations

import re
from pathlib import Path

_LIBRARY = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    (path,) = _LIBRARY.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8").strip()


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> dict[str, str]:
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            if name not in dependencies:
                dependency_sql = _read_sql(name)
                _collect_dependencies(dependency_sql, dependencies)
                dependencies[name] = dependency_sql
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Return `sql` as a self-contained query with its dependencies inlined as CTEs."""
    ctes = [
        f"{name} AS (\n{dependency_sql}\n)"
        for name, dependency_sql in _collect_dependencies(sql, {}).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def statement(name: str) -> str:
    """Load the named reference query and inline its dependencies."""
    return inline_dependencies(_read_sql(name))
