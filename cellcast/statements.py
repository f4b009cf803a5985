"""Load the DuckDB reference queries used to independently verify the results of the Spark jobs.

A SQL file may start with ``-- uses: a, b`` to declare dependencies on other files, exposed as CTEs of those names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_sql_files())


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    header_match = re.match(r"-- uses: (.+)", sql)
    statements = {}
    for dependency in header_match.group(1).split(", ") if header_match else []:
        statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}


def load(name: str) -> str:
    """Load a statement with its dependencies as CTEs, ready to run against views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
