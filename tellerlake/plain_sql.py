"""Reference implementations of the queries in DuckDB SQL.

The statements are stored in each package's ``sql`` directory. They favor clarity over scalability
and share no code with the Spark jobs, so they serve as an independent test oracle. A statement
declares its dependencies with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the names of all statements."""
    return sorted(_read_sql_files())


def build_statement(name: str) -> str:
    """Return a statement with its dependencies as CTEs, ready to run on the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text()
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)]
            + [name]
        )
    )
