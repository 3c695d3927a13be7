"""Reference DuckDB SQL that the tests use to validate query results.

The statements are stored in the `sql` directory next to each query's code, one file per result. A
directive such as `-- with: current_jobs, priced_usage` includes other SQL files as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_WITH_DIRECTIVE_PATTERN = re.compile(r"^-- with: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def statement(name: str) -> str:
    """Return self-contained SQL for a result. It reads views named after the source tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    cte_names = [
        name.strip()
        for line in _WITH_DIRECTIVE_PATTERN.findall(sql)
        for name in line.split(",")
    ]
    if not cte_names:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{statement(name)})" for name in cte_names)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
