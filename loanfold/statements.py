"""Reference SQL statements, in DuckDB's dialect, that define each job's expected output.

Each statement is a ``.sql`` file next to the code it specifies, and references raw tables or other
statements by name. They favour readability over speed and share no logic with the Spark code.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def texts() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    sql_files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}


def resolve_dependencies(sql: str) -> list[str]:
    """Return the names of all statements that ``sql`` depends on, in topological order."""
    direct_deps = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql) if name in texts()
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in (*resolve_dependencies(texts()[name]), name)
    )
    return list(dict.fromkeys(ordered_deps))


def build_standalone_sql(sql: str) -> str:
    """Inline the dependencies of ``sql`` as CTEs, so that it needs only the raw tables."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{texts()[name]})"
        for name in resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
