"""Reference SQL for the queries, in the DuckDB dialect.

A file declares its dependencies in a line such as ``-- uses: valid_bars``, optionally aliased as in
``closes = numbered_bars``. Dependencies are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Fitted models and approximations have none."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, with dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = ",".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
    ctes = [
        f"{alias or dependency} AS (\n{statement(dependency)})"
        for alias, dependency in re.findall(r"(?:(\w+) = )?(\w+)", dependencies)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
