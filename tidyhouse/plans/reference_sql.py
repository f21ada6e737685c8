"""Reference SQL of the jobs, for DuckDB over the raw exports registered as views.

Each ``sql/<job>.sql`` states in plain SQL what the job of the same name
returns; the tests run both and compare. Templates use ``${field}`` for run
settings: timestamps become ``TIMESTAMPTZ`` literals, text becomes a quoted
literal, tuples become lists.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from pathlib import Path
from string import Template

from tidyhouse.settings import UTC, RunSettings

SQL_DIR = Path(__file__).with_name("sql")


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        return "TIMESTAMPTZ '" + value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00'"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    if value is None:
        return "NULL"
    if isinstance(value, tuple):
        return "[" + ", ".join(_literal(v) for v in value) + "]"
    return "'" + str(value).replace("'", "''") + "'"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, settings: RunSettings | None = None) -> str | None:
    """The reference SQL of job ``name`` with ``settings`` filled in, or None if it has none."""
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    s = settings or RunSettings()
    values = {f.name: _literal(getattr(s, f.name)) for f in dataclasses.fields(s)}
    return Template(path.read_text()).substitute(values)
