"""Reference SQL definitions of the queries, in DuckDB's dialect.

A query ``f`` in ``<package>/queries.py`` is defined by ``<package>/sql/f.sql``. The statements
favour clarity over performance, and the tests compare the Spark jobs' results against them.
A ``-- uses: a, b`` directive makes other statements available as named CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_sql_definition(query: Callable) -> str | None:
    """Return self-contained SQL over the history tables, or ``None`` for estimates and models."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statements: dict[str, str] = {}
    _add_with_dependencies(path, statements)
    body = statements.pop(path.stem)
    if not statements:
        return body
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _add_with_dependencies(path: Path, statements: dict[str, str]) -> None:
    sql = path.read_text(encoding="utf-8")
    for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
        if name not in statements:
            _add_with_dependencies(_find_sql_file(name, path.parent), statements)
    statements[path.stem] = sql


def _find_sql_file(name: str, preferred_folder: Path) -> Path:
    for folder in (preferred_folder, *sorted(Path(__file__).parent.glob("*/sql"))):
        if (folder / f"{name}.sql").exists():
            return folder / f"{name}.sql"
    raise FileNotFoundError(f"no statement is named {name}")
