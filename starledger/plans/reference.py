"""Reference SQL (DuckDB dialect) stating what each analysis returns.

Each ``sql/<name>.sql`` is written from the definition of the analysis, straight over the
raw tables as views named after them, with no pre-aggregation: a second, independent
statement of the result that the tests compare the Spark plans against. Percentages are
computed on exact integers (``HUGEINT``) and rounded half away from zero, as the Spark side
does.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The reference SQL of analysis ``name``, or None if it has none."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
