"""Access to the DuckDB/ANSI SQL statements that state what each report returns.

They live as ``sql/<name>.sql`` beside the jobs and are used by the test suite to
cross-check the Spark jobs on the same tables.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The SQL text stored as ``sql/<name>.sql``."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all stored statements."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
