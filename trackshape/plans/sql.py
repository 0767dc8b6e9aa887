"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
