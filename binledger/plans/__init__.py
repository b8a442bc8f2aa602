"""Query plans over the inventory tables, grouped by the page or job they serve."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """Plain SQL stating what query ``name`` returns, for checking it on another engine.

    The statements read the stored tables under their own names. The test
    suite runs them on DuckDB and compares each Spark plan with that
    independent answer.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
