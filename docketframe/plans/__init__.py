"""Query plans: each module builds DataFrames for one family of jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect, over tables registered under their own names) that
    states what the query ``name`` returns; used to test the Spark plan."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def report_sql(name: str) -> str:
    """SQL (DuckDB dialect) stating what the report ``name`` computes from the
    comment table, registered as ``comments``, and the reference tables."""
    return (_HERE / "report_sql" / f"{name}.sql").read_text()


def report_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "report_sql").glob("*.sql"))
