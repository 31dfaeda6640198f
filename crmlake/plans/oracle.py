"""Independent SQL (DuckDB dialect) that states what some queries return.

Each ``<query>.sql`` file in this folder is an independent
formulation of a query over the raw tables, registered as views under their
own names. Tests run both and compare; the SQL is never used to compute
results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to its check SQL text."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
