"""Independent SQL statements of what the report jobs return.

Each ``sql/<job>.sql`` states one job's result in plain SQL over the tables
of a table folder registered under their own names (the statements use
DuckDB's dialect).  They share the view definitions in ``sql/_views.sql``.
They are used to cross-check the Spark plans, never to run the reports.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PREFIX = "_views"


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _PREFIX)


def statement(name: str, as_of: dt.date | str) -> str:
    """The complete statement for job ``name`` at a report date (view definitions included)."""
    prefix = (SQL_DIR / f"{_PREFIX}.sql").read_text(encoding="utf-8")
    body = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return prefix.rstrip().replace("{as_of}", str(as_of)) + "\n" + body
