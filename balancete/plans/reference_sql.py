"""DuckDB statements that state what several jobs return, used to test them.

Each ``sql/<name>.sql`` is written against views named like the landed tables
(ledger_lines, operator_registry, ...). Statements over validated lines are
prefixed with ``sql/validated_lines.sql``, which defines the common stages as
a WITH list; a statement starting with ',' extends that list. Files whose
first line is ``-- standalone`` are complete statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "validated_lines"


def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Full DuckDB statement for one job.

    A file whose first line is ``-- standalone`` is complete; any other file
    is appended to the common WITH list of validated lines.
    """
    body = _body(name)
    if body.startswith("-- standalone"):
        return body
    return _body(PREFIX) + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
