"""Reference SQL shipped beside the queries.

Some queries have a plain SQL statement (DuckDB dialect, over the five
tables registered as views under their own names) that states what they
return in the simplest join-then-aggregate form.  The test-suite runs both
and compares them; the SQL is never used to compute a report.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ("plans", "sources", "streaming", "operators")


def reference_sql(name: str) -> str | None:
    """The reference SQL of a query, or ``None`` when it has none."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in (_PACKAGE / folder).glob("*.sql"))
