"""Reference SQL for the jobs, to check them against an independent engine.

Each ``<job>.sql`` states in plain SQL what the job of that name returns, over
the raw tables registered as views under their own names. Files that do not
begin with ``WITH`` continue the shared ``warehouse_base.sql`` clause, which
defines the accepted rows, the dimensions and the fact. Those that read
``next_ok`` also continue ``next_students.sql``, the students accepted next day.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent
_BASE = "warehouse_base"
_NEXT = "next_students"


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in (_BASE, _NEXT))


def base_sql() -> str:
    """The shared WITH clause: accepted rows, dimensions and fact."""
    return (_DIR / f"{_BASE}.sql").read_text().rstrip()


def complete(text: str) -> str:
    """A reference text as runnable SQL: continued from the shared clause unless it has its own."""
    if text.lstrip().upper().startswith("WITH"):
        return text
    if "next_ok" in text and "next_ok AS" not in text:
        text = (_DIR / f"{_NEXT}.sql").read_text() + text
    return base_sql() + "\n" + text


def reference_sql(name: str) -> str:
    """The full SQL text stating the result of job ``name``."""
    return complete((_DIR / f"{name}.sql").read_text())
