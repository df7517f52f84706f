"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the test suite.

Each file reads the input tables as views named after them and returns the job's
columns.  ``load(name)`` returns the text of ``name.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
