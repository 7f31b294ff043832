"""Reference SQL, one file per query, stating in DuckDB's dialect what a job returns.

The tables are visible as views under their own names (``post_events``,
``scored_lines``, ...).  Tests run a job and its SQL over the same small
tables and compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {name: load(name) for name in names()}
