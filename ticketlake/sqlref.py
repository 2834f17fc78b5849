"""Reference SQL: plain-SQL statements of what some reports return.

A report named ``x`` may ship ``x.sql`` beside the module that builds it.
The statements are written for DuckDB over the exported tables registered
as views under their own names, and serve as an independent statement of
the result that tests compare the Spark jobs with.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str) -> str | None:
    p = _index().get(name)
    return p.read_text() if p else None


def names() -> list[str]:
    return sorted(_index())
